"""Documents as sets of word shingles, ordered from the rarest, each with its own prefix length."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from lakeshore.llm.census import FAN_OUT, ShardedKeyCounter, count_blocks
from lakeshore.llm.texts import WHITESPACE, TextBuffer, WordSpans, iter_slices
from lakeshore.llm.workspace import MaterializeFn

_SETS_SCHEMA = """id bigint, size bigint, shared array<bigint>, matches bigint, typicality double,
    fingerprint binary"""
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Shingling:
    """Sets of ``words``-word shingles, which link from a Jaccard similarity of ``threshold``.

    The other settings change the work but never the result. A prefix grows until it asks for at
    most ``max_matches`` shared shingles. ``verify_cost`` is the cost of verifying one shingle of a
    candidate, against that of reading one entry of the prefix index. A task joins two blocks of
    sets, each of about ``block_shingles`` at most. ``fan_out`` is that of the shingles' census.
    """

    words: int = 5
    threshold: float = 0.75
    max_matches: int = 8
    verify_cost: float = 0.1
    block_shingles: int = 1 << 18
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.words < 1 or self.max_matches < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "words and max_matches must be positive, and threshold in (0, 1]"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons are between integers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes):
        """How many shingles a set must share with any set that it links to."""
        return _ceil_div(sizes * self.ratio.numerator, self.ratio.denominator)

    def overlap(self, sizes, other_sizes):
        """The least overlap at which sets of these sizes link."""
        part, whole = self.ratio.as_integer_ratio()
        return _ceil_div((sizes + other_sizes) * part, part + whole)

    def choose_matches(self, size: int, frequencies: np.ndarray) -> int:
        """The number of matches whose prefix has the least estimated cost.

        ``frequencies`` are the document counts of the set's shared shingles, rising. Each further
        match lengthens the prefix by one shingle, whose index entries must be read. In return a
        candidate uses up more of the entries read, so fewer are left to verify.
        """
        overlap = self.least_overlap(size)
        entries = np.cumsum(frequencies - 1)[len(frequencies) - overlap :][
            : self.max_matches
        ]
        candidates = entries / np.arange(1, len(entries) + 1)
        return 1 + int(np.argmin(entries + self.verify_cost * size * candidates))

    def sets(
        self, documents: DataFrame, block_bytes: int, store: MaterializeFn
    ) -> DataFrame:
        """One row for each ``id, text``, with the ``size`` of its set.

        ``shared`` lists the shingles that other documents have too, rarest first. The rest come
        before them in the order and can match nothing, so they are only counted. A set that shares
        too few to link has an empty list. Otherwise ``matches`` is its choice of prefix, and
        ``typicality`` its mean log frequency. Equal sets have the same non-null ``fingerprint``.
        """
        shards = count_blocks(documents, block_bytes)
        census = ShardedKeyCounter(shards, block_bytes, self.fan_out, min_count=2)
        return census.take(documents, self._describe, self._finish, _SETS_SCHEMA, store)

    def _hash(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each shingle, and the number of shingles in each text."""
        counts = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        # Zeros after each text fill up the one shingle of a short text.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], self.words), 0)
        windows = np.zeros(len(padded) - self.words + 1, np.uint64)
        for offset in range(self.words):
            windows *= _HASH_MULTIPLIER
            windows += padded[offset : offset + len(windows)]
        firsts = lengths_to_offsets(words.counts + self.words)[:-1]
        return mix64(windows[concat_ranges(firsts, counts)]).view(np.int64), counts

    def _describe(
        self, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        texts = block["text"]
        parts = [
            self._hash(TextBuffer.of(texts[x]).lowered().words(WHITESPACE))
            for x in iter_slices(texts)
        ]
        hashes, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes)
        edges = run_offsets(hashes[order])
        entries = np.sort(
            lengths_to_parent_indices(np.diff(edges)) << 32
            | lengths_to_parent_indices(counts)[order]
        )
        entries = entries[run_offsets(entries)[:-1]]
        holders = np.bincount(entries >> 32)
        notes = [block["id"].to_numpy(), holders, entries & 0xFFFFFFFF]
        return hashes[order[edges[:-1]]], holders, notes

    def _finish(
        self, totals: np.ndarray, numbers: np.ndarray, notes: Sequence
    ) -> pa.Table:
        ids, holders, rows = notes
        shingles = lengths_to_parent_indices(holders)
        is_shared = totals[shingles] > 0
        sizes = np.bincount(rows, minlength=len(ids))
        lengths = np.bincount(rows[is_shared], minlength=len(ids))
        lengths[lengths < self.least_overlap(sizes)] = 0

        kept = is_shared & (lengths[rows] > 0)
        rows = rows[kept]
        frequencies = totals[shingles[kept]]
        # A shingle's log frequency goes above its number, so that these tokens sort by rarity.
        tokens = (256 * np.log2(frequencies)).astype(np.int64) << 48 | numbers[
            shingles[kept]
        ]
        order = np.lexsort((tokens, rows))
        tokens = tokens[order]
        frequencies = frequencies[order]
        bounds = lengths_to_offsets(lengths)

        matches = np.zeros(len(ids), np.int64)
        typicality = np.zeros(len(ids))
        fingerprints = [None] * len(ids)
        for row in np.flatnonzero(lengths):
            own = slice(bounds[row], bounds[row + 1])
            matches[row] = self.choose_matches(int(sizes[row]), frequencies[own])
            typicality[row] = np.log(frequencies[own]).sum() / sizes[row]
            if lengths[row] == sizes[row]:
                fingerprints[row] = hashlib.blake2b(
                    tokens[own], digest_size=16
                ).digest()
        return pa.table(
            {
                "id": ids,
                "size": sizes,
                "shared": to_list_array(bounds, tokens),
                "matches": matches,
                "typicality": typicality,
                "fingerprint": pa.array(fingerprints, pa.binary()),
            }
        )


def _ceil_div(dividend, divisor: int):
    """Integer division that rounds up, of a number, an array or a column."""
    if isinstance(dividend, Column):
        return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
    return (dividend + (divisor - 1)) // divisor
