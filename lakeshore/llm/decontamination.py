"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Both sides are normalised to words: runs of ASCII letters, digits and non-ASCII characters, with A
to Z lowercased. The automaton indexes every word n-gram of the benchmark's questions and answers,
and scans each document once. It runs over two symbols per word rather than over characters, which
keeps it a third of the size, and its matches are mapped back to offsets in the original text.

A benchmark too large for a task's memory is split into parts, each with its own automaton and
scan. All scans but the last checkpoint only their hits, which the last scan merges with its own.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lengths_to_parent_indices,
)
from lakeshore.llm.sharding import assign_shards
from lakeshore.llm.texts import (
    NON_ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    map_slices,
    to_struct_array,
    with_struct_fields,
)
from lakeshore.operators.frames import empty
from lakeshore.storage.scratch import checkpoint_with_stats

_RANGES_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCH_RESULT_TYPE = f"""struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: {_RANGES_TYPE},
    hit_words: {_RANGES_TYPE}>"""
_HITS_SCHEMA = f"digest string, items array<string>, hit_words {_RANGES_TYPE}"


@dataclass(frozen=True)
class BenchmarkMatcher:
    """Benchmark texts, in ``parts`` of bounded size. Build one with :func:`compile_benchmark`."""

    parts: Sequence[DataFrame]
    window: int

    def scan(
        self,
        documents: DataFrame,
        min_hit_ratio: float = 0.05,
        text_column: str = "text",
    ) -> DataFrame:
        """Scan each text in full for benchmark n-grams and add the match columns.

        - ``n_words`` and ``n_hit``: the total word count and the number covered by any match;
        - ``items``: the ids of the matched benchmark items, sorted as strings;
        - ``spans``: runs of matched words, as ``[start, end)`` in code points of the original text;
        - ``hit_words``: the same runs, as ``[start, end)`` in words;
        - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_ratio * n_words``.

        A null or empty text has no words and is not contaminated. Rows are scanned independently,
        so duplicates are kept and get the same result. Existing columns with these names are
        replaced.
        """
        text = F.col(text_column)
        hits_column = f"earlier_{uuid.uuid4().hex}"
        hits = self._earlier_hits(documents.select(text.alias("text")))
        join_condition = F.sha2(text, 256) == F.col(f"{hits_column}.digest")
        joined = documents.join(
            hits.select(F.struct("*").alias(hits_column)), join_condition, "left"
        )
        last_automaton = self._automaton(self.parts[-1])
        scanned = with_struct_fields(
            joined, last_automaton.findings(text, earlier=F.col(hits_column))
        ).drop(hits_column)

        numerator, denominator = (
            Fraction(min_hit_ratio).limit_denominator(1_000_000).as_integer_ratio()
        )
        is_contaminated = F.expr(
            f"n_hit > 0 AND n_hit * {denominator} >= n_words * {numerator}"
        )
        return scanned.withColumn("contaminated", is_contaminated)

    def _earlier_hits(self, texts: DataFrame) -> DataFrame:
        """Return the hits from all parts but the last, with one row per distinct matched text."""
        hits = empty(texts.sparkSession, StructType.fromDDL(_HITS_SCHEMA))
        null_hits = F.lit(None).cast(hits.schema)
        merge_aggs = [
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("items", "hit_words")
        ]
        for part in self.parts[:-1]:
            part_hits = with_struct_fields(
                texts, self._automaton(part).findings(F.col("text"), null_hits)
            )
            part_hits = part_hits.where("n_hit > 0").select(
                F.sha2("text", 256), "items", "hit_words"
            )
            hits = checkpoint_with_stats(
                hits.union(part_hits).groupBy("digest").agg(*merge_aggs)
            )
        return hits

    def _automaton(self, part: DataFrame) -> _Automaton:
        item_ids, texts = part.toArrow().columns
        return _Automaton(
            item_ids.combine_chunks(), texts.combine_chunks(), self.window
        )


class _Automaton:
    """An Aho-Corasick index of benchmark n-grams and the items that contain each one."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = _normalize_words(texts)
        self._vocabulary = pc.unique(_spellings(words))
        self._item_ids = pc.unique(item_ids).drop_null().sort()

        symbols = self._symbols(words)
        items_by_pattern = defaultdict(set)
        item_indices = pc.index_in(item_ids, self._item_ids).to_pylist()
        for item_index, offset, num_words in zip(
            item_indices, _symbol_offsets(words).tolist(), words.counts.tolist()
        ):
            length = min(window, num_words)
            for start in (
                range(offset, offset + num_words - length + 1) if num_words else ()
            ):
                items_by_pattern[symbols[2 * start : 2 * (start + length)]] |= {
                    item_index
                } - {None}

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._lengths = np.array(
            [len(pattern) // 2 for pattern in items_by_pattern], np.int64
        )
        self._holders = pa.array(
            map(sorted, items_by_pattern.values()), pa.list_(pa.int64())
        )

    def findings(self, text: Column, earlier: Column) -> Column:
        """Return each text's hits, merged with an earlier scan's ``items`` and ``hit_words``."""
        earlier_fields = (earlier[name].alias(name) for name in ("items", "hit_words"))
        return map_slices(
            F.struct(text.alias("text"), *earlier_fields),
            lambda: self._findings,
            _MATCH_RESULT_TYPE,
        )

    def _symbols(self, words: WordSpans) -> str:
        """Encode each word as two symbols.

        Out-of-vocabulary words and the separator inserted before each text never match.
        """
        word_ids = (
            pc.index_in(_spellings(words), self._vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        # The automaton searches a node's children linearly, so keep the branching factor low.
        base = math.isqrt(len(self._vocabulary)) + 1
        high, low = np.divmod(np.insert(word_ids, words.bounds[:-1], 0), base)
        digits = np.column_stack([high + 1, low + 1 + base])
        return digits.astype("<u2").tobytes().decode("utf-16-le")

    def _findings(self, rows: pa.StructArray) -> pa.StructArray:
        texts, earlier_items, earlier_hits = rows.flatten()
        words = _normalize_words(texts)
        matches = (
            self._automaton.iter(self._symbols(words)) if len(self._lengths) else ()
        )
        last_symbols, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        match_ends = last_symbols // 2 + 1
        text_offsets = _symbol_offsets(words)
        items = self._items(
            np.searchsorted(text_offsets, match_ends) - 1, pattern_ids, len(rows)
        )

        earlier_ranges = np.array(
            [endpoints.to_numpy() for endpoints in earlier_hits.flatten().flatten()]
        )
        earlier_ranges += text_offsets[_parent_indices(earlier_hits)]
        ranges = np.hstack(
            [[match_ends - self._lengths[pattern_ids], match_ends], earlier_ranges]
        )
        start_counts, end_counts = (
            np.bincount(endpoints, minlength=text_offsets[-1] + 1)
            for endpoints in ranges
        )
        is_hit = np.cumsum(start_counts - end_counts) > 0
        spans, hit_words = _find_hit_spans(words, is_hit)
        return to_struct_array(
            n_words=words.counts,
            n_hit=np.diff(lengths_to_offsets(is_hit)[text_offsets]),
            items=_sorted_union(items, earlier_items),
            spans=spans,
            hit_words=hit_words,
        )

    def _items(
        self, row_indices: np.ndarray, pattern_ids: np.ndarray, num_rows: int
    ) -> pa.ListArray:
        packed_pairs = np.unique(row_indices << 32 | pattern_ids)
        item_indices = self._holders.take(packed_pairs & 0xFFFFFFFF)
        row_indices = (packed_pairs >> 32)[
            item_indices.value_parent_indices().to_numpy()
        ]
        packed_pairs = np.unique(row_indices << 32 | item_indices.flatten().to_numpy())
        offsets = np.searchsorted(packed_pairs >> 32, np.arange(num_rows + 1))
        return to_list_array(offsets, self._item_ids.take(packed_pairs & 0xFFFFFFFF))


def compile_benchmark(
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    id_column: str = "item_id",
    window: int = 13,
    max_bytes: int = 8 << 20,
) -> BenchmarkMatcher:
    """Build a matcher for the ``window``-word n-grams of each text column (e.g. question, answer).

    A shorter text yields one n-gram, and a null or wordless text yields none. An item with a null
    id still matches but is not listed, and duplicate items count once. The automaton is sent to
    every task and takes about 200 times the size of its texts, so the texts are split into parts of
    at most ``max_bytes`` plus one text. Each part costs a scan; the split does not affect results.
    """
    if window < 1 or max_bytes < 1:
        raise ValueError("window and max_bytes must be positive")
    items = benchmark.select(
        F.col(id_column).cast("string"), F.explode(F.array(*text_columns))
    )
    items = items.toDF("item", "text").where("text != ''").distinct()
    row_bytes = F.octet_length(F.concat_ws("", "item", "text"))
    num_parts = math.ceil((items.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes)
    if num_parts == 1:
        return BenchmarkMatcher([items], window)
    keyed = items.withColumn("key", F.xxhash64("item", "text"))
    sharded = checkpoint_with_stats(assign_shards(keyed, num_parts, ["key"], row_bytes))
    parts = [
        sharded.where(F.col("shard") == shard).select("item", "text")
        for shard in range(num_parts)
    ]
    return BenchmarkMatcher(parts, window)


def _normalize_words(column: pa.Array) -> WordSpans:
    return TextBuffer.of(column).lowered().words(NON_ALPHANUMERIC)


def _spellings(words: WordSpans) -> pa.Array:
    word_bytes = words.texts.data.translate(None, NON_ALPHANUMERIC)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.lengths)),
        pa.py_buffer(word_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words.lengths), buffers)


def _symbol_offsets(words: WordSpans) -> np.ndarray:
    """Return the offset of each text's first word in symbol pairs, plus a trailing sentinel."""
    return words.bounds + np.arange(1, len(words.bounds) + 1)


def _parent_indices(column: pa.ListArray) -> np.ndarray:
    return lengths_to_parent_indices(column.value_lengths().fill_null(0).to_numpy())


def _sorted_union(*columns: pa.ListArray) -> pa.ListArray:
    """Return the sorted, distinct strings in each row across the given list columns."""
    entries = [
        pa.table({"row": _parent_indices(x), "item": x.flatten().cast("string")})
        for x in columns
    ]
    distinct = (
        pa.concat_tables(entries)
        .group_by(["row", "item"], use_threads=False)
        .aggregate([])
    )
    distinct = distinct.sort_by([("row", "ascending"), ("item", "ascending")])
    offsets = np.searchsorted(
        distinct["row"].to_numpy(), np.arange(len(columns[0]) + 1)
    )
    return to_list_array(offsets, distinct["item"].combine_chunks())


def _find_hit_spans(
    words: WordSpans, is_hit: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's runs of matched words, as original code point ranges and word ranges."""
    before_run, last_in_run = np.flatnonzero(is_hit[1:] != is_hit[:-1]).reshape(-1, 2).T
    row_indices = np.searchsorted(_symbol_offsets(words), last_in_run, side="right") - 1
    first_word = before_run - row_indices
    last_word = last_in_run - row_indices - 1
    ends = words.starts[last_word] + words.lengths[last_word]
    offsets = np.array(
        [words.texts.bounds[row_indices] + 1, words.starts[first_word], ends]
    )
    offsets -= np.searchsorted(
        np.flatnonzero(words.texts.octets & 0xC0 == 0x80), offsets
    )
    spans = to_struct_array(start=offsets[1] - offsets[0], end=offsets[2] - offsets[0])
    word_offsets = words.bounds[row_indices]
    hit_words = to_struct_array(
        start=first_word - word_offsets, end=last_word + 1 - word_offsets
    )
    list_offsets = np.searchsorted(row_indices, np.arange(len(words.bounds)))
    return to_list_array(list_offsets, spans), to_list_array(list_offsets, hit_words)
