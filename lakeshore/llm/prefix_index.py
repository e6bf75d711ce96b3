"""Set similarity join of two blocks within a task, using adaptive prefix filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from lakeshore.llm.shingles import Shingling


class PrefixIndex:
    """An inverted index over the longest prefix of each set that any probe can require."""

    def __init__(self, sets: pa.Table, shingling: Shingling):
        self._shingling = shingling
        self._sizes = sets["size"].to_numpy()
        self._lengths = pc.list_value_length(sets["shared"]).to_numpy()
        self._bounds, row_idx = lengths_to_offsets(
            self._lengths
        ), lengths_to_parent_indices(self._lengths)
        tokens = pc.list_flatten(sets["shared"]).to_numpy()
        self._tokens, self._codes = np.unique(tokens, return_inverse=True)

        suffix_lengths = self._bounds[row_idx + 1] - 1 - np.arange(len(tokens))
        min_suffix_lengths = (
            shingling.overlap(self._sizes, self._sizes) - shingling.max_matches
        )
        postings = np.flatnonzero(suffix_lengths >= min_suffix_lengths[row_idx])
        postings = postings[np.argsort(self._codes[postings])]
        self._holders = row_idx[postings]
        self._after = suffix_lengths[postings]
        self._lists = np.searchsorted(
            self._codes[postings], np.arange(len(self._tokens) + 1)
        )

    def probe(
        self,
        shared_tokens: np.ndarray,
        size: int,
        min_matches: int,
        is_eligible: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible rows that match the probe set, and their Jaccard similarities.

        Eligible sets must be no larger than ``size``.
        """
        codes = np.searchsorted(self._tokens[:-1], shared_tokens)
        known = np.flatnonzero(self._tokens[codes] == shared_tokens)
        codes = codes[known]
        suffix_lengths = len(shared_tokens) - 1 - known
        min_overlaps = self._shingling.overlap(size, self._sizes)

        in_prefix = suffix_lengths + min_matches >= self._shingling.least_overlap(size)
        starts = self._lists[codes[in_prefix]]
        counts = self._lists[codes[in_prefix] + 1] - starts
        postings = concat_ranges(starts, counts)
        posting_rows = self._holders[postings]
        overlap_bounds = (
            np.minimum(
                self._after[postings], np.repeat(suffix_lengths[in_prefix], counts)
            )
            + min_matches
        )
        match_counts = np.bincount(
            posting_rows[overlap_bounds >= min_overlaps[posting_rows]],
            minlength=len(min_overlaps),
        )
        is_long_enough = np.minimum(self._lengths, len(shared_tokens)) >= min_overlaps
        candidates = np.flatnonzero(
            is_eligible & is_long_enough & (match_counts >= min_matches)
        )

        in_probe = np.zeros(len(self._tokens), bool)
        in_probe[codes] = True
        common = in_probe[
            self._codes[
                concat_ranges(self._bounds[candidates], self._lengths[candidates])
            ]
        ]
        overlaps = np.add.reduceat(
            common, lengths_to_offsets(self._lengths[candidates])[:-1], dtype=np.int64
        )
        is_match = overlaps >= min_overlaps[candidates]
        return (
            candidates[is_match],
            (overlaps / (size + self._sizes[candidates] - overlaps))[is_match],
        )


def join_blocks(
    probes: pa.Table, sets: pa.Table, shingling: Shingling, spanning: bool
) -> pa.Table:
    """Return ``group, other_group, similarity`` edges from probes to smaller sets in other groups.

    If ``spanning`` is true, skip groups that are already connected by earlier edges.
    """
    if not len(probes) or not len(sets):
        return pa.table({})
    index = PrefixIndex(sets, shingling)
    ids, sizes, groups = (sets[name].to_numpy() for name in ("id", "size", "group"))
    labels = np.concatenate([groups, probes["group"].to_numpy()])
    edges = []

    probe_columns = (
        probes[name].to_pylist() for name in ("id", "size", "group", "matches")
    )
    for row, (shared_tokens, probe_id, size, group, min_matches) in enumerate(
        zip(probes["shared"], *probe_columns)
    ):
        label = labels[len(sets) + row]
        is_smaller = (sizes < size) | ((sizes == size) & (ids < probe_id))
        is_eligible = is_smaller & (labels[: len(sets)] != label)
        rows, similarities = index.probe(
            shared_tokens.values.to_numpy(), size, min_matches, is_eligible
        )
        if spanning and len(rows):
            matched_labels, first_idx = np.unique(labels[rows], return_index=True)
            rows = rows[first_idx]
            similarities = similarities[first_idx]
            labels[np.isin(labels, matched_labels)] = label
        edges.append((np.full(len(rows), group), groups[rows], similarities))
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["group", "other_group", "similarity"]
    )


def count_block_links(
    probes: pa.Table, sets: pa.Table, shingling: Shingling
) -> pa.Table:
    """Return ``id, n_links`` for both endpoints of the edges from probes to smaller sets.

    Each edge is weighted by the ``copies`` of its other endpoint. Edges are counted per probe and
    never stored.
    """
    if not len(probes) or not len(sets):
        return pa.table({})
    index = PrefixIndex(sets, shingling)
    ids, sizes, copies = (sets[name].to_numpy() for name in ("id", "size", "copies"))
    set_degrees = np.zeros(len(sets), np.int64)
    probe_degrees = []

    probe_columns = (
        probes[name].to_pylist() for name in ("id", "size", "copies", "matches")
    )
    for shared_tokens, probe_id, size, probe_copies, min_matches in zip(
        probes["shared"], *probe_columns
    ):
        is_smaller = (sizes < size) | ((sizes == size) & (ids < probe_id))
        rows, _ = index.probe(
            shared_tokens.values.to_numpy(), size, min_matches, is_smaller
        )
        set_degrees[rows] += probe_copies
        probe_degrees.append(copies[rows].sum())
    endpoint_ids = np.append(ids, probes["id"].to_numpy())
    counts = np.append(set_degrees, probe_degrees)
    return pa.table({"id": endpoint_ids[counts > 0], "n_links": counts[counts > 0]})
