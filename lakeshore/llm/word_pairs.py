"""2D partitioning of a corpus's sparse bigram matrix into a square grid of cells.

Word ids are distributed across ``side`` stripes, and each word has a local index within its stripe.
A bigram's grid row is the stripe of its first word, and its column is the stripe of its second.
Each cell therefore needs statistics from only two stripes, and the bigrams of a frequent word are
spread over ``side`` cells, which limits skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import (
    delta_encode,
    lengths_to_parent_indices,
    pack,
    run_offsets,
    iter_runs,
    unpack_each,
)
from lakeshore.llm.census import ShardedKeyCounter, count_blocks, compute_hop_spans
from lakeshore.llm.texts import WHITESPACE, TextBuffer, iter_slices
from lakeshore.llm.workspace import MaterializeFn, repartition_and_group

# Sentinel hash for the end of a text. When used as a context, it marks the start of a text.
_BOUNDARY_TOKEN = 0

# Approximate bytes of text per token.
_TOKEN_BYTES = 6

_PARTITIONED_PAIRS_SCHEMA = "cell bigint, block bigint, n_tokens bigint, places bigint, pairs binary, offsets binary"


@dataclass(frozen=True)
class PartitionGrid:
    """Grid dimensions: ``side`` stripes with ``places`` words per stripe."""

    side: int
    places: int

    def along_row(self, stripes: DataFrame) -> DataFrame:
        """Explode ``stripe`` into one row per ``cell`` that uses its words as contexts."""
        return self._to_cells(stripes, F.col("stripe") * self.side, 1)

    def along_column(self, stripes: DataFrame) -> DataFrame:
        """Explode ``stripe`` into one row per ``cell`` that uses its words as next words."""
        return self._to_cells(stripes, F.col("stripe"), self.side)

    def _to_cells(self, stripes: DataFrame, first_cell, step: int) -> DataFrame:
        cells = F.sequence(first_cell, first_cell + (self.side - 1) * step, F.lit(step))
        return stripes.withColumn("cell", F.explode(cells)).drop("stripe")


@dataclass(frozen=True)
class WordPairs:
    """Bigrams from one block of documents that fall in one cell, grouped by document."""

    contexts: np.ndarray
    words: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    learned: np.ndarray

    @classmethod
    def each(cls, column: pa.Array | pa.ChunkedArray) -> Iterator[WordPairs]:
        for contexts, words, id_deltas, lengths, is_training in unpack_each(column):
            yield cls(contexts, words, id_deltas.cumsum(), lengths, is_training > 0)

    @classmethod
    def joined(cls, column: pa.ChunkedArray) -> WordPairs:
        """Deserialize and concatenate all values in the column."""
        parts = (
            (x.contexts, x.words, x.ids, x.lengths, x.learned) for x in cls.each(column)
        )
        return cls(*map(np.concatenate, zip(*parts)))


def partition_pairs(
    documents: DataFrame, materialize: MaterializeFn, block_bytes: int, fan_out: int
) -> tuple[DataFrame, PartitionGrid]:
    """Partition the documents' bigrams into grid cells of roughly one block each.

    Takes ``id, text, learn`` rows and returns ``cell, block, n_tokens, pairs`` rows and the grid.
    Each block emits at most ``fan_out`` rows. If there are more cells than that, bigrams are first
    routed to ranges of cells, then each range is regrouped into new blocks and partitioned again.
    """
    n_blocks = count_blocks(documents, block_bytes)
    side = math.isqrt(n_blocks)
    first_span, *remaining_spans = compute_hop_spans(side * side, fan_out)
    counter = ShardedKeyCounter(n_blocks, block_bytes, fan_out)
    pairs = materialize(
        counter.take(
            documents,
            _describe,
            partial(_partition_block, side, first_span),
            _PARTITIONED_PAIRS_SCHEMA,
            materialize,
        )
    )
    for span in remaining_spans:
        pairs = materialize(_repartition_pairs(pairs, span, block_bytes, materialize))
    return pairs.drop("places", "offsets"), PartitionGrid(
        side, pairs.agg(F.max("places")).first()[0] or 0
    )


def _describe(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    tokens, lengths = [], []
    for text_slice in iter_slices(block["text"]):
        words = TextBuffer.of(block["text"][text_slice]).lowered().words(WHITESPACE)
        tokens.append(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _BOUNDARY_TOKEN)
        )
        lengths.append(words.counts + 1)
    # Dictionary encoding in order of first appearance gives frequent words small codes.
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    order = np.argsort(keys)
    is_training = block["learn"].to_numpy(zero_copy_only=False)
    block_state = [
        codes,
        order,
        block["id"].to_numpy(),
        np.concatenate(lengths),
        is_training,
    ]
    return keys[order], np.bincount(codes)[order], block_state


def _partition_block(
    side: int, span: int, _totals: np.ndarray, numbers: np.ndarray, notes: Sequence
) -> pa.Table:
    codes, order, ids, lengths, is_training = notes
    local_indices, stripes = (
        part[codes] for part in np.divmod(numbers[np.argsort(order)], side)
    )
    # Every text ends with a boundary token, so rolling by one makes it each first word's context.
    contexts = np.roll(local_indices, 1)
    cells = np.roll(stripes, 1) * side + stripes
    block_metadata = {"block": ids[0], "places": local_indices.max() + 1}
    return _build_messages(
        WordPairs(contexts, local_indices, ids, lengths, is_training),
        cells,
        span,
        block_metadata,
    )


def _repartition_pairs(
    pairs: DataFrame, span: int, block_bytes: int, materialize: MaterializeFn
) -> DataFrame:
    def repartition_block(messages: pa.Table) -> pa.Table:
        offsets = unpack_each(messages["offsets"])
        cells = [
            first_cell + cell_offsets
            for first_cell, (cell_offsets,) in zip(
                messages["cell"].to_pylist(), offsets
            )
        ]
        block_metadata = {
            "block": messages["block"][0].as_py(),
            "places": messages["places"].to_numpy().max(),
        }
        return _build_messages(
            WordPairs.joined(messages["pairs"]),
            np.concatenate(cells),
            span,
            block_metadata,
        )

    # Salt by token count, so that a cell range skewed by a frequent bigram gets more blocks.
    n_blocks = F.ceil(F.sum("n_tokens") * _TOKEN_BYTES / block_bytes).alias("blocks")
    with_block_counts = pairs.join(
        materialize(pairs.groupBy("cell").agg(n_blocks)), "cell"
    )
    salted = with_block_counts.withColumn(
        "block", F.expr("xxhash64(cell, pmod(xxhash64(block), blocks))")
    )
    return repartition_and_group(salted, "block").applyInArrow(
        repartition_block, _PARTITIONED_PAIRS_SCHEMA
    )


def _build_messages(
    pairs: WordPairs, cells: np.ndarray, span: int, block: dict
) -> pa.Table:
    """Build one row per cell range, with its first ``cell`` and each bigram's offset from it."""
    targets = cells // span
    order = np.argsort(targets.astype(np.min_scalar_type(targets.max())), kind="stable")
    parent_indices = lengths_to_parent_indices(pairs.lengths)
    messages = []
    for target, run_slice in iter_runs(targets[order]):
        token_indices = order[run_slice]
        doc_offsets = run_offsets(parent_indices[token_indices])
        doc_indices = parent_indices[token_indices[doc_offsets[:-1]]]
        doc_fields = (
            delta_encode(pairs.ids[doc_indices]),
            np.diff(doc_offsets),
            pairs.learned[doc_indices],
        )
        message = {
            "cell": target * span,
            "n_tokens": len(token_indices),
            "pairs": pack(
                pairs.contexts[token_indices], pairs.words[token_indices], *doc_fields
            ),
            "offsets": pack(cells[token_indices] % span) if span > 1 else b"",
        }
        messages.append(block | message)
    return pa.Table.from_pylist(messages)
