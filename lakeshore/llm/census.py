"""Exact corpus-wide counts of hashed words or shingles, joined back to their documents.

This is a ``groupBy().count()`` joined back to its input, with arrays in place of rows. Documents
are split into blocks and the hash range into shards, both of bounded size. A block sends each shard
its distinct keys once, so even a key that occurs in every document costs only one entry per block.

Block and shard counts both grow with the corpus, so messages would eventually shrink to one key. A
block therefore emits at most ``fan_out`` messages, each for a span of shards. A relay merges about
one block's worth of messages for a span and forwards the combined requests just as a block does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    delta_encode,
    lengths_to_parent_indices,
    pack,
    run_offsets,
    iter_runs,
    unpack_each,
)
from lakeshore.llm.texts import iter_slices
from lakeshore.llm.workspace import MaterializeFn, repartition_and_group

ExtractKeysFn = Callable[
    [pa.RecordBatch], tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]]
]
FinalizeFn = Callable[[np.ndarray, np.ndarray, Sequence[np.ndarray]], pa.Table]

BLOCK_BYTES = 6 << 20

# A block has about a million words, so this leaves over a hundred words per message.
FAN_OUT = 8192

_MESSAGES_SCHEMA = "shard bigint, block bigint, arrays binary"


def count_blocks(documents: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed for the ``text`` column, at least one."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return (documents.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1


def compute_hop_spans(num_destinations: int, fan_out: int) -> list[int]:
    """Return the number of destinations a message covers at each hop, using the fewest hops.

    Each span divides the previous one into at most ``fan_out`` parts, and the last span is 1.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    num_hops = next(n for n in count(1) if fan_out**n >= num_destinations)
    branching_factor = next(n for n in count(1) if n**num_hops >= num_destinations)
    return [branching_factor**hop for hop in reversed(range(num_hops))]


@dataclass(frozen=True)
class ShardedKeyCounter:
    """Counts keys across ``shards`` hash ranges, treating keys below ``min_count`` as absent."""

    shards: int
    block_bytes: int = BLOCK_BYTES
    fan_out: int = FAN_OUT
    min_count: int = 1

    def take(
        self,
        documents: DataFrame,
        extract_keys: ExtractKeysFn,
        finalize: FinalizeFn,
        schema: str,
        materialize: MaterializeFn,
    ) -> DataFrame:
        """Count the keys in documents ``(id, text, ...)`` and finalize each block with the totals.

        ``extract_keys(block)`` returns the block's distinct keys in signed order, their counts, and
        context arrays. ``finalize(totals, numbers, context)`` builds the block's result from each
        key's total count and corpus-wide id (``numbers``). Ids are nearly dense, and small for
        frequent keys. Both are zero for keys below ``min_count``; neither depends on ``fan_out``.
        """
        spans = compute_hop_spans(self.shards, self.fan_out)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch[part]
                for batch in batches
                for part in iter_slices(batch["text"], self.block_bytes)
            )
            for block_id, rows in enumerate(
                blocks, TaskContext.get().partitionId() << 32
            ):
                yield self._questions(block_id, *extract_keys(rows), spans[0])

        # Sort so that a retried task produces the same blocks.
        requests = documents.sortWithinPartitions(*documents.columns).mapInArrow(
            emit_requests, _MESSAGES_SCHEMA
        )
        return _finalize_blocks(
            self._answers(requests, spans, materialize), finalize, schema
        )

    def _questions(
        self,
        block_id: int,
        keys: np.ndarray,
        counts: np.ndarray,
        context: Sequence,
        span: int,
    ) -> pa.RecordBatch:
        # Route the context through a negative shard id that is unique to this block.
        messages = {~block_id: pack(*context)}
        for shard, part in iter_runs(
            (((keys >> 32) + (1 << 31)) * self.shards >> 32) // span
        ):
            messages[shard] = pack(delta_encode(keys[part]), counts[part])
        columns = [list(messages), [block_id] * len(messages), list(messages.values())]
        return pa.record_batch(columns, ["shard", "block", "arrays"])

    def _answers(
        self, requests: DataFrame, spans: Sequence[int], materialize: MaterializeFn
    ) -> DataFrame:
        """Return the request messages with their keys and counts replaced by totals and key ids."""
        span, *remaining_spans = spans

        def count_shard(messages: pa.Table) -> pa.Table:
            return (
                messages if messages["shard"][0].as_py() < 0 else self._tally(messages)
            )

        def forward_requests(messages: pa.Table) -> pa.Table:
            relay_id = messages["relay"][0].as_py()
            return pa.table(
                self._questions(relay_id, *_merge_counts(messages), remaining_spans[0])
            )

        if not remaining_spans:
            return repartition_and_group(requests, "shard").applyInArrow(
                count_shard, _MESSAGES_SCHEMA
            )
        requests = materialize(requests)
        relay_id = F.expr(f"shard * {span} + pmod(xxhash64(block), {span})")
        routed = requests.where("shard >= 0").withColumn("relay", relay_id)
        forwarded = repartition_and_group(routed, "relay").applyInArrow(
            forward_requests, _MESSAGES_SCHEMA
        )
        replies = _finalize_blocks(
            self._answers(forwarded, remaining_spans, materialize),
            _build_replies,
            _MESSAGES_SCHEMA,
        )
        return materialize(replies).union(requests.where("shard < 0"))

    def _tally(self, messages: pa.Table) -> pa.Table:
        """Build the replies for one shard, assigning key ids in descending order of total count."""
        _, totals, senders = _merge_counts(messages)
        totals[totals < self.min_count] = 0
        frequent_indices = np.flatnonzero(totals)
        ranked_indices = frequent_indices[
            np.argsort(-totals[frequent_indices], kind="stable")
        ]
        numbers = np.zeros_like(totals)
        numbers[ranked_indices] = (
            np.arange(len(ranked_indices)) * self.shards + messages["shard"][0].as_py()
        )
        return _build_replies(totals, numbers, senders)


def _merge_counts(
    messages: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the messages' distinct keys, their summed counts, and reply routing metadata."""
    payloads = unpack_each(messages["arrays"])
    keys, counts = zip(*((deltas.cumsum(), counts) for deltas, counts in payloads))
    offsets = lengths_to_offsets(np.array([len(part) for part in keys]))
    keys, counts = np.concatenate(keys), np.concatenate(counts)

    order = np.argsort(keys)
    run_bounds = run_offsets(keys[order])
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = lengths_to_parent_indices(np.diff(run_bounds))
    senders = [
        messages["shard"].to_numpy(),
        messages["block"].to_numpy(),
        offsets,
        inverse_indices,
    ]
    return (
        keys[order[run_bounds[:-1]]],
        np.add.reduceat(counts[order], run_bounds[:-1]),
        senders,
    )


def _build_replies(
    totals: np.ndarray, numbers: np.ndarray, senders: Sequence[np.ndarray]
) -> pa.Table:
    """Build one reply for each message merged by :func:`_merge_counts`."""
    shards, blocks, offsets, inverse_indices = senders
    payloads = [
        pack(totals[inverse_indices[start:end]], numbers[inverse_indices[start:end]])
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {"shard": shards, "block": blocks, "arrays": pa.array(payloads, pa.binary())}
    )


def _finalize_blocks(
    replies_df: DataFrame, finalize: FinalizeFn, schema: str
) -> DataFrame:
    def finalize_block(messages: pa.Table) -> pa.Table:
        context, *replies = unpack_each(messages.sort_by("shard")["arrays"])
        totals, numbers = np.concatenate([np.empty((2, 0), np.int64), *replies], axis=1)
        return finalize(totals, numbers, context)

    return repartition_and_group(replies_df, "block").applyInArrow(
        finalize_block, schema
    )
