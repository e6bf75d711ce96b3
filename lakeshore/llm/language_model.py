"""Score documents with a hierarchical Pitman-Yor bigram language model.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it, and each distinct bigram is a dish. Every table contributes one customer to
a shared root restaurant, whose base distribution is uniform over the vocabulary plus one unknown
word (Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006).

Table counts are Gibbs sampled over the partition grid of :mod:`word_pairs`. In each iteration,
every cell resamples its own bigrams while the other cells' table counts are held fixed (Newman et
al., "Distributed algorithms for topic models", 2009). Each stripe then aggregates its words' table
counts and resamples the root. Counts are never pruned, and only a few totals per stripe are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.llm.arrays import (
    lengths_to_offsets,
    delta_encode,
    lengths_to_parent_indices,
    pack,
    run_offsets,
    unpack_each,
)
from lakeshore.llm.census import BLOCK_BYTES, FAN_OUT
from lakeshore.llm.seating import (
    DISCOUNTS,
    Prior,
    dish_log_likelihood,
    sample_prior,
    resample_table_counts,
    restaurant_log_likelihood,
)
from lakeshore.llm.word_pairs import PartitionGrid, WordPairs, partition_pairs
from lakeshore.llm.workspace import MaterializeFn, repartition_and_group, workspace
from lakeshore.operators.frames import empty
from lakeshore.storage.scratch import checkpoint_with_stats

_SCORES_SCHEMA = """id bigint, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, perplexity double"""
_SEATING_SCHEMA = "cell bigint, tables binary, by_context binary, by_word binary, evidence array<double>"
_STRIPES_SCHEMA = """stripe bigint, contexts binary, root binary, totals array<bigint>,
    evidence array<double>"""

# Log probabilities are shuffled as fixed-point multiples of this unit, so they pack compactly
# and sum exactly.
_LOG_UNIT = -(2.0**-32)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings.

    The first ``burn_in`` iterations are discarded and the next ``samples`` are kept. Each
    iteration makes ``sweeps`` passes over every cell.
    """

    burn_in: int = 2
    samples: int = 3
    sweeps: int = 3
    root: Prior = Prior(discount=0.5, concentration=1.0)
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1 or self.sweeps < 1:
            raise ValueError(
                "samples and sweeps must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class _Totals:
    tokens: int
    words: int
    root_customers: int
    root_tables: int
    prior: Prior


@dataclass(frozen=True)
class _GibbsSample:
    seating: DataFrame
    stripes: DataFrame
    totals: _Totals


def score_documents(
    documents: DataFrame,
    learn_from: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true (all by default) and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Words
    are identified by 64-bit hashes. The result has one row per integer id:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training set size);
    - ``score``: the text's log10 probability, from predictions averaged over the retained samples;
    - ``perplexity``: ``10 ** (-score / n_tokens)``;
    - ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing.

    Null or empty text yields only the end token, and long text is not truncated. Rows with
    duplicate ids all contribute to training and their results are summed. Rows with a null id are
    dropped, and other columns are ignored. Without training data, every token maps to the unknown
    word and both scores are 0. Empty input returns an empty result. The samples are independent of
    partitioning and of ``fan_out``, the maximum number of shuffle records per text block.
    """
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    input_df = documents.select(F.col(id_column).cast("bigint"), text_column, is_train)
    input_df = input_df.toDF("id", "text", "learn").where("id IS NOT NULL")
    with workspace(input_df.sparkSession) as materialize:
        pairs, grid = partition_pairs(input_df, materialize, block_bytes, fan_out)
        if grid.places:
            pair_counts = materialize(_count_training_pairs(pairs, grid))
            chain = _gibbs_chain(pair_counts, grid, sampler, materialize)
            samples = list(
                islice(chain, sampler.burn_in, sampler.burn_in + sampler.samples)
            )
            # Frequent bigrams skew their cells, so salt those cells to score them in parallel.
            num_salts = F.ceil(F.sum("n_tokens") / block_bytes).alias("lanes")
            skewed_cells = materialize(
                pairs.groupBy("cell").agg(num_salts).where("lanes > 1")
            )
            cells = _salt_skewed_cells(
                pairs, _serialize_model_parts(pair_counts, samples, grid), skewed_cells
            )
            totals = [sample.totals for sample in samples]
            scores = checkpoint_with_stats(
                _score_cells(cells, grid, totals, sampler.root)
            )
        else:
            scores = empty(input_df.sparkSession, StructType.fromDDL(_SCORES_SCHEMA))
    return scores.withColumnRenamed("id", id_column)


def _count_training_pairs(pairs: DataFrame, grid: PartitionGrid) -> DataFrame:
    """Count each distinct training bigram per cell and initialise its table count to 1."""

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, part in zip(
                batch["cell"].to_pylist(), WordPairs.each(batch["pairs"])
            ):
                keys = part.contexts * grid.places + part.words
                is_train = np.repeat(part.learned, part.lengths)
                keys, counts = np.unique(keys[is_train], return_counts=True)
                yield pa.record_batch(
                    {"cell": [cell], "dishes": [pack(delta_encode(keys), counts)]}
                )

    def merge_cell_counts(blocks: pa.Table) -> pa.Table:
        parts = [
            (deltas.cumsum(), counts)
            for deltas, counts in unpack_each(blocks["dishes"])
        ]
        keys, counts = np.concatenate(parts, axis=1)
        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        keys = keys[order[run_starts]]
        customers = np.add.reduceat(counts[order], run_starts)
        cell = _Cell(blocks["cell"][0].as_py(), keys, customers, grid)
        seating = cell.report(np.ones_like(customers))
        return seating.append_column("dishes", [[pack(delta_encode(keys), customers)]])

    partial_counts = pairs.select("cell", "pairs").mapInArrow(
        count_block, "cell bigint, dishes binary"
    )
    return repartition_and_group(partial_counts, "cell").applyInArrow(
        merge_cell_counts, f"{_SEATING_SCHEMA}, dishes binary"
    )


class _Cell:
    """Bigram counts for one grid cell, sorted by context and word."""

    def __init__(
        self, number: int, keys: np.ndarray, customers: np.ndarray, grid: PartitionGrid
    ):
        self.number = number
        self.keys = keys
        self.customers = customers
        self.places = grid.places
        self.contexts, self.words = np.divmod(keys, grid.places)

    @classmethod
    def of(cls, parts: pa.Table, grid: PartitionGrid) -> _Cell:
        deltas, customers = next(unpack_each(parts["dishes"]))
        return cls(parts["cell"][0].as_py(), deltas.cumsum(), customers, grid)

    def report(self, tables: np.ndarray) -> pa.Table:
        """Serialise the table counts with partial sums for the cell's row and column stripes."""
        by_context = [
            np.bincount(self.contexts, x, self.places) for x in (self.customers, tables)
        ]
        row = {
            "cell": self.number,
            "tables": pack(tables),
            "by_context": pack(*by_context),
            "by_word": pack(np.bincount(self.words, tables, self.places)),
            "evidence": dish_log_likelihood(self.customers, tables),
        }
        return pa.Table.from_pylist([row])


def _gibbs_chain(
    pair_counts: DataFrame,
    grid: PartitionGrid,
    sampler: SamplerConfig,
    materialize: MaterializeFn,
) -> Iterator[_GibbsSample]:
    """Yield the sampler state after each Gibbs iteration, indefinitely."""
    rng = np.random.default_rng(sampler.seed)

    def update_global_state(
        seating: DataFrame, root_weight: float, step: int
    ) -> _GibbsSample:
        stripes = materialize(_resample_root(seating, grid, root_weight, sampler, step))
        stripe_stats = sorted(stripes.select("stripe", "totals", "evidence").collect())
        prior = sample_prior(
            np.sum([row.evidence for row in stripe_stats], axis=0), rng
        )
        totals = np.sum([row.totals for row in stripe_stats], axis=0).tolist()
        return _GibbsSample(seating, stripes, _Totals(*totals, prior))

    sample = update_global_state(pair_counts, root_weight=0.0, step=0)
    for step in count(1):
        new_table_weight = sampler.root.draw_opening_weight(
            sample.totals.root_tables, rng
        )
        parts = _serialize_model_parts(pair_counts, [sample], grid)
        seating = materialize(
            _resample_contexts(parts, grid, sample.totals, sampler, step)
        )
        sample = update_global_state(
            seating, new_table_weight / (sample.totals.words + 1), step
        )
        yield sample


def _serialize_model_parts(
    pair_counts: DataFrame, samples: Sequence[_GibbsSample], grid: PartitionGrid
) -> DataFrame:
    """Return each cell's model state for the samples, with one binary column populated per row."""
    parts = [pair_counts.select("cell", "dishes")]
    for sample_idx, sample in enumerate(samples):
        sample_col = F.lit(sample_idx).alias("sample")
        parts.append(sample.seating.select("cell", "tables", sample_col))
        parts.append(
            grid.along_row(sample.stripes.select("stripe", "contexts", sample_col))
        )
        parts.append(
            grid.along_column(sample.stripes.select("stripe", "root", sample_col))
        )
    return _union_by_name(*parts)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _resample_contexts(
    model: DataFrame,
    grid: PartitionGrid,
    totals: _Totals,
    sampler: SamplerConfig,
    step: int,
) -> DataFrame:
    prior, root = totals.prior, sampler.root

    def resample_cell(parts: pa.Table) -> pa.Table:
        cell = _Cell.of(parts, grid)
        (tables,) = next(unpack_each(parts["tables"]))
        _, context_tables = next(unpack_each(parts["contexts"]))
        root_customers, root_tables = next(unpack_each(parts["root"]))
        rng = np.random.default_rng([sampler.seed, step, 1, cell.number])

        # A bigram seen once always has exactly one table, so it needs no resampling.
        active = np.flatnonzero(cell.customers > 1)
        offsets = run_offsets(cell.contexts[active])
        contexts = cell.contexts[active[offsets[:-1]]]
        context_idx = lengths_to_parent_indices(np.diff(offsets))
        words, word_idx = np.unique(cell.words[active], return_inverse=True)
        for _ in range(sampler.sweeps):
            root_counts = root_customers[words]
            discounted = root_counts - root.discount * np.minimum(
                root_tables[words], root_counts
            )
            mass = rng.standard_gamma(discounted)
            parent_probs = mass / (root.concentration + totals.root_customers)
            new_table_weights = prior.draw_opening_weight(context_tables[contexts], rng)
            weights = new_table_weights[context_idx] * parent_probs[word_idx]
            delta = (
                resample_table_counts(
                    cell.customers[active], weights, prior.discount, rng
                )
                - tables[active]
            )
            tables[active] += delta
            np.add.at(context_tables, cell.contexts[active], delta)
            np.add.at(root_customers, cell.words[active], delta)
        return cell.report(tables)

    return repartition_and_group(model, "cell").applyInArrow(
        resample_cell, _SEATING_SCHEMA
    )


def _resample_root(
    seating: DataFrame,
    grid: PartitionGrid,
    weight: float,
    sampler: SamplerConfig,
    step: int,
) -> DataFrame:
    def resample_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, tables, root_customers = np.zeros((3, grid.places), np.int64)
        log_likelihood = np.zeros((len(DISCOUNTS), 1))
        for batch in batches:
            stripe = batch["stripe"][0].as_py()
            for cell_customers, cell_tables in unpack_each(batch["by_context"]):
                customers += cell_customers
                tables += cell_tables
            for (cell_root_customers,) in unpack_each(batch["by_word"]):
                root_customers += cell_root_customers
            by_cell = (
                batch["evidence"].flatten().to_numpy().reshape(-1, len(DISCOUNTS), 1)
            )
            log_likelihood += by_cell.sum(axis=0)

        rng = np.random.default_rng([sampler.seed, step, 2, stripe])
        root_tables = resample_table_counts(
            root_customers, weight, sampler.root.discount, rng
        )
        row = {
            "stripe": stripe,
            "contexts": pack(customers, tables),
            "root": pack(root_customers, root_tables),
            "totals": [
                customers.sum(),
                np.count_nonzero(root_customers),
                root_customers.sum(),
                root_tables.sum(),
            ],
            "evidence": (
                log_likelihood + restaurant_log_likelihood(customers, tables)
            ).ravel(),
        }
        yield pa.RecordBatch.from_pylist([row])

    partial_sums = _union_by_name(
        seating.selectExpr(f"cell DIV {grid.side} AS stripe", "by_context", "evidence"),
        seating.selectExpr(f"cell % {grid.side} AS stripe", "by_word"),
    )
    return repartition_and_group(partial_sums, "stripe").applyInArrow(
        resample_stripe, _STRIPES_SCHEMA
    )


def _salt_skewed_cells(
    pairs: DataFrame, model: DataFrame, skewed_cells: DataFrame
) -> DataFrame:
    """Add a salt (``lane``) to each cell's bigrams and replicate its model for every salt value."""
    num_salts = F.coalesce("lanes", F.lit(1))
    salt = F.pmod(F.xxhash64("block"), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return _union_by_name(
        pairs.join(skewed_cells, "cell", "left").withColumn("lane", salt),
        model.join(skewed_cells, "cell", "left").withColumn(
            "lane", F.explode(all_salts)
        ),
    )


class _Predictor:
    """Predictive probabilities for one cell, averaged over the Gibbs samples."""

    def __init__(
        self,
        parts: pa.Table,
        grid: PartitionGrid,
        samples: Sequence[_Totals],
        root: Prior,
    ):
        self._cell = cell = _Cell.of(parts, grid)
        self._keys = np.append(cell.keys, -1)
        self._own = np.zeros(len(cell.keys) + 1)
        self._backoff, self._parent = np.empty((2, grid.places, len(samples)))
        states = zip(
            samples, *(unpack_each(parts[x]) for x in ("tables", "contexts", "root"))
        )
        for sample_idx, (
            totals,
            (tables,),
            (counts, context_tables),
            root_state,
        ) in enumerate(states):
            self._own[:-1] += totals.prior.own_share(
                cell.customers, tables, counts[cell.contexts]
            )
            self._backoff[:, sample_idx] = totals.prior.parent_share(
                counts, context_tables
            )
            root_backoff = root.parent_share(totals.root_customers, totals.root_tables)
            discounted_probs = root.own_share(*root_state, totals.root_customers)
            self._parent[:, sample_idx] = discounted_probs + root_backoff / (
                totals.words + 1
            )
        self.context_counts = counts

    def chances(self, pairs: WordPairs) -> np.ndarray:
        keys = pairs.contexts * self._cell.places + pairs.words
        pair_idx = np.searchsorted(self._cell.keys, keys)
        backoff = self._backoff.take(pairs.contexts, 0)
        parent_probs = self._parent.take(pairs.words, 0)
        discounted_probs = self._own[pair_idx] * (self._keys[pair_idx] == keys)
        return (
            discounted_probs + np.einsum("ts,ts->t", backoff, parent_probs)
        ) / parent_probs.shape[1]


def _score_cells(
    cells: DataFrame, grid: PartitionGrid, samples: Sequence[_Totals], root: Prior
) -> DataFrame:
    train_tokens = samples[0].tokens
    smoothed_total = train_tokens + 0.5 * (samples[0].words + 1)

    def score_salted_cell(parts: pa.Table) -> pa.Table:
        predictor = _Predictor(
            parts.drop_columns("pairs").sort_by("sample"), grid, samples, root
        )
        sums = []
        for pairs in WordPairs.each(parts["pairs"]):
            # A text's contexts are a permutation of its tokens, so they give the same unigram sums.
            counts = predictor.context_counts[pairs.contexts]
            starts = lengths_to_offsets(pairs.lengths)[:-1]
            log_probs = np.log10(
                [(counts + 0.5) / smoothed_total, predictor.chances(pairs)]
            )
            quantised = np.rint(
                np.add.reduceat(log_probs, starts, axis=1) / _LOG_UNIT
            ).astype(np.int64)
            oov_counts = np.add.reduceat(counts == 0, starts, dtype=np.int64)
            sums.append(
                pack(delta_encode(pairs.ids), pairs.lengths, oov_counts, *quantised)
            )
        return pa.table(
            {"block": parts["block"].drop_null(), "sums": pa.array(sums, pa.binary())}
        )

    def aggregate_block(parts: pa.Table) -> pa.Table:
        sums = [
            (deltas.cumsum(), *rest) for deltas, *rest in unpack_each(parts["sums"])
        ]
        ids, *columns = np.concatenate(sums, axis=1)
        ids, doc_idx = np.unique(ids, return_inverse=True)
        totals = [np.bincount(doc_idx, column) for column in columns]
        return pa.table([ids, *totals], ["id", "tokens", "unknown", "base", "model"])

    partial_sums = repartition_and_group(cells, "cell", "lane").applyInArrow(
        score_salted_cell, "block bigint, sums binary"
    )
    by_document = repartition_and_group(partial_sums, "block").applyInArrow(
        aggregate_block,
        "id bigint, tokens double, unknown double, base double, model double",
    )
    score = F.sum("model") * _LOG_UNIT
    return by_document.groupBy("id").agg(
        F.expr("bigint(sum(tokens)) AS n_tokens"),
        F.expr("bigint(sum(tokens - unknown)) AS n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.sum("base") * _LOG_UNIT).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.sum("tokens")).alias("perplexity"),
    )
