"""An exact Jaccard self-join of word shingles, with adaptive prefix filtering.

If two ordered sets share ``n`` elements, the ``m``-th of these lies before the last ``n - m`` of
either set. So a prefix that is ``m - 1`` longer than the classic one must match ``m`` times, and
each document uses the ``m`` with the lowest estimated cost (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012).

Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words for a full
shingle yields a single shingle. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from lakeshore.llm.census import BLOCK_BYTES
from lakeshore.llm.prefix_index import count_block_links, join_blocks
from lakeshore.llm.shingles import Shingling
from lakeshore.llm.workspace import MaterializeFn, repartition_and_group, workspace
from lakeshore.operators.components import connected_components
from lakeshore.operators.keyed import lookup_join
from lakeshore.storage.scratch import checkpoint_with_stats

# Fixed overhead per set, measured in shingles, which bounds the number of tiny sets in a block.
_SHINGLES_PER_ROW = 32


def near_duplicate_groups(
    documents: DataFrame,
    shingling: Shingling = Shingling(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    A group of near-duplicates is never expanded into all its pairs. Each set is first compared with
    the most typical set containing each shingle in its prefix, which connects most of a group. The
    full block-wise join then skips only the pairs that are already connected.

    A null, empty or blank text has no shingles and is its own component. Long texts are not
    truncated, and the similarity threshold is inclusive. Rows that share an integer id each produce
    an output row in the same component; rows with a null id are dropped, and other columns are
    ignored. Empty input gives an empty result.
    """
    with workspace(documents.sparkSession) as materialize:
        texts = _select_rows_with_ids(documents, id_column, text_column)
        result = checkpoint_with_stats(
            _assign_components(
                *_prepare_prefix_join(texts, shingling, block_bytes, materialize),
                materialize,
            )
        )
    return result.toDF(id_column, "n_shingles", "component_id")


def count_links(
    documents: DataFrame,
    shingling: Shingling = Shingling(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the result of :func:`near_duplicate_groups`, plus ``n_links`` to other documents.

    Identical sets are deduplicated before comparison, and links are aggregated inside the tasks
    that find them, so pairs are never materialized as rows. Every pair of distinct near-duplicates
    is still verified, which grouping alone does not require. Rows that share an id are merged into
    one document with the lexicographically greatest text. Other edge cases are handled as in
    :func:`near_duplicate_groups`, and a text without words has no links.
    """
    with workspace(documents.sparkSession) as materialize:
        texts = _select_rows_with_ids(documents, id_column, text_column)
        duplicate_ids = materialize(texts.groupBy("id").count().where("count > 1"))
        deduplicated = (
            texts.join(duplicate_ids, "id", "left_semi")
            .groupBy("id")
            .agg(F.max("text"))
        )
        texts = texts.join(duplicate_ids, "id", "left_anti").union(deduplicated)
        members, prefix_join = _prepare_prefix_join(
            texts, shingling, block_bytes, materialize
        )

        copy_counts = materialize(
            members.groupBy("representative").count().toDF("id", "copies")
        )
        link_counts = copy_counts.selectExpr("id", "copies - 1 AS n_links").where(
            "n_links > 0"
        )
        link_counts = (
            link_counts.union(prefix_join.link_counts(copy_counts, materialize))
            .groupBy("id")
            .sum("n_links")
        )
        linked = members.join(
            materialize(link_counts.toDF("representative", "n_links")), "representative"
        )
        groups = _assign_components(members, prefix_join, materialize)
        result = checkpoint_with_stats(
            groups.join(linked.select("id", "n_links"), "id", "left").fillna(0)
        )
    return result.toDF(id_column, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingling: Shingling = Shingling(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that have their group's minimum id or a null id, preserving all columns."""
    groups = near_duplicate_groups(documents, shingling, id_column, text_column)
    duplicates = checkpoint_with_stats(
        groups.where(F.col(id_column) != F.col("component_id")).select(id_column)
    )
    return documents.join(
        duplicates, documents[id_column] == duplicates[id_column], "left_anti"
    )


def similar_pairs(
    documents: DataFrame,
    shingling: Shingling = Shingling(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and each row's ``representative_id``.

    Identical sets are represented by their minimum id. Links are ``left_id < right_id, similarity``
    and grow quadratically with group size, so prefer :func:`near_duplicate_groups` when groups are
    enough. Edge cases are handled as in that function.
    """
    with workspace(documents.sparkSession) as materialize:
        texts = _select_rows_with_ids(documents, id_column, text_column)
        members, prefix_join = _prepare_prefix_join(
            texts, shingling, block_bytes, materialize
        )
        empty_groups = members.selectExpr("id", "id AS group").where("false")
        links = prefix_join.links_across(
            empty_groups, materialize, spanning=False
        ).selectExpr(
            "least(group, other_group) AS left_id",
            "greatest(group, other_group) AS right_id",
            "similarity",
        )
        membership = members.select("id", "representative").toDF(
            id_column, "representative_id"
        )
        return checkpoint_with_stats(links), checkpoint_with_stats(membership)


def _select_rows_with_ids(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    texts = documents.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "id", "text"
    )
    return texts.where("id IS NOT NULL")


def _assign_components(
    members: DataFrame, prefix_join: PrefixJoin, materialize: MaterializeFn
) -> DataFrame:
    """Return each member's ``id``, ``size`` and ``least`` (its component's minimum id)."""
    initial_links = materialize(prefix_join.links_to_leaders()).union(
        members.select("id", "representative")
    )
    groups = connected_components(initial_links).toDF("id", "group")
    cross_group_links = materialize(
        prefix_join.links_across(groups, materialize, spanning=True)
    ).drop("similarity")
    merged_groups = connected_components(cross_group_links).toDF("group", "merged")

    labelled = _with_groups(members, groups).join(merged_groups, "group", "left")
    labelled = materialize(
        labelled.selectExpr("id", "size", "coalesce(merged, group) AS label")
    )
    min_ids = labelled.groupBy("label").agg(F.min("id").alias("least"))
    with_min_ids = labelled.join(
        materialize(min_ids.where("least != label")), "label", "left"
    )
    return with_min_ids.selectExpr("id", "size", "coalesce(least, label) AS least")


def _prepare_prefix_join(
    texts: DataFrame, shingling: Shingling, block_bytes: int, materialize: MaterializeFn
) -> tuple[DataFrame, PrefixJoin]:
    """Return ``id, size, representative`` per ``id, text`` row, and a join of the distinct sets."""
    sets = materialize(shingling.sets(texts, block_bytes, materialize))
    by_fingerprint = sets.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    representatives = by_fingerprint.agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    members = sets.select("id", "size", "fingerprint").join(
        materialize(representatives), "fingerprint", "left"
    )
    members = materialize(
        members.selectExpr("id", "size", "coalesce(first, id) AS representative")
    )

    # A set with shingles found nowhere else has no exact duplicate, so its key includes its id.
    fallback_key = F.unhex(
        F.concat(F.lpad(F.hex("id"), 16, "0"), F.hex(F.xxhash64("size", "shared")))
    )
    linkable = sets.where("matches > 0").groupBy(
        F.coalesce("fingerprint", fallback_key).alias("key")
    )
    first_values = [
        F.first(name).alias(name)
        for name in ("size", "shared", "matches", "typicality")
    ]
    distinct_sets = linkable.agg(F.min("id").alias("id"), *first_values).drop("key")
    return members, PrefixJoin(materialize(distinct_sets), shingling)


@dataclass(frozen=True)
class PrefixJoin:
    """A prefix-filtered similarity join over distinct sets from :meth:`Shingling.sets`.

    Each prefix entry has a ``token`` and the number of shingles ``after`` it in its set. The larger
    set of a pair is the probe side, so the index can store shorter prefixes.
    """

    sets: DataFrame
    shingling: Shingling

    def links_to_leaders(self) -> DataFrame:
        """Return links ``id, other`` from each set to the most typical set for each probe token."""
        leader_candidate = F.expr(
            "struct(-typicality AS rank, id AS other, size AS other_size)"
        )
        leaders = (
            self._index(self.sets)
            .groupBy("token")
            .agg(F.min(leader_candidate).alias("leader"))
        )
        min_overlap = self.shingling.overlap(F.col("size"), F.col("other_size"))
        candidates = (
            lookup_join(
                self._probes(self.sets),
                leaders.select("token", "leader.*"),
                ["token"],
                "inner",
            )
            .where("id != other")
            .where(F.expr("least(after + matches, length, other_size)") >= min_overlap)
            .groupBy("id", "other", "matches")
            .count()
            .where("count >= matches")
        )
        sets = self.sets.select("id", "size", "shared")
        pairs = candidates.join(
            sets.toDF("other", "other_size", "other_shared"), "other"
        )
        overlap = F.array_size(F.array_intersect("shared", "other_shared"))
        return (
            pairs.join(sets, "id").where(overlap >= min_overlap).select("id", "other")
        )

    def links_across(
        self, groups: DataFrame, materialize: MaterializeFn, spanning: bool
    ) -> DataFrame:
        """Return the links between different ``groups``. An unlisted ``id`` is its own group."""
        shingling = self.shingling

        def join_tile(probing: pa.Table, indexed: pa.Table) -> pa.Table:
            return join_blocks(probing, indexed, shingling, spanning)

        tiles = self._tiles(self._blocks(groups, materialize), materialize)
        return tiles.applyInArrow(
            join_tile, "group bigint, other_group bigint, similarity double"
        )

    def link_counts(
        self, copy_counts: DataFrame, materialize: MaterializeFn
    ) -> DataFrame:
        """Return partial counts ``id, n_links`` that sum to the ``copies`` of all linked sets."""
        shingling = self.shingling

        def count_tile(probing: pa.Table, indexed: pa.Table) -> pa.Table:
            return count_block_links(probing, indexed, shingling)

        empty_groups = copy_counts.selectExpr("id", "id AS group").where("false")
        tiles = self._tiles(
            self._blocks(empty_groups, materialize).join(copy_counts, "id"), materialize
        )
        return tiles.applyInArrow(count_tile, "id bigint, n_links bigint")

    def _tiles(
        self, blocks: DataFrame, materialize: MaterializeFn
    ) -> PandasCogroupedOps:
        """Cogroup the probing and indexed sets by block pair, with their columns from ``blocks``.

        Prefix entries are joined to one summary per block, never to each other. This identifies the
        candidate sets for each block pair, and only those are shuffled to the task that joins it.
        """
        sets = materialize(self.sets.join(blocks, "id"))
        probes = self._probes(sets)
        index = self._index(sets)

        def build_join_side(
            entries: DataFrame, other_entries: DataFrame, *block_columns: str
        ) -> GroupedData:
            candidates = self._visits(entries, other_entries).toDF("id", *block_columns)
            # Alias the columns so that the two sides get distinct expression ids.
            aliased_columns = (
                F.col(name).alias(name)
                for name in sets.drop("typicality", "block").columns
            )
            return repartition_and_group(
                materialize(candidates).join(sets.select(*aliased_columns), "id"),
                "probing",
                "indexed",
            )

        probe_side = build_join_side(probes, index, "probing", "indexed")
        return probe_side.cogroup(build_join_side(index, probes, "indexed", "probing"))

    def _blocks(self, groups: DataFrame, materialize: MaterializeFn) -> DataFrame:
        """Assign each set to a block, returning ``id, group, block``.

        Large groups get dedicated blocks; other sets are bucketed by MinHash.
        """
        max_load = self.shingling.block_shingles
        signatures = self.sets.groupBy("id").agg(
            F.min(F.array_min(F.transform("shared", lambda x: F.xxhash64(x)))).alias(
                "signature"
            ),
            F.sum(F.array_size("shared") + _SHINGLES_PER_ROW).alias("load"),
        )
        signatures = materialize(_with_groups(signatures, groups))
        group_flags = signatures.groupBy("group").agg(
            (F.sum("load") > max_load / 16).alias("is_large")
        )
        bucketed = signatures.join(
            materialize(group_flags.where("is_large")), "group", "left"
        ).withColumn("family", F.expr("IF(is_large, xxhash64(group), signature)"))
        split_counts = bucketed.groupBy("family").agg(
            F.ceil(F.sum("load") / max_load).alias("parts")
        )
        return bucketed.join(
            materialize(split_counts.where("parts > 1")), "family", "left"
        ).selectExpr(
            "id",
            "group",
            "xxhash64(family, pmod(xxhash64(id), coalesce(parts, 1))) AS block",
        )

    def _visits(self, entries: DataFrame, other_entries: DataFrame) -> DataFrame:
        """Return ``id, block, other_block`` where ``other_block`` may have a cross-group match."""
        summaries = other_entries.groupBy(
            "token", F.col("block").alias("other_block")
        ).agg(
            F.min("group").alias("first_group"),
            F.max("group").alias("last_group"),
            F.min("size").alias("least_size"),
            F.expr("max(least(after + matches, length)) AS most_room"),
        )
        min_overlap = self.shingling.overlap(F.col("size"), F.col("least_size"))
        return (
            entries.join(summaries, "token")
            .where("group != first_group OR group != last_group")
            .where(F.expr("least(after + matches, length, most_room)") >= min_overlap)
            .select("id", "block", "other_block")
            .distinct()
        )

    def _probes(self, sets: DataFrame) -> DataFrame:
        return _build_prefix_entries(sets, self.shingling.least_overlap(F.col("size")))

    def _index(self, sets: DataFrame) -> DataFrame:
        with_max_matches = sets.withColumn("matches", F.lit(self.shingling.max_matches))
        return _build_prefix_entries(
            with_max_matches, self.shingling.overlap(F.col("size"), F.col("size"))
        )


def _build_prefix_entries(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Explode each set's prefix into one row per token.

    The prefix covers the first ``matches`` tokens shared with any set that meets ``min_overlap``.
    """
    eligible_sets = sets.withColumn("length", F.array_size("shared")).where(
        F.col("length") >= min_overlap
    )
    prefix_length = F.greatest(
        F.col("length") - min_overlap + F.col("matches"), F.lit(0)
    ).cast("int")
    entries = eligible_sets.select(
        "*", F.posexplode(F.slice("shared", 1, prefix_length)).alias("at", "token")
    )
    return entries.withColumn("after", F.expr("length - at - 1")).drop("shared", "at")


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return df.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
