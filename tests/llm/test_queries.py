"""Test the queries against sample, edge-case and empty tables."""

import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeshore.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    write_tables,
)
from tests.llm.test_tokenizer import REFERENCE_TOKENIZER
from tests.support import assert_matches_sql, sample_data_path

QUERIES_WITH_SQL = [
    (queries.search_embeddings, queries_sql.TOP_INNER_PRODUCTS, []),
    (queries.score_perplexity, queries_sql.WORD_COUNT_SCORES, ["score", "perplexity"]),
    (
        queries.shard_documents,
        queries_sql.BALANCED_SHARDS,
        ["text_crc32", "law", "grown_shard"],
    ),
    (queries.find_contamination, queries_sql.BENCHMARK_HITS, []),
    (queries.group_near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS, []),
]
QUERIES_WITHOUT_SQL = [
    queries.tokenize_documents,
    queries.score_toxicity,
    queries.grade_quality,
    queries.identify_languages,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    vectors = [
        [0.5, -0.001],
        [0.5, -0.001],
        [1.0],
        [],
        None,
        [math.nan],
        [math.inf],
        [None, 1.0],
    ]
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (i, text, [None, "aa", "bb"][i % 3])
            for i, text in enumerate(
                [*EDGE_CASE_TEXTS, generate_text(0, 60), generate_text(0, 58)]
            )
        ],
        labels=[(i, [0, 1, None][i % 3], [None, 0, 1, 0][i % 4]) for i in range(20)],
        benchmark=[
            (1, generate_text(0, 15)),
            (10, "ONE"),
            (10, "again"),
            (2, None),
            (3, ""),
        ],
        embeddings=[(25 * i, vector) for i, vector in enumerate(vectors)],
    )
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": sample_data_path("sf0.001"),
        "odd": edge_case_dir,
        "empty": empty_dir,
    }


def read_column_by_doc_id(table, column, data_dir):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "sql", "free"),
    QUERIES_WITH_SQL,
    ids=[x[0].__name__ for x in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, folders, query, sql, free, data):
    assert_matches_sql(query(spark, folders[data]).drop(*free), sql, folders[data])


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_returns_one_row_per_document_without_nulls_or_nans(
    spark, folders, query, data
):
    rows = collect_sorted_by_id(query(spark, folders[data]))
    assert [row["doc_id"] for row in rows] == sorted(
        read_column_by_doc_id("documents", "text", folders[data])
    )
    assert all(
        value is not None and value == value for row in rows for value in row.values()
    )


def test_checksums_match_reference_tokenizer_and_source_text(spark, folders):
    texts = read_column_by_doc_id("documents", "text", folders["sample"])
    for row in collect_sorted_by_id(
        queries.tokenize_documents(spark, folders["sample"])
    ):
        ids = REFERENCE_TOKENIZER.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(REFERENCE_TOKENIZER.decode(ids).encode()).hexdigest()
        )
    for row in collect_sorted_by_id(queries.shard_documents(spark, folders["sample"])):
        assert row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())


@pytest.mark.parametrize(
    ("query", "predicted", "table", "label"),
    [
        (queries.score_toxicity, "predicted", "labels", "toxic"),
        (queries.grade_quality, "keep", "labels", "quality"),
        (queries.identify_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_every_class_has_high_recall_on_held_out_documents(
    spark, query, predicted, table, label
):
    true_labels = read_column_by_doc_id(table, label, sample_data_path("sf0.1"))
    rows = collect_sorted_by_id(
        query(spark, sample_data_path("sf0.1")).where("held_out")
    )
    for value in set(true_labels.values()):
        is_correct = [
            row[predicted] == value
            for row in rows
            if true_labels.get(row["doc_id"]) == value
        ]
        assert np.mean(is_correct) >= 0.9
