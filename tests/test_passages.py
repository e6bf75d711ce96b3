"""Tests for text chunking and embedding."""

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest

from lakeshore.models.embedding import QUERY_TASK, WORD, HashingModel, LazyModel, embed
from lakeshore.operators.passages import split_documents
from lakeshore.plans import documents_sql
from lakeshore.sources.exports import read_table
from tests.support import assert_matches_sql, records, collect_tuples, write_table


def collect_chunk_texts(spark, body, size, overlap):
    chunks_df = split_documents(
        spark.createDataFrame([(body,)], "body string"), size, overlap
    )
    return [text for _, text in collect_tuples(chunks_df, "chunk_index", "text")]


@pytest.mark.parametrize(
    ("body", "size", "overlap", "expected"),
    [
        (None, 4, 1, []),
        ("", 4, 1, []),
        (" ab ", 4, 1, [" ab "]),
        ("\n" * 6, 4, 1, []),
        ("aaa bbb ccc", 7, 2, ["aaa bbb", "bbccc"]),
        ("aaa bbb ccc", 7, 0, ["aaa bbb", "ccc"]),
        ("abcdefghij", 4, 1, ["abcd", "defgh", "hij"]),
        ("abcde f", 4, 1, ["abcd", "de", "ef"]),
        ("  a  b cccc", 4, 1, ["a  b", "bcccc"]),
        ("ab\n\n\ncd", 4, 0, ["ab", "\ncd"]),
        ("😀😀😀😀😀", 4, 9, ["😀😀😀😀", "😀😀😀😀😀"]),
    ],
)
def test_splits_text_into_expected_chunks(spark, body, size, overlap, expected):
    assert collect_chunk_texts(spark, body, size, overlap) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 12])
def test_chunking_random_text_matches_greedy_packing_sql(spark, tmp_path, size):
    rng = random.Random(size)
    bodies = (
        "".join(
            rng.choices(
                "a😀 \n\r", [rng.random() for _ in range(5)], k=rng.randrange(60)
            )
        )
        for _ in range(1500)
    )
    uploads = [
        {"upload_id": n, "source_uri": "", "body": body}
        for n, body in enumerate(bodies)
    ]
    data_dir = write_table(tmp_path, "support_docs", uploads)
    chunks_df = split_documents(read_table(spark, data_dir, "support_docs"), size, 2)
    chunks_cte = documents_sql.chunks("support_docs", size, 2)
    sql = (
        f"WITH {chunks_cte} SELECT upload_id, chunk_index, content AS text FROM chunks"
    )
    assert_matches_sql(
        chunks_df.select("upload_id", "chunk_index", "text"), sql, data_dir
    )


@pytest.mark.parametrize("unit", ["a😀", "word ", "\n", "line\n", " "])
def test_chunking_long_text_preserves_non_separator_characters(spark, unit):
    body = unit * 200_000 + "end"
    chunks = collect_chunk_texts(spark, body, 800, 0)
    assert all(1 <= len(chunk) <= 800 for chunk in chunks)
    assert "".join("".join(chunks).split()) == "".join(body.split())


@pytest.mark.parametrize(("size", "overlap"), [(0, 0), (10, -1)])
def test_chunking_raises_on_invalid_size_or_overlap(spark, size, overlap):
    with pytest.raises(ValueError, match="must"):
        collect_chunk_texts(spark, "text", size, overlap)


def test_word_pattern_matches_exactly_unicode_letters_and_numbers():
    for character in map(chr, range(sys.maxunicode + 1)):
        assert bool(WORD.match(character)) == (
            unicodedata.category(character)[0] in "LN"
        )


def test_hashing_model_accumulates_signed_word_counts():
    expected = np.zeros(64)
    for word in ("ñu", "e", "355", "ñu"):
        word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        expected[word_hash % 64] += -1 if word_hash >= 2**31 else 1
    vectors = HashingModel()(["¿ÑU, E-355?\n\tñu", "…"], QUERY_TASK)
    assert vectors.tolist() == [expected.tolist(), [0.0] * 64]


def test_model_loads_once_and_receives_bounded_batches_without_nulls(spark):
    def load_model():
        calls = []

        def model(texts, task):
            calls.append(texts)
            return [
                [int(text), len(texts), len(calls), task == QUERY_TASK]
                for text in texts
            ]

        return model

    texts_df = spark.range(602, numPartitions=1).selectExpr(
        "id", "string(nullif(id, 3)) AS content"
    )
    rows = records(embed(texts_df, LazyModel(load_model, 4), QUERY_TASK))
    assert rows.pop(3)["embedding"] is None
    assert all(row["embedding"][0] == row["id"] for row in rows)
    assert {tuple(row["embedding"][1:]) for row in rows} == {
        (250, 1, 1),
        (250, 2, 1),
        (101, 3, 1),
    }


@pytest.mark.parametrize(
    ("vectors", "complaint"),
    [
        ([[1.0]], "1 vectors for 2 texts"),
        ([[1.0], [float("nan")]], "finite numbers"),
        ([[1.0, 2.0], [1.0, 2.0]], "vectors of 1 finite"),
    ],
)
def test_embed_raises_on_missing_or_invalid_vectors(spark, vectors, complaint):
    texts_df = spark.range(2, numPartitions=1).selectExpr("string(id) AS content")
    with pytest.raises(Exception, match=complaint):
        embed(texts_df, LazyModel(lambda: lambda texts, task: vectors, 1)).collect()
