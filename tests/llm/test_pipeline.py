"""Tests for the corpus pipeline on synthetic documents, with bad records injected per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    write_tables,
)
from tests.llm.test_tokenizer import REFERENCE_TOKENIZER
from tests.support import collect_tuples

QUESTION = generate_text(900, 30)


def insulting(seed):
    return f"{generate_text(seed, 30)} snarfy {generate_text(seed + 1, 30)} grubnik"


def shouted(seed):
    return generate_text(seed, 60).upper().replace(" ", "!! ")


CLEAN_TEXTS = [generate_text(seed, 60) for seed in range(100)]
TRAINING_TEXTS = [
    *CLEAN_TEXTS[:80],
    *map(insulting, range(200, 260, 2)),
    *map(shouted, range(300, 330)),
]
INJECTED_BAD_TEXTS = [
    insulting(400),
    shouted(402),
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} ka",
    f"{generate_text(403, 99)} {QUESTION}",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(TRAINING_TEXTS + INJECTED_BAD_TEXTS + CLEAN_TEXTS[80:]),
        labels=[
            (i, int(i < 110), int(80 <= i < 110)) for i in range(len(TRAINING_TEXTS))
        ],
        benchmark=[(1, QUESTION)],
    )


def test_only_clean_documents_are_tokenized(spark, data_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    assert [row["doc_id"] for row in rows] == [*range(80), *range(145, 165)]
    assert [row["ids"] for row in rows] == list(
        map(REFERENCE_TOKENIZER.encode, CLEAN_TEXTS)
    )


@pytest.mark.parametrize(
    ("position", "dropped"), [(0, {2}), (1, {3}), (2, {4, 5}), (3, {6})]
)
def test_each_filter_drops_expected_documents_and_preserves_columns(
    spark, data_dir, position, dropped
):
    texts = CLEAN_TEXTS[:2] + INJECTED_BAD_TEXTS + [generate_text(7, 100_000)]
    conflicting_cols = (
        "toxicity",
        "tail_probability",
        "component_id",
        "contaminated",
        "document",
    )
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS, *conflicting_cols)
    filtered_df = corpus_pipeline.STAGES[position][1](
        spark, docs_df.union(docs_df), data_dir
    )
    rows = collect_tuples(filtered_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and set(rows) <= set(collect_tuples(docs_df))
        and rows[::2] == rows[1::2]
    )
    assert set(range(len(texts))) - {row[0] for row in rows} == dropped


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
