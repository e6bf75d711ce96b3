"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import pytest

from lakeshore.llm.decontamination import compile_benchmark
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words_of,
)

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id int, text string")


def test_questions_and_answers_are_found_at_their_original_offsets(spark):
    items = [
        (10, "Which café sells red tea?", "The one by the mill"),
        (9, None, "red TEA"),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id int, question string, answer string"
    )
    text = "Ünïcödé 😀 first. WHICH  café, sells\nred-tea?! Well: the one by the mill"
    matcher = compile_benchmark(benchmark_df, ["question", "answer"], window=4)
    _, row = collect_sorted_by_id(
        matcher.scan(documents(spark, ["é red", text]).coalesce(1))
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHICH  café, sells\nred-tea",
        "the one by the mill",
    ]
    assert (row["n_words"], row["n_hit"], row["items"]) == (14, 10, ["10", "9"])


@pytest.mark.parametrize("max_bytes", [1 << 20, 50], ids=["one automaton", "in parts"])
def test_hits_match_brute_force_ngram_search(spark, max_bytes):
    items = [
        (i, generate_text(i, length, "a b"))
        for i, length in enumerate([2, 3, 3, 4, 9, 30])
    ]
    items += [
        items[4],
        (40, items[4][1]),
        (None, "again"),
        (41, None),
        (42, "?!"),
        (43, "ÄPFEL"),
    ]
    texts = [
        generate_text(100 + seed, 3 * seed, "a b") for seed in range(40)
    ] + EDGE_CASE_TEXTS
    texts.append(generate_text(7, 200_000) + " " + items[5][1])
    matcher = compile_benchmark(
        make_benchmark_df(spark, items), window=4, max_bytes=max_bytes
    )

    ngram_index = {}
    for item_id, text in items:
        words = words_of(text, SEPARATORS)
        for i in range(max(len(words) - 3, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[i : i + 4]), set()).add(item_id)
    rows = collect_sorted_by_id(
        matcher.scan(
            documents(spark, texts, "items", "n_hit", "contaminated", "digest")
        )
    )
    for row, text in zip(rows, texts, strict=True):
        words, hit_positions, matched_ids = words_of(text, SEPARATORS), set(), set()
        for length in range(1, 5):
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert row["items"] == sorted(map(str, matched_ids - {None}))
        assert row["contaminated"] == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
        hit_ranges = (range(span["start"], span["end"]) for span in row["hit_words"])
        assert [i for hit_range in hit_ranges for i in hit_range] == sorted(
            hit_positions
        )
        matched_text = " ".join(
            text[span["start"] : span["end"]] for span in row["spans"]
        )
        assert words_of(matched_text, SEPARATORS) == [
            words[i] for i in sorted(hit_positions)
        ]


def test_five_percent_threshold_is_inclusive_and_matches_do_not_cross_documents(spark):
    matcher = compile_benchmark(make_benchmark_df(spark, [(1, "red tea")]))
    texts = ["red tea" + " x" * 38, "red tea" + " x" * 39, "red", "tea", "bred teas"]
    rows = collect_sorted_by_id(matcher.scan(documents(spark, texts).coalesce(1)))
    assert [row["contaminated"] for row in rows] == [True, False, False, False, False]


def test_benchmark_shards_respect_max_bytes_and_overlapping_hits_are_deduplicated(
    spark,
):
    words = [f"w{i:02}" for i in range(20)]
    items = [(i, " ".join(words[2 * i : 2 * i + 4])) for i in range(9)]
    matcher = compile_benchmark(make_benchmark_df(spark, items), max_bytes=48)
    assert [part.count() for part in matcher.parts] == [3, 3, 3]
    first, duplicate, clean = collect_sorted_by_id(
        matcher.scan(documents(spark, [" ".join(words)] * 2 + [None]))
    )
    assert first | {"doc_id": 1} == duplicate and not clean["contaminated"]
    assert (first["n_hit"], first["spans"]) == (20, [{"start": 0, "end": 79}])
    assert first["items"] == list("012345678")


def test_single_automaton_scan_avoids_shuffle(spark):
    matcher = compile_benchmark(make_benchmark_df(spark, [(1, "red tea")]))
    plan = (
        matcher.scan(documents(spark, EDGE_CASE_TEXTS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "Join" not in plan and "sha2" not in plan


def test_handles_empty_tables_and_rejects_invalid_max_bytes(spark):
    matcher = compile_benchmark(make_benchmark_df(spark, []))
    assert not any(
        row["n_hit"]
        for row in collect_sorted_by_id(matcher.scan(documents(spark, EDGE_CASE_TEXTS)))
    )
    assert collect_sorted_by_id(matcher.scan(documents(spark, []))) == []
    with pytest.raises(ValueError, match="max_bytes"):
        compile_benchmark(
            make_benchmark_df(spark, [(1, "too long by far")]), max_bytes=0
        )
