import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from lakeshore.llm.census import FAN_OUT
from lakeshore.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from lakeshore.llm.prefix_index import join_blocks
from lakeshore.llm.shingles import Shingling
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import assert_same_rows, collect_tuples


def generate_near_duplicates(n_texts):
    """Generate texts by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(3)
    texts = [
        generate_text(seed, length).split()
        for seed, length in enumerate([6, 12, 40, 90, 150])
    ]
    while len(texts) < n_texts:
        words = rng.choice(texts).copy()
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            inserted = generate_text(rng.random(), rng.randint(0, 6)).split()
            words[position : position + rng.randint(0, 6)] = inserted
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS


def brute_force_jaccard_join(texts, shingling):
    sets = []
    for words in map(words_of, texts):
        starts = range(max(len(words) - shingling.words + 1, min(len(words), 1)))
        sets.append({tuple(words[i : i + shingling.words]) for i in starts})
    pairs = combinations([i for i, shingles in enumerate(sets) if shingles], 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return sets, [
        (a, b, float(similarity))
        for a, b, similarity in scored
        if similarity >= shingling.ratio
    ]


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b, _ in edges):
        for a, b, _ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3])
def test_groups_match_brute_force_connected_components(spark, fan_out):
    texts = generate_near_duplicates(400)
    sets, edges = brute_force_jaccard_join(texts, Shingling())
    component_ids = find_connected_components(len(texts), edges)
    docs_df = documents(spark, texts, "id", "size")
    shingling = Shingling(block_shingles=4_000, fan_out=fan_out)
    groups_df = near_duplicate_groups(docs_df, shingling, block_bytes=20_000)
    assert any(similarity == 0.75 for _, _, similarity in edges)
    assert collect_tuples(groups_df) == [
        (i, len(sets[i]), component_ids[i]) for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "shingling",
    [
        Shingling(verify_cost=50),
        Shingling(2, 0.4, max_matches=1),
        Shingling(1, 0.9, max_matches=30),
    ],
)
def test_prefix_filtering_finds_all_similar_pairs(spark, shingling):
    texts = generate_near_duplicates(150)
    sets, edges = brute_force_jaccard_join(texts, shingling)
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs_df, members_df = similar_pairs(documents(spark, texts), shingling)
    assert collect_tuples(members_df) == list(enumerate(canonical_ids))
    assert_same_rows(
        collect_tuples(pairs_df),
        [x for x in edges if (canonical_ids[x[0]], canonical_ids[x[1]]) == x[:2]],
    )


def test_link_counts_include_duplicates_and_cross_block_pairs(spark):
    texts = generate_near_duplicates(200)
    sets, edges = brute_force_jaccard_join(texts, Shingling())
    component_ids = find_connected_components(len(texts), edges)
    degrees = Counter(x for edge in edges for x in edge[:2])
    bad_id_rows = [(3, texts[3]), (4, ""), (5, None), (None, texts[6])]
    docs_df = spark.createDataFrame(
        [*enumerate(texts), *bad_id_rows], "doc_id int, text string"
    )
    docs_df = docs_df.selectExpr("*", "7 AS n_links", "8 AS copies")
    link_counts_df = count_links(docs_df, Shingling(block_shingles=1_000))
    assert collect_tuples(link_counts_df) == [
        (i, len(sets[i]), component_ids[i], degrees[i]) for i in range(len(texts))
    ]


def test_prefix_extends_while_next_shingle_is_infrequent():
    shingling = Shingling(max_matches=8)
    assert shingling.choose_matches(100, np.full(100, 5)) == 8
    assert shingling.choose_matches(100, np.array([2] * 28 + [10_000] * 72)) == 3
    assert shingling.choose_matches(100, np.array([2] * 26 + [10_000] * 74)) == 1


def test_large_near_duplicate_group_skips_pairwise_join(spark):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 150_000)
    texts = [f"{passage} own{i}" for i in range(1_500)] + [passage] * 1_500
    texts += [long_text, f"{long_text} end"]

    def fail_if_called(*args):
        raise AssertionError("the leaders should have connected every group")

    with patch("lakeshore.llm.jaccard_join.join_blocks", fail_if_called):
        groups_df = near_duplicate_groups(documents(spark, texts))
    assert collect_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3_000),
        (3_000, 2),
    ]


def test_spanning_join_of_identical_sets_returns_only_spanning_tree_edges():
    ids = list(range(50))
    block = pa.table(
        {
            "id": ids,
            "group": ids,
            "size": [3] * 50,
            "shared": [[1, 2, 3]] * 50,
            "matches": [2] * 50,
        }
    )
    assert len(join_blocks(block, block, Shingling(), spanning=False)) == 50 * 49 // 2
    assert len(join_blocks(block, block, Shingling(), spanning=True)) == 49


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, ""),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    docs_df = docs_df.selectExpr("*", "7 AS component_id")
    assert_same_rows(
        collect_tuples(drop_near_duplicates(docs_df)),
        [(*row, 7) for row in rows if row[0] != 2],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_empty_input_returns_no_link_counts(spark):
    assert count_links(documents(spark, [])).isEmpty()
