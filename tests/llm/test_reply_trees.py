"""Tests for reply tree formatting. All chat turns are synthetic."""

import math
import random
from operator import itemgetter

import pytest

from lakeshore.llm.chat_template import extract_loss_texts, parse_turns
from lakeshore.llm.reply_trees import to_reply_chains, format_reply_trees
from tests.support import records, collect_tuples

MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)


def collect_conversations(formatted_df):
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns("formatted"),
            "learned": extract_loss_texts("formatted", "loss_spans"),
        }
    )
    return [
        row | {"turns": [(turn["role"], turn["text"]) for turn in row["turns"]]}
        for row in sorted(
            records(parsed_df), key=itemgetter("tree_id", "branch_rank", "part")
        )
    ]


def test_formats_best_branch_with_loss_spans_on_assistant_turns(spark):
    messages = [
        (1, 1, None, "user", "Hi 😀", 0.0),
        (1, 2, 1, "assistant", "Go away", -3.0),
        (1, 3, 1, "assistant", "Hello", 4.0),
    ]
    [row] = records(format_reply_trees(spark.createDataFrame(messages, MESSAGE_SCHEMA)))
    assert row == {
        "tree_id": 1,
        "leaf_id": 3,
        "branch_rank": 1,
        "branch_score": 2.0,
        "n_parts": 1,
        "part": 0,
        "formatted": "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n",
        "loss_spans": [{"start": 54, "end": 59}],
    }


def test_ranks_all_branches_of_deep_and_wide_trees(spark):
    rng, messages, expected = random.Random(0), [], []
    for tree_id, max_parent_offset in enumerate([1, 2, 3, 70]):
        parents = {
            node: rng.randint(max(node - max_parent_offset, 0), node - 1)
            for node in range(1, 70)
        }
        scores = [float(rng.randint(0, 2)) for _ in range(70)]
        messages += [
            (tree_id, node, parents.get(node), "user", str(node), scores[node])
            for node in range(70)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
            )
        )
        expected += [(tree_id, rank, path) for rank, path in enumerate(paths, 1)]

    rows = collect_conversations(
        format_reply_trees(
            spark.createDataFrame(messages, MESSAGE_SCHEMA), branches=None
        )
    )
    actual = [
        (row["tree_id"], row["branch_rank"], [int(text) for _, text in row["turns"]])
        for row in rows
    ]
    assert actual == expected


@pytest.mark.parametrize("branches", [3, 1_200, None])
def test_skewed_tree_ranking_is_consistent_across_branch_limits(
    spark, configure, branches
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    messages, expected = [], []
    for tree_id, n_replies in enumerate([2, 1_500, 4]):
        leaves = range(1, n_replies + 1)
        messages.append((tree_id, 0, None, "user", "question", 0.0))
        messages += [
            (tree_id, leaf, 0, "assistant", "answer", leaf % 5 - 2.0) for leaf in leaves
        ]
        top_leaves = sorted(leaves, key=lambda leaf: -(leaf % 5))[:branches]
        expected += [(tree_id, rank, leaf) for rank, leaf in enumerate(top_leaves, 1)]
    formatted_df = format_reply_trees(
        spark.createDataFrame(messages, MESSAGE_SCHEMA), branches
    )
    assert collect_tuples(formatted_df, "tree_id", "branch_rank", "leaf_id") == expected


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "$1",
        "%",
        "+",
        " ",
        "é😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(400)]
    texts += ["long " * 300_000, "<" + "\\" * 50_000 + "|"]
    turns = [(conv_id, 0, text[:20], text) for conv_id, text in enumerate(texts)]
    turns += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    turns_df = spark.createDataFrame(
        turns, "conv_id int, turn int, role string, text string"
    )
    for row, text in zip(
        collect_conversations(format_reply_trees(to_reply_chains(turns_df))),
        texts,
        strict=True,
    ):
        assert row["turns"] == [(text[:20], text), ("assistant", text)]
        assert row["learned"] == [text] and row["formatted"].count("<|") == 4


def test_long_conversation_spans_partitions_and_splits_into_bounded_parts(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    long_conversation = [
        (["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(120)
    ]
    turns = [(5, turn, *message) for turn, message in enumerate(long_conversation)]
    turns += [(conv_id, 0, "user", "alone") for conv_id in (4, 6)]
    random.Random(2).shuffle(turns)
    turns_df = spark.createDataFrame(
        turns, "conv_id int, turn int, role string, text string"
    )
    chains_df = to_reply_chains(
        turns_df.selectExpr("*", "1 AS number", "2 AS previous")
    )
    assert chains_df.where("tree_id = 5 AND parent_id != message_id - 1").count() >= 5

    first, *parts, last = collect_conversations(
        format_reply_trees(chains_df, part_turns=50)
    )
    assert first["turns"] == last["turns"] == [("user", "alone")]
    sizes = [(row["part"], row["n_parts"], len(row["turns"])) for row in parts]
    assert sizes == [(0, 3, 50), (1, 3, 50), (2, 3, 20)]
    assert [turn for row in parts for turn in row["turns"]] == long_conversation
    assert [text for row in parts for text in row["learned"]] == [
        text for _, text in long_conversation[1::2]
    ]


def test_handles_nulls_duplicates_orphans_and_cycles(spark):
    messages = [
        (1, 1, None, None, None, None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (2, 5, 4, "assistant", None, math.nan),
        (3, 1, 2, "user", "in a cycle", 0.0),
        (3, 2, 1, "user", "in a cycle", 0.0),
        (3, 3, 2, "user", "below a cycle", 0.0),
        (4, 1, 1, "user", "its own parent", 0.0),
        (None, 1, None, "user", "no tree", 0.0),
        (5, None, None, "user", "no id", 0.0),
    ]
    messages_df = spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS position"
    )
    conversations = collect_conversations(format_reply_trees(messages_df))
    actual = [
        (row["branch_score"], row["turns"], row["learned"]) for row in conversations
    ]
    assert actual == [
        (1.0, [("", ""), ("assistant", "better")], ["better"]),
        (0.0, [("assistant", "")], [""]),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_conversations(
            format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA))
        )
        == []
    )
