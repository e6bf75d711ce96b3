"""A reversible chat template with a loss mask.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent turn
injection, roles are percent-encoded and a backslash is inserted after each ``<`` that is followed
by zero or more backslashes and a ``|``. All other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_turns(
    turns: DataFrame, keys: Sequence[str], loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Apply the chat template to ``turns``, returning one row per conversation.

    The input needs the ``keys`` columns, a unique ``position``, ``role`` and ``text``. In the
    output, ``formatted`` is the rendered conversation and ``loss_spans`` has a ``[start, end)``
    range in code points for the text of each turn whose role is in ``loss_roles``. A null role or
    text is treated as empty.
    """
    role = F.coalesce("role", F.lit(""))
    body = escape(F.coalesce("text", F.lit("")))
    turn = F.concat(
        F.lit(TURN_START), F.url_encode(role), F.lit("\n"), body, F.lit(TURN_END)
    )
    rendered = turns.select(
        *keys,
        "position",
        turn.alias("turn"),
        F.when(role.isin(*loss_roles), F.length(body)).alias("learned"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(F.length("turn")).over(running_window) - len(TURN_END)
    )
    span = F.expr("IF(learned IS NULL, NULL, struct(`end` - learned AS start, `end`))")
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "turn")))
    return with_offsets.groupBy(*keys).agg(
        F.array_join(sorted_turns["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of its original ``role`` and ``text`` values."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, "\n", 2)[i] for i in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the original, unescaped text of each span in the loss mask."""

    # Spark scans a string to locate each code point offset, which would be quadratic in long chats.
    def slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), row_spans.as_py()) for text, row_spans in zip(texts, spans)
        )
        substrings = (
            [text[span["start"] : span["end"]] for span in row_spans]
            for text, row_spans in rows
        )
        return pa.array(substrings, pa.list_(pa.string()))

    return F.transform(
        F.arrow_udf(slice_spans, "array<string>")(formatted, loss_spans), unescape
    )
