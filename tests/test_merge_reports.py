"""Tests for per-batch merge audit counts, using synthetic rows."""

from unittest.mock import patch

import pytest

from lakeshore.operators import merge_reports
from lakeshore.schemas import ITEMS, STAGED_ITEMS
from tests.support import make_df, collect_tuples


@pytest.fixture
def counts(spark):
    """Return a function that counts merge outcomes per batch.

    Each result tuple is (batch ID, total rows, rejected, superseded, inserted, updated, unchanged).
    """
    columns = ("transaction_id", "item_sku", "item_unit_price", "batch_id", "row_id")

    def count_outcomes(staged, target):
        staged = make_df(
            spark, STAGED_ITEMS, [dict(zip(columns, row)) for row in staged]
        )
        target = make_df(spark, ITEMS, [dict(zip(columns, row)) for row in target])
        return collect_tuples(merge_reports.count_batch_outcomes(staged, target))

    return count_outcomes


def test_sorts_only_rows_with_duplicate_keys(counts):
    unique_key_rows = [(f"T{i}", "A", 1.0, 1, i) for i in range(50)]
    duplicate_key_rows = [("again", "A", 1.0, 1, 50), ("again", "A", 1.0, 2, 51)]
    with patch.object(
        merge_reports, "in_order", wraps=merge_reports.in_order
    ) as in_order_spy:
        actual = counts(
            unique_key_rows + duplicate_key_rows, [("T0", "A", 1.0), ("T1", "A", 2.0)]
        )
    assert actual == [(1, 51, 0, 0, 49, 1, 1), (2, 1, 0, 0, 0, 0, 1)]
    assert collect_tuples(in_order_spy.call_args.args[0], "transaction_id") == [
        ("again",),
        ("again",),
    ]


def test_counts_match_merge_semantics_for_nulls_duplicates_and_nan(counts):
    nan = float("nan")
    target = [
        (None, None, None),
        ("empty", None, None),
        *[("copies", "A", nan)] * 2,
        ("mixed", "A", 1.0),
        ("mixed", "A", 2.0),
        ("back", None, 1.0),
    ]
    staged = [
        *[(None, None, None, 1, 1)] * 2,
        ("empty", None, None, 2, 2),
        ("empty", "", None, 2, 3),
        *[("copies", "A", nan, 3, 4)] * 2,
        ("mixed", "A", 1.0, 3, 5),
        ("back", None, 1.0, 4, 6),
        ("back", None, None, 4, 7),
        ("back", None, 1.0, 5, 8),
    ]
    assert counts(staged, target) == [
        (1, 2, 2, 0, 0, 0, 0),
        (2, 2, 0, 0, 1, 0, 1),
        (3, 3, 0, 1, 0, 1, 1),
        (4, 2, 0, 1, 0, 1, 0),
        (5, 1, 0, 0, 0, 1, 0),
    ]


def test_handles_empty_staging_or_target_table(counts):
    assert counts([], [("T", "A", 1.0)]) == []
    assert counts([("T", "A", 1.0, 1, 1)], []) == [(1, 1, 0, 0, 1, 0, 0)]
