"""Check every named query against its reference SQL or brute-force bound.

Each query runs on sample, edge-case and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeshore.plans.catalog import get_named_queries
from lakeshore.session import ALLOW_DUPLICATE_KEYS_CONF
from lakeshore.sources.exports import TABLES
from tests.expectations import verify_query_result
from tests.support import sample_data_path, write_table

QUERIES = get_named_queries()

# The smallest sample has too few rows to exercise these queries' error bounds.
APPROXIMATE_QUERIES = [
    "approx_active_customers",
    "approx_amount_percentiles",
    "forecast_daily_sales",
    "predict_missing_segment",
    "profile_silver_columns",
    "related_passages",
    "train_corpus_embedder",
    "train_vector_cells",
    "vector_topk_indexed",
]

CASES = [(name, dataset) for dataset in ("sf0.001", "odd", "empty") for name in QUERIES]
CASES += [(name, "sf0.01") for name in APPROXIMATE_QUERIES]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_data, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(empty_dir, table, [])
    data_dirs = {"odd": odd_data, "empty": str(empty_dir)}

    def check_query(name, dataset):
        data_dir = data_dirs.get(dataset) or sample_data_path(dataset)
        session = spark
        if dataset == "odd":
            # Named queries must also work in a session not configured for JSON parsing.
            session = spark.newSession()
            session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
        verify_query_result(QUERIES[name], QUERIES[name](session, data_dir), data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_returns_expected_result(outcomes, name, data):
    outcomes[name, data].result()
