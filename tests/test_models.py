from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.models.answers import NO_ANSWER, Prompt, quote_passages, generate_answers
from lakeshore.models.cells import train_cells
from lakeshore.models.corpus import CorpusModel, train_corpus_model
from lakeshore.models.embedding import QUERY_TASK
from lakeshore.models.forecast import backtest_daily_sales
from lakeshore.models.segments import predict_segments
from lakeshore.plans.search import train_corpus_embedder
from lakeshore.schemas import CUSTOMERS, SALES
from lakeshore.sources.exports import read_table
from tests.support import make_df, records, sample_data_path, collect_tuples

MONDAY = date(2025, 1, 6)
WEEKLY_PATTERN = [10, 10, 10, 10, 10, 4, 2]


def sales(spark, counts_by_region):
    rows = [
        {
            "region_id": region,
            "customer_segment": "A",
            "sale_date": MONDAY + timedelta(day),
        }
        for region, counts in enumerate(counts_by_region)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    return make_df(spark, SALES, rows)


def test_forecast_captures_weekly_seasonality_and_recent_level_shift(spark):
    tripled_pattern = [3 * count for count in WEEKLY_PATTERN]
    fact_df = sales(
        spark,
        [
            WEEKLY_PATTERN * 9 + tripled_pattern * 3,
            tripled_pattern * 9 + WEEKLY_PATTERN * 3,
        ],
    )
    for row in records(backtest_daily_sales(fact_df)):
        assert row["forecast"] == pytest.approx(row["actual"])


def test_forecast_is_no_worse_than_seasonal_naive_at_high_volume(spark):
    # At 100x volume, noise no longer masks each series' own weekly seasonality.
    rng = np.random.default_rng(0)
    weekday_rates = 100 * np.array(WEEKLY_PATTERN) * rng.uniform(0.85, 1.15, (30, 7))
    counts = rng.poisson(np.tile(weekday_rates, 14))
    rows = [
        (region, MONDAY + timedelta(day), int(n))
        for (region, day), n in np.ndenumerate(counts)
    ]
    daily_df = spark.createDataFrame(rows, "region_id bigint, sale_date date, n int")
    fact_df = daily_df.selectExpr(
        "*", "'A' AS customer_segment", "explode(sequence(1, n))"
    )
    total_error = sum(
        abs(row["forecast"] - row["actual"])
        for row in records(backtest_daily_sales(fact_df))
    )
    assert total_error <= np.abs(counts[:, -14:] - np.tile(counts[:, -21:-14], 2)).sum()


def test_segment_prediction_handles_high_cardinality_labels(spark):
    customers_df = spark.range(1_400).selectExpr("*", "string(id) AS customer_id")
    fact_df = customers_df.selectExpr(
        "customer_id",
        "if(id < 200, 1, 500) + id % 3 AS quantity",
        "1D AS unit_price",
        "2D AS total_amount",
        "'S1' AS product_sku",
        "DATE '2025-01-06' AS sale_date",
    )
    segment_expr = "if(id < 200, 'SMALL', 'stray ' || id) AS segment"
    versions_df = customers_df.selectExpr(
        "*", segment_expr, "true is_active", "0 start_date", "id customer_sk"
    )
    predictions_df = predict_segments(fact_df, versions_df)
    assert predictions_df.dropna().count() == 1_400
    assert predictions_df.where("predicted_segment = known_segment").count() == 200


def test_holdout_data_does_not_leak_into_forecast(spark):
    baseline_df = sales(spark, [WEEKLY_PATTERN * 4 + [1] * 14])
    spike_df = sales(spark, [WEEKLY_PATTERN * 4 + [0] * 13 + [50], [0] * 30 + [5]])
    columns = ("region_id", "sale_date", "forecast")
    assert collect_tuples(
        backtest_daily_sales(baseline_df), *columns
    ) == collect_tuples(backtest_daily_sales(spike_df), *columns)


def test_customer_label_does_not_leak_into_own_prediction(spark):
    quantities = {f"C{n}": 1 + n % 3 if n < 10 else 50 + n for n in range(20)}
    sales_rows = [
        {"customer_id": customer_id, "quantity": quantity, "sale_date": MONDAY}
        for customer_id, quantity in quantities.items()
    ]
    for label in ("SMALL", "LARGE", "UNIQUE", None):
        segments = {
            customer_id: "SMALL" if n < 10 else "LARGE"
            for customer_id, n in quantities.items()
        }
        customer_rows = [
            {
                "customer_sk": customer_id,
                "customer_id": customer_id,
                "segment": segment,
                "is_active": True,
            }
            for customer_id, segment in (segments | {"C0": label}).items()
        ]
        predictions_df = predict_segments(
            make_df(spark, SALES, sales_rows), make_df(spark, CUSTOMERS, customer_rows)
        )
        assert collect_tuples(predictions_df.where("customer_id = 'C0'")) == [
            ("C0", label, "SMALL")
        ]


def test_cell_centroids_are_independent_of_partitioning(spark):
    vectors_df = read_table(spark, sample_data_path("sf0.01"), "doc_embeddings")
    baseline = train_cells(vectors_df, 4)
    repartitioned = train_cells(vectors_df.repartition(5), 4)
    np.testing.assert_allclose(baseline.centres, repartitioned.centres, atol=1e-12)


def test_corpus_model_learns_cooccurrence_and_round_trips(spark, house):
    rng = np.random.default_rng(0)
    topics = [[f"{stem}{n}" for n in range(12)] for stem in ("pump", "lamp")]
    texts = [(" ".join(rng.choice(words, 5)),) for words in topics for _ in range(40)]
    model = train_corpus_model(
        spark.createDataFrame(texts, "content string"), dimensions=2
    )
    model.save(house.retrieval)

    queries = ["pump1", "PUMP2", "lamp1", "unheard"]
    vectors = CorpusModel.load(house.retrieval)(queries, QUERY_TASK)
    pump, other_pump, lamp, out_of_vocab = vectors
    np.testing.assert_array_equal(vectors, model(queries, QUERY_TASK))
    assert pump @ other_pump > 0.9 * np.linalg.norm(pump) * np.linalg.norm(other_pump)
    assert abs(pump @ lamp) < 0.2 * np.linalg.norm(pump) * np.linalg.norm(lamp)
    assert not out_of_vocab.any()


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_corpus_model_retrieves_from_query_area_without_labels(spark, sample):
    data_dir = sample_data_path(sample)
    query_areas = dict(
        collect_tuples(
            read_table(spark, data_dir, "support_questions"), "query_id", "area"
        )
    )
    vector_uris = collect_tuples(
        read_table(spark, data_dir, "doc_embeddings"), "vector_id", "source_uri"
    )
    vector_areas = {
        vector_id: uri.split("/")[1] for vector_id, uri in vector_uris if uri
    }
    area_sizes = Counter(vector_areas.values())
    hits = collect_tuples(
        train_corpus_embedder(spark, data_dir), "query_id", "vector_id"
    )
    area_matches = [
        vector_areas.get(hit) == query_areas[query]
        for query, hit in hits
        if area_sizes[query_areas[query]] >= 5
    ]
    assert np.mean(area_matches) >= 0.6


def test_extractive_answer_quotes_most_relevant_sentences_in_order():
    # Synthetic manual text.
    context = (
        "Unpack it. Prime the pump.\n\nIt is blue. Start the pump! A noisy pump is dry."
    )
    (answer,) = quote_passages([Prompt("Noisy pump?", context, None, None)])
    assert answer == "Prime the pump. Start the pump! A noisy pump is dry."


def test_custom_model_receives_context_and_attributes_for_answerable_rows_only(spark):
    # Synthetic support questions.
    contexts_df = spark.createDataFrame(
        [
            ("why?", "Because.", "CORPORATE", "XA"),
            ("how?", "", None, None),
            (None, "So.", "", ""),
        ],
        "question string, context string, segment string, country string",
    )
    rows = records(
        generate_answers(
            contexts_df, lambda prompts: [prompt.text() for prompt in prompts]
        )
    )
    assert all(
        part in rows[0]["answer"] for part in ("why?", "Because.", "CORPORATE", "XA")
    )
    assert [(row["answer"], row["grounded"]) for row in rows[1:]] == [
        (NO_ANSWER, False)
    ] * 2
    with pytest.raises(Exception, match="0 answers for 1 prompts"):
        generate_answers(
            contexts_df.where(F.col("question") == "why?"), lambda prompts: []
        ).collect()
