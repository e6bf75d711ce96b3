"""Tests for fetching and parsing transactions. The API, its key and its payloads are synthetic."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from email.message import Message

import pytest

from lakeshore.functions.times import parse_timestamp
from lakeshore.jobs.ingest import (
    ingest_api,
    ingest_responses,
    read_quarantined_records,
    replay_records,
)
from lakeshore.operators.pages import summarize_fetches, explode_page_records
from lakeshore.operators.records import (
    convert_records,
    empty_null_objects,
    explode_items,
)
from lakeshore.schemas import API_RESPONSES, FLAT_FIELDS
from lakeshore.session import ALLOW_DUPLICATE_KEYS_CONF
from lakeshore.sources.api import PagedApi, Request, Response, fetch_pages, http_get
from lakeshore.storage.append_only import JobRun
from tests.support import (
    at,
    list_data_files,
    failing_once,
    make_df,
    records,
    collect_tuples,
)

URL = "https://sales.example/transactions"
HEADERS = {"X-Api-Key": "made-up"}
JOB_RUN = JobRun(at("2026-01-01"), "night")


def make_transaction(**overrides):
    return {
        "transaction_id": "T1",
        "timestamp": "2025-03-09T23:30:00-04:00",
        "customer": {"id": "C1", "segment": "CORPORATE", "country": "XA"},
        "items": [{"sku": "S1", "qty": 2, "unit_price": 1.5}],
        "metadata": {"source_app": "till", "ip_address": "192.0.2.1"},
        **overrides,
    }


def page(*data):
    return json.dumps({"status": "success", "data": data})


def make_responses_df(spark, *bodies):
    defaults = {
        "run_id": 1,
        "attempt": 1,
        "fetched_at": JOB_RUN.time,
        "http_status": 200,
    }
    rows = [
        defaults | {"response_id": n, "page": n, "body": b}
        for n, b in enumerate(bodies, 1)
    ]
    return make_df(spark, API_RESPONSES, rows)


def make_api(transport):
    return PagedApi(URL, HEADERS, transport, sleep=lambda seconds: None, concurrency=2)


def test_flattens_transaction(spark):
    flat_df = explode_items(
        convert_records(
            explode_page_records(make_responses_df(spark, page(make_transaction())))
        )
    )
    assert collect_tuples(flat_df, *FLAT_FIELDS.names) == [
        (
            "T1",
            at("2025-03-10T03:30"),
            "C1",
            "CORPORATE",
            "XA",
            "S1",
            2,
            1.5,
            "till",
            "192.0.2.1",
        )
    ]


def test_casts_valid_quantities_and_rejects_invalid_records(spark):
    valid_cases = [
        (2.7, 2),
        (-2.7, -2),
        ("3", 3),
        (True, 1),
        (None, None),
        (2**63 - 1, 2**63 - 1),
    ]
    invalid_values = ["2.7", "x", "", [], 2**63, 2.0**63, -1e19]
    quantities = [qty for qty, _ in valid_cases] + invalid_values
    body = page(*(make_transaction(items=[{"qty": qty}]) for qty in quantities))
    result_df = convert_records(explode_page_records(make_responses_df(spark, body)))

    assert collect_tuples(explode_items(result_df), "record_pos", "item_qty") == [
        (position, qty) for position, (_, qty) in enumerate(valid_cases)
    ]
    assert collect_tuples(result_df.dropna(subset="reason"), "reason") == [
        ("bad_qty",)
    ] * len(invalid_values)


def test_parser_requires_single_json_value_and_keeps_last_duplicate_key(spark):
    valid = page(make_transaction())
    duplicate_key = valid.replace(
        '"transaction_id": "T1"', '"transaction_id": 1, "transaction_id": "T2"'
    )
    bodies = [
        duplicate_key,
        f" {valid}\n",
        valid + "x",
        valid + "]",
        f"{valid},{valid}",
        valid + valid,
    ]
    result_df = convert_records(explode_page_records(make_responses_df(spark, *bodies)))
    assert collect_tuples(result_df, "response_id", "transaction_id") == [
        (1, "T2"),
        (2, "T1"),
    ]


def test_parser_raises_without_changing_conf_when_duplicate_keys_disabled(
    spark, configure
):
    configure({ALLOW_DUPLICATE_KEYS_CONF: "false"})
    with pytest.raises(RuntimeError, match=ALLOW_DUPLICATE_KEYS_CONF):
        explode_page_records(make_responses_df(spark, page(make_transaction())))
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_rejects_oversized_records_and_keeps_rest_of_page(spark):
    valid = json.dumps(make_transaction(transaction_id='T"],{\\', note="x" * 2_000))
    long_number = '{"items": [{"qty": ' + "9" * 1_200 + "}]}"
    deeply_nested = "[" * 1_100 + "]" * 1_100
    body = f'{{"status": "success", "data": [{valid},{long_number},{deeply_nested},{valid}]}}'
    result_df = convert_records(
        explode_page_records(
            make_responses_df(spark, body, body.replace(valid, "{", 1))
        )
    )
    assert collect_tuples(
        result_df, "response_id", "record_pos", "transaction_id", "reason", "raw"
    ) == [
        (1, 0, 'T"],{\\', None, None),
        (1, 1, None, "oversized", long_number),
        (1, 2, None, "oversized", deeply_nested),
        (1, 3, 'T"],{\\', None, None),
    ]


def test_parses_alternate_timestamp_formats_only_when_lenient(spark):
    lenient_inputs = [
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00Z",
        "2025-01-01 01:30+0130",
    ]
    df = spark.createDataFrame(
        zip([*lenient_inputs, "2025-13-01", "soon"]), "text string"
    )
    parsed_df = df.select(
        parse_timestamp(df["text"]), parse_timestamp(df["text"], lenient=True)
    )
    assert (
        collect_tuples(parsed_df) == [(None, None)] * 2 + [(None, at("2025-01-01"))] * 4
    )


def test_fetch_retries_with_backoff_and_skips_fetched_pages(spark, house, tmp_path):
    def transport(request):
        assert (request.url, request.headers, request.timeout) == (URL, HEADERS, 10)
        responses = {
            1: [Response(200, "null")],
            2: [Response(429, retry_after="30"), Response(429), Response(200, "{}")],
            3: [
                Response(404, "{}"),
                Response(200, "NaN"),
                Response(429, retry_after="1"),
            ],
        }[request.params["page"]]
        if request.attempt > len(responses):
            raise TimeoutError
        return responses[request.attempt - 1]

    def record_sleep(seconds):
        with (tmp_path / "slept").open("a") as file:
            file.write(f"{seconds} ")

    api = PagedApi(URL, HEADERS, transport, record_sleep)
    pages_df = spark.createDataFrame(
        [(7, 1), (7, 2), (7, 3)], "run_id bigint, page int"
    )
    fetch_pages(pages_df, api, house.fetch_log)
    summary_cols = ("page", "attempts", "fetched", "wait_seconds")
    assert collect_tuples(summarize_fetches(house.fetch_log.read()), *summary_cols) == [
        (1, 1, True, 0),
        (2, 3, True, 40),
        (3, 5, False, 16),
    ]
    assert sorted(map(int, (tmp_path / "slept").read_text().split())) == [
        2,
        2,
        4,
        8,
        10,
        30,
    ]

    fetch_pages(pages_df, api, house.fetch_log)
    log_df = house.fetch_log.read()
    assert collect_tuples(log_df.groupBy("page").count()) == [(1, 1), (2, 3), (3, 10)]
    assert log_df.select("response_id").distinct().count() == 14


@pytest.mark.parametrize(
    ("failure", "reason"),
    [
        (Response(503), "fetch_failed"),
        (Response(200, '{"status": "busy"}'), "bad_status"),
    ],
)
def test_ingest_stops_at_failed_page_and_resumes(house, failure, reason):
    def make_fake_api(failing_pages=(), forbidden_pages=()):
        def transport(request):
            page_number = request.params["page"]
            assert page_number not in forbidden_pages
            data = (
                [make_transaction(transaction_id=f"T{page_number}")]
                if page_number <= 6
                else []
            )
            return (
                failure if page_number in failing_pages else Response(200, page(*data))
            )

        return make_api(transport)

    result = ingest_api(make_fake_api(failing_pages=[5]), 1, house, JOB_RUN, wave=3)
    assert (result.stop_page, result.stop_reason, house.items.read().count()) == (
        5,
        reason,
        4,
    )

    with failing_once("transaction_items"), pytest.raises(InterruptedError):
        ingest_api(
            make_fake_api(forbidden_pages=[1, 2, 3, 4, 6]), 1, house, JOB_RUN, wave=2
        )
    result = ingest_api(make_fake_api(forbidden_pages=range(100)), 1, house, JOB_RUN)
    assert (result.stop_page, result.stop_reason) == (7, "end_of_data")
    expected = [(f"T{page_number}",) for page_number in range(1, 7)]
    assert collect_tuples(house.items.read(), "transaction_id") == expected
    assert collect_tuples(house.lake.read(), "transaction_id") == expected


def test_validation_excludes_invalid_rows_from_lake_and_table(house):
    invalid_update = make_transaction(items=[{"sku": "S1", "qty": 0}])
    bodies = {
        1: page(
            make_transaction(),
            invalid_update,
            make_transaction(transaction_id="T2", customer={}),
        )
    }
    api = make_api(
        lambda request: Response(200, bodies.get(request.params["page"], page()))
    )
    ingest_api(api, 1, house, JOB_RUN, wave=2, validate=True)
    for df in (house.items.read(), house.lake.read()):
        assert collect_tuples(df, "transaction_id", "item_qty") == [("T1", 2)]
    first, second = collect_tuples(
        house.dead_letters.read("validation"), "origin.record_pos", "reason"
    )
    assert (
        first == ("1", "qty_range")
        and second[0] == "2"
        and "missing_customer" in second[1]
    )


@pytest.mark.parametrize("status", [200, 429])
def test_http_get_returns_status_body_and_retry_after(monkeypatch, status):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (f"{URL}?shop=1&page=3", 10)
        assert request.get_header("X-api-key") == "made-up"
        headers = Message()
        body = io.BytesIO('"é"'.encode())
        headers["Retry-After"] = "5"
        if status >= 400:
            raise urllib.error.HTTPError(URL, status, "refused", headers, body)
        return urllib.response.addinfourl(body, headers, URL, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = Request(f"{URL}?shop=1", {"page": 3}, HEADERS, 10, 1, {})
    assert http_get(request) == Response(status, '"é"', "5")


def test_ingest_writes_lake_table_and_dead_letters_idempotently(spark, house):
    first_page = page(
        make_transaction(),
        make_transaction(customer=None),
        make_transaction(transaction_id=None),
    )
    second_page = page(
        make_transaction(items=[{"sku": "S1", "qty": 9}]), make_transaction(items=[])
    )
    for _ in range(2):
        ingest_responses(
            make_responses_df(spark, first_page, second_page), house, JOB_RUN
        )
        assert collect_tuples(house.items.read(), "item_sku", "item_qty") == [
            (None, None),
            ("S1", 9),
        ]
        assert collect_tuples(house.lake.read(), "item_qty") == [(None,), (2,), (9,)]
        assert collect_tuples(house.dead_letters.read(), "stage", "reason") == [
            ("merge", "superseded"),
            ("records", "bad_customer"),
            ("records", "no_transaction_id"),
        ]
    (file,) = list_data_files(house.lake.folder.location)
    assert file.match("raw_transactions/year=2025/month=03/day=10/*")
    (dead_letter,) = records(
        read_quarantined_records(house).where("reason = 'bad_customer'")
    )
    assert json.loads(dead_letter["raw"]) == make_transaction(customer=None)


def test_replay_recovers_repaired_records_without_overwriting_newer_data(spark, house):
    repairable = [
        make_transaction(transaction_id=txn_id, customer=None)
        for txn_id in ("T1", "T2")
    ]
    unrepairable = make_transaction(
        transaction_id="T3", customer=None, timestamp="soon"
    )
    ingest_responses(
        make_responses_df(
            spark, page(*repairable, unrepairable), page(make_transaction())
        ),
        house,
        JOB_RUN,
    )
    for _ in range(2):
        replay_records(house, empty_null_objects, JobRun())
        for df in (house.items.read(), house.lake.read()):
            assert collect_tuples(df, "transaction_id", "customer_id") == [
                ("T1", "C1"),
                ("T2", None),
            ]
    assert read_quarantined_records(house).count() == 3


def test_empty_batch_writes_nothing(spark, house):
    ingest_responses(make_responses_df(spark, page()), house, JOB_RUN)
    assert not house.root.exists()
