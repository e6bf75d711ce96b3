"""Fetch the paginated transaction API from the executors.

Every attempt is logged in the bronze layer. Downstream stages read that log instead of the API, so
a recomputed stage or a restarted job does not request a page that was already fetched.
"""

from __future__ import annotations

import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lakeshore import schemas
from lakeshore.operators.pages import MAX_ATTEMPTS, classify_attempts, find_stop_pages
from lakeshore.storage.append_only import AppendOnlyTable, JobRun
from lakeshore.storage.scratch import checkpoint_with_stats, staged

# Retry policy, in seconds: the request timeout, the backoff delays after attempts 1 to 4, and the
# delay after a 429 whose Retry-After header is not an integer.
TIMEOUT_SECONDS = 10
RETRY_DELAYS = (2, 2, 4, 8)
RATE_LIMIT_DELAY = 10

_BODIES_PER_BATCH = 256
_PAGE_KEY = ["run_id", "page"]

# A run's prefetch window grows with the pages read, up to this multiple of its initial size.
_PREFETCH_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class Request:
    """One attempt to fetch a page. ``wanted`` is the page's input row, with any extra columns."""

    url: str
    params: Mapping[str, object]
    headers: Mapping[str, str]
    timeout: float
    attempt: int
    wanted: Mapping[str, object]


@dataclass(frozen=True)
class Response:
    """An HTTP response, with all fields null on timeout. A missing ID is generated when logged."""

    http_status: int | None = None
    body: str | None = None
    retry_after: str | None = None
    response_id: int | None = None


def http_get(request: Request) -> Response:
    """Send a GET request with urllib. This is the default transport."""
    separator = "&" if "?" in request.url else "?"
    url = request.url + separator + urllib.parse.urlencode(request.params)
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(request.headers)),
            timeout=request.timeout,
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )
        return Response(response.status, body, response.headers.get("Retry-After"))


@dataclass(frozen=True)
class PagedApi:
    """Client configuration for an API paginated as ``?page=1, 2, ...``.

    ``concurrency`` caps in-flight requests to respect the rate limit; None leaves that to Spark.
    ``prepare`` may add columns to the requested pages, which the transport can read from
    ``Request.wanted``.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Callable[[Request], Response] = http_get
    sleep: Callable[[float], object] = time.sleep
    concurrency: int | None = 8
    prepare: Callable[[DataFrame], DataFrame] | None = None


def fetch_pages(pages: DataFrame, api: PagedApi, log: AppendOnlyTable) -> None:
    """Fetch each ``(run_id, page)`` with no final response in the log, and log every attempt."""
    states = _get_page_states(log.read().join(pages, _PAGE_KEY, "left_semi"), tries=0)
    log.append(
        _fetch(pages.join(states, _PAGE_KEY, "left").where("response_id IS NULL"), api),
        JobRun(),
    )


def crawl(
    api: PagedApi,
    runs: DataFrame,
    log: AppendOnlyTable,
    prefetch_size: int = 64,
    tries: int = 1,
) -> DataFrame:
    """Fetch all pages of the given runs (``run_id``), resuming each from the log.

    A run's page count is unknown until its last page is fetched, so all runs prefetch pages in
    parallel, initially ``prefetch_size`` each. A page that failed or did not report success is
    retried in a new round of up to five attempts, and the new response supersedes the old one. A
    run stops at a page that has used ``tries`` rounds in this call.

    Returns ``run_id, page, outcome, resumed, response_id`` for every page up to each run's stop
    page.
    """
    # Seed each run with a sentinel page 0 so that a run with no logged pages starts at page 1.
    sentinels = runs.selectExpr(
        "run_id", "0 AS page", "string(NULL) AS ends_run"
    ).distinct()
    with ExitStack() as stack:
        states = _get_page_states(log.read().join(runs, "run_id", "left_semi"), tries=0)
        states = states.unionByName(sentinels, allowMissingColumns=True)
        while True:
            states = stack.enter_context(staged(states))
            stop_pages = stack.enter_context(staged(find_stop_pages(states)))
            next_pages = _plan_next_pages(states, stop_pages, prefetch_size, tries)
            responses = stack.enter_context(staged(_fetch(next_pages, api)))
            if responses.isEmpty():
                break
            log.append(responses, JobRun())
            states = _get_latest_states(
                states.union(_get_page_states(responses, tries=1))
            )

        crawled_pages = states.join(stop_pages, "run_id").where(
            "page BETWEEN 1 AND stop_page"
        )
        resumed = f"attempt > {MAX_ATTEMPTS} OR n_answers > int(response_id IS NOT NULL) AS resumed"
        outcome = "coalesce(ends_run, 'loaded') AS outcome"
        return checkpoint_with_stats(
            crawled_pages.selectExpr(*_PAGE_KEY, outcome, resumed, "response_id")
        )


def build_replay_api(responses: DataFrame, n_attempts: int = MAX_ATTEMPTS) -> PagedApi:
    """Build an API that replays each page's first ``n_attempts`` from a log, without delays."""
    attempts = [
        F.expr(
            f"min(if(attempt = {n}, struct(response_id, http_status, retry_after, body), NULL))"
        )
        for n in range(1, n_attempts + 1)
    ]

    def attach_recordings(pages: DataFrame) -> DataFrame:
        by_page = responses.join(pages, _PAGE_KEY, "left_semi").groupBy(*_PAGE_KEY)
        return pages.join(
            by_page.agg(F.array(*attempts).alias("recording")), _PAGE_KEY, "left"
        )

    def replay_response(request: Request) -> Response:
        recording = dict(enumerate(request.wanted["recording"] or [], 1))
        # Treat an unrecorded attempt as a timeout.
        return Response(**recording.get(request.attempt) or {"response_id": -1})

    return PagedApi(
        "recorded:", {}, replay_response, lambda seconds: None, None, attach_recordings
    )


def _get_page_states(responses: DataFrame, tries: int) -> DataFrame:
    response_count = "int(response_id IS NOT NULL) AS n_answers"
    attempts = classify_attempts(responses).selectExpr("*", response_count)
    return _get_latest_states(attempts.withColumn("tries", F.lit(0))).withColumn(
        "tries", F.lit(tries)
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the state of each page's latest attempt, with its counters summed.

    A retry round ends at its first final response, so the latest attempt determines the state.
    """
    return states.groupBy(*_PAGE_KEY).agg(
        F.max("attempt").alias("attempt"),
        *(
            F.max_by(name, "attempt").alias(name)
            for name in ("response_id", "ends_run")
        ),
        *(F.sum(name).alias(name) for name in ("n_answers", "tries")),
    )


def _plan_next_pages(
    states: DataFrame, stop_pages: DataFrame, prefetch_size: int, tries: int
) -> DataFrame:
    needs_fetch = f"attempt IS NULL OR ends_run != 'end_of_data' AND tries < {tries}"
    stop_keys = stop_pages.selectExpr("run_id", "stop_page AS page")
    active_runs = stop_keys.join(states, _PAGE_KEY, "left").where(needs_fetch)
    window_size = f"least(greatest(page - 1, {prefetch_size}), {_PREFETCH_GROWTH_FACTOR * prefetch_size})"
    candidates = active_runs.selectExpr(
        "run_id", f"explode(sequence(page, page + {window_size} - 1)) AS page"
    )
    return (
        candidates.join(states, _PAGE_KEY, "left")
        .where(needs_fetch)
        .select(*_PAGE_KEY, "attempt")
    )


def _fetch(pages: DataFrame, api: PagedApi) -> DataFrame:
    """Return the log entries from one more round of attempts for each page.

    Materialize the result before reusing it, because every action repeats the requests.
    """
    if api.prepare:
        pages, api = api.prepare(pages), replace(api, prepare=None)
    if api.concurrency:
        pages = pages.repartition(api.concurrency)
    arrow_schema = to_arrow_schema(schemas.FETCH_LOG)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            entry for row in page_rows for entry in _request_with_retries(api, row)
        )
        for chunk in batched(entries, _BODIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return pages.mapInArrow(fetch_partition, schemas.FETCH_LOG)


def _request_with_retries(
    api: PagedApi, page_row: Mapping[str, object]
) -> Iterator[dict]:
    """Request a page up to five times until a response is final, yielding a log entry each time."""
    run_id = page_row["run_id"]
    page = page_row["page"]
    prior_attempts = page_row["attempt"] or 0
    delay = 0
    for attempt in range(prior_attempts + 1, prior_attempts + MAX_ATTEMPTS + 1):
        request = Request(
            api.url, {"page": page}, api.headers, TIMEOUT_SECONDS, attempt, page_row
        )
        try:
            response = api.transport(request)
        except (OSError, http.client.HTTPException):
            response = Response()
        response_id = response.response_id
        if response_id is None:
            response_id = _make_response_id(run_id, page, attempt)
        yield {
            **vars(response),
            "response_id": response_id,
            "run_id": run_id,
            "page": page,
            "attempt": attempt,
            "fetched_at": datetime.now(timezone.utc),
            "waited_seconds": delay,
        }
        if _is_final_response(response) or attempt == prior_attempts + MAX_ATTEMPTS:
            return
        delay = _get_retry_delay(attempt - prior_attempts, response)
        api.sleep(delay)


def _make_response_id(run_id: int, page: int, request_number: int) -> int:
    """Build an ID that sorts by run and then page, regardless of task execution order."""
    if not (0 <= run_id < 2**29 and 0 <= page < 2**24 and request_number < 2**10):
        raise ValueError(
            f"cannot number request {request_number} of run {run_id}, page {page}"
        )
    return run_id << 34 | page << 10 | request_number


def _is_final_response(response: Response) -> bool:
    if (
        response.http_status is None
        or response.http_status >= 400
        or response.body is None
    ):
        return False
    try:
        # NaN and Infinity are not valid JSON; passing them to int() raises ValueError.
        json.loads(response.body, parse_constant=int, parse_int=str)
    except ValueError:
        return False
    except RecursionError:
        # Retrying would not help. The overly nested record is rejected when it is parsed later.
        return True
    return True


def _get_retry_delay(attempt: int, response: Response) -> int:
    delay = RETRY_DELAYS[attempt - 1]
    if response.http_status != 429:
        return delay
    retry_after_match = re.fullmatch("[0-9]{1,9}", response.retry_after or "")
    return max(
        delay, int(retry_after_match[0]) if retry_after_match else RATE_LIMIT_DELAY
    )
