"""Extract raw records and run summaries from logged API responses.

A response is ``answered`` if its HTTP status is below 400 and its body is valid JSON. A page's
``answer`` is its first answered attempt. A run is read from page 1 up to its ``stop_page``: the
first page that has no answer, does not report success or has no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.oversized import mask_oversized_records
from lakeshore.operators.frames import with_parsed_json
from lakeshore.operators.keyed import lookup_join
from lakeshore.storage.scratch import checkpoint

MAX_ATTEMPTS = 5


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse response bodies, adding ``answered``, ``succeeded`` and, on success, ``data``."""
    usable_body = F.expr("if(http_status < 400, body, NULL)")
    succeeded = "try_variant_get(_envelope, '$.status', 'string') <=> 'success'"
    masked = mask_oversized_records(
        r"if(http_status < 400 AND body RLIKE r'\}\s*+\z', body, NULL)"
    )
    return with_parsed_json(
        responses, "_envelope", usable_body, retry=masked
    ).selectExpr(
        "* EXCEPT (_envelope)",
        "_envelope IS NOT NULL AS answered",
        f"{succeeded} AS succeeded",
        f"if({succeeded}, try_variant_get(_envelope, '$.data', 'array<variant>'), NULL) AS data",
    )


def explode_page_records(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per ``record``, with its ``record_pos``."""
    return parse_envelopes(responses).selectExpr(
        "response_id",
        "run_id",
        "page",
        "fetched_at",
        "posexplode(data) AS (record_pos, record)",
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Summarize each page's request count, first answered attempt and stop reason, if any."""
    answer = f"""
        min(if(answered AND attempt BETWEEN 1 AND {MAX_ATTEMPTS},
               struct(attempt, response_id, succeeded, array_size(data) AS n_records), NULL))
    """
    pages = parse_envelopes(responses).groupBy("run_id", "page")
    return pages.agg(
        F.count("*").alias("n_requests"), F.expr(answer).alias("answer")
    ).selectExpr(
        "run_id",
        "page",
        "n_requests",
        "answer.response_id",
        "answer.n_records",
        """CASE WHEN answer IS NULL THEN 'fetch_failed'
                WHEN NOT answer.succeeded THEN 'bad_status'
                WHEN coalesce(answer.n_records, 0) = 0 THEN 'end_of_data' END AS ends_run""",
    )


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per attempt with its ``response_id``, if answered, and any stop reason."""
    return parse_envelopes(responses).selectExpr(
        "run_id",
        "page",
        "attempt",
        "if(answered, response_id, NULL) AS response_id",
        """CASE WHEN NOT answered THEN 'fetch_failed'
                WHEN NOT succeeded THEN 'bad_status'
                WHEN coalesce(array_size(data), 0) = 0 THEN 'end_of_data' END AS ends_run""",
    )


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find each run's ``stop_page`` and ``stop_reason`` from ``run_id, page, ends_run`` rows.

    A missing page also stops a run. Placeholder rows for page 1 and for each page's successor
    let an aggregation detect gaps, which avoids sorting a whole run in a single task.
    """
    expected_pages = pages.where("page >= 1").selectExpr(
        "run_id",
        "stack(2, page, true, ends_run, try_add(page, 1), false, NULL) AS (page, seen, ends_run)",
    )
    first_pages = pages.selectExpr("run_id", "1 AS page", "false", "NULL")
    return (
        expected_pages.union(first_pages)
        .groupBy("run_id", "page")
        .agg(F.expr("if(bool_or(seen), max(ends_run), 'fetch_failed') AS reason"))
        .where("reason IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.min("page").alias("stop_page"),
            F.min_by("reason", "page").alias("stop_reason"),
        )
    )


def get_responses_before_stop(responses: DataFrame) -> DataFrame:
    """Return the first answered response for each page before its run's stop page.

    Later pages are ignored even if they succeeded.
    """
    loaded_pages = _join_stop_pages(responses).where("page >= 1 AND page < stop_page")
    return responses.join(loaded_pages, ["run_id", "page", "response_id"], "left_semi")


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Summarize each run's load counts, stop reason and page to resume from."""
    runs = _join_stop_pages(responses).groupBy("run_id", "stop_page", "stop_reason")
    return runs.agg(
        F.expr(
            "sum(if(page >= 1 AND page < stop_page, n_records, 0)) AS records_loaded"
        ),
        F.expr("count_if(page > stop_page) AS pages_ignored"),
        F.sum("n_requests").alias("n_requests"),
    ).withColumn(
        "resume_page", F.expr("if(stop_reason = 'end_of_data', NULL, stop_page)")
    )


def summarize_fetches(fetch_log: DataFrame) -> DataFrame:
    """Summarize each page's attempt count, answered response and total wait time."""
    pages = parse_envelopes(fetch_log).groupBy("run_id", "page")
    return pages.agg(
        F.count("*").cast("int").alias("attempts"),
        F.bool_or("answered").alias("fetched"),
        F.expr("min(if(answered, response_id, NULL)) AS response_id"),
        F.sum("waited_seconds").alias("wait_seconds"),
    )


def _join_stop_pages(responses: DataFrame) -> DataFrame:
    pages = checkpoint(summarize_pages(responses))
    return lookup_join(pages, find_stop_pages(pages), ["run_id"], "inner")
