"""Run a job against a lakehouse, or a named query over exported tables."""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeshore.jobs.indexing import refresh_vectors
from lakeshore.jobs.ingest import ingest_api
from lakeshore.jobs.sources import load_landing
from lakeshore.jobs.warehouse import refresh_warehouse
from lakeshore.models.embedding import HashingModel
from lakeshore.operators.retrieval import search_text
from lakeshore.operators.similarity import TOP_K
from lakeshore.plans.catalog import get_named_queries
from lakeshore.session import build_session, local_session
from lakeshore.sources.api import PagedApi
from lakeshore.sources.exports import read_table
from lakeshore.sources.files import read_documents
from lakeshore.storage.append_only import JobRun
from lakeshore.storage.lakehouse import Lakehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}\n    {query.__doc__}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a named query over a folder of exported tables."""
    result = get_named_queries()[arguments.name](_get_spark_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result)


def _create_tables(arguments: argparse.Namespace) -> None:
    """Create the warehouse tables that do not exist yet."""
    _get_lakehouse(arguments).create_tables()


def _sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL over a lakehouse's tables."""
    _get_lakehouse(arguments).create_views()
    _show(_get_spark_session().sql(arguments.statement))


def _ingest_api(arguments: argparse.Namespace) -> None:
    """Fetch a run of the paged API and merge it into the transactions table."""
    headers = json.loads(arguments.headers.read_text()) if arguments.headers else {}
    api = PagedApi(arguments.url, headers, concurrency=arguments.concurrency)
    options = {
        name: getattr(arguments, name)
        for name in ("tries", "lenient_times", "validate")
    }
    result = ingest_api(
        api,
        arguments.run_id,
        _get_lakehouse(arguments),
        _create_load(arguments),
        **options,
    )
    if result.stop_reason != "end_of_data":
        raise SystemExit(f"stopped at page {result.stop_page}: {result.stop_reason}")


def _load_drops(arguments: argparse.Namespace) -> None:
    """Merge the valid lines of a landing folder's new files into the transactions table."""
    load_landing(arguments.landing, _get_lakehouse(arguments), _create_load(arguments))


def _run_nightly(arguments: argparse.Namespace) -> None:
    """Merge staged items, load the dimension, rebuild the fact and publish daily totals."""
    staged_items = read_table(_get_spark_session(), arguments.data, "staged_items")
    regions = read_table(_get_spark_session(), arguments.data, "country_regions")
    _show(
        refresh_warehouse(
            staged_items, regions, _get_lakehouse(arguments), _create_load(arguments)
        )
    )


def _index(arguments: argparse.Namespace) -> None:
    """Embed a folder's new and changed manuals with the offline model, for searching."""
    uploads = read_documents(_get_spark_session(), arguments.documents)
    refresh_vectors(
        uploads,
        HashingModel(),
        _get_lakehouse(arguments),
        _create_load(arguments),
        arguments.prune,
    )


def _search_passages(arguments: argparse.Namespace) -> None:
    """Search the vector table for the passages nearest to each question."""
    questions = _get_spark_session().createDataFrame(
        list(enumerate(arguments.questions)), "query_id bigint, content string"
    )
    vectors = _get_lakehouse(arguments).loaded_vectors.read()
    hits = search_text(questions, vectors, HashingModel(), arguments.top)
    _show(
        hits.select("query_id", "rank", "chunk_id", "distance", "content").orderBy(1, 2)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lakeshore", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    lakehouse_options = argparse.ArgumentParser(add_help=False)
    lakehouse_options.add_argument(
        "--root", required=True, help="the lakehouse's folder"
    )
    load_options = argparse.ArgumentParser(add_help=False, parents=[lakehouse_options])
    load_options.add_argument(
        "--load-time",
        type=_parse_timestamp,
        help="ISO-8601 with an offset; give the same one again to finish a run that stopped",
    )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler, command=name)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet exports"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    add_command("create-tables", _create_tables, lakehouse_options)
    add_command("sql", _sql, lakehouse_options).add_argument("statement")

    ingest_parser = add_command("ingest-api", _ingest_api, load_options)
    ingest_parser.add_argument("--url", required=True)
    ingest_parser.add_argument(
        "--run-id", type=int, required=True, help="repeat one to resume its run"
    )
    ingest_parser.add_argument(
        "--headers", type=Path, help="a JSON file of request headers"
    )
    ingest_parser.add_argument("--concurrency", type=int, default=PagedApi.concurrency)
    ingest_parser.add_argument(
        "--tries", type=int, default=1, help="rounds of five attempts per page"
    )
    ingest_parser.add_argument(
        "--lenient-times", action="store_true", help="accept looser spellings"
    )
    ingest_parser.add_argument(
        "--validate", action="store_true", help="set aside rows that break a rule"
    )

    drops_parser = add_command("load-drops", _load_drops, load_options)
    drops_parser.add_argument(
        "--landing", required=True, help="a folder with a subfolder per sender"
    )

    nightly_parser = add_command("nightly", _run_nightly, load_options)
    nightly_parser.add_argument(
        "--data", required=True, help="has staged_items and country_regions"
    )

    index_parser = add_command("index", _index, load_options)
    index_parser.add_argument("--documents", required=True)
    index_parser.add_argument(
        "--prune", action="store_true", help="remove manuals that the folder lacks"
    )

    search_parser = add_command("search", _search_passages, lakehouse_options)
    search_parser.add_argument("questions", nargs="+")
    search_parser.add_argument("--top", type=int, default=TOP_K)
    return parser


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("needs an offset, as in 2026-01-01T00:00Z")
    return timestamp


def _get_spark_session() -> SparkSession:
    # This variable is set by spark-submit, which has already configured the master and resources.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.getActiveSession() or build_session()
    return SparkSession.getActiveSession() or local_session(os.cpu_count())


def _get_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    return Lakehouse(_get_spark_session(), arguments.root)


def _create_load(arguments: argparse.Namespace) -> JobRun:
    load_time = arguments.load_time
    return (
        JobRun(load_time, f"{arguments.command}-{load_time.timestamp()}")
        if load_time
        else JobRun()
    )


def _show(df: DataFrame) -> None:
    df.show(50, truncate=80)
