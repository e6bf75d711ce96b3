"""An audit table of load volumes for all pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.pages import parse_envelopes
from lakeshore.operators.passages import count_chunks


def compute_load_volumes(
    responses: DataFrame, uploads: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Count records per response, chunks per upload and vectors per document.

    The result has the columns ``stage``, ``unit`` and ``n``.
    """
    record_counts = parse_envelopes(responses).selectExpr(
        "'records' AS stage",
        "string(response_id) AS unit",
        "bigint(array_size(data)) AS n",
    )
    chunk_counts = uploads.select(
        F.lit("chunks"), F.col("upload_id").cast("string"), count_chunks()
    )
    vector_counts = vectors.groupBy("source_uri").count().selectExpr("'vectors'", "*")
    return record_counts.where("n IS NOT NULL").union(chunk_counts).union(vector_counts)
