"""Read manuals and the senders' nightly file drops into DataFrames.

Spark's built-in readers skip empty files and files whose names start with a dot or an underscore,
so tasks list and read files with PyArrow instead. It supports local and mounted file systems,
HDFS, S3 and GCS. Only Hadoop's ``.<name>.crc`` checksum files are excluded.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import file_name
from lakeshore.operators.frames import get_shuffle_partitions
from lakeshore.schemas import LONG, STRING, columns, required
from lakeshore.storage.location import Location
from lakeshore.storage.scratch import checkpoint_with_stats

PART_BYTES = 16 * 2**20

LISTING_SCHEMA = columns(
    required("file_id", LONG),
    required("path", STRING),
    required("size", LONG),
    required("millis", LONG),
)

_ENTRY_SCHEMA = "path string, is_file boolean, size bigint, millis bigint"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under a directory as an upload: ``upload_id, source_uri, uploaded_at, body``.

    Invalid UTF-8 bytes are replaced with U+FFFD, in which case ``is_utf8`` is false.
    """
    return _read_files(
        checkpoint_with_stats(list_files(spark, folder)), part_bytes=2**62
    ).selectExpr(
        "xxhash64(path, modificationTime) AS upload_id",
        "path AS source_uri",
        "modificationTime AS uploaded_at",
        "make_valid_utf8(string(content)) AS body",
        "is_valid_utf8(string(content)) AS is_utf8",
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each document's file name, text, and length in code points and in bytes."""
    return documents.select(
        file_name("source_uri").alias("file_name"),
        F.col("body").alias("text"),
        F.length("body").cast("long").alias("n_chars"),
        F.octet_length("body").cast("long").alias("n_bytes"),
    )


def read_landing(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the files under ``folder/<sender>/`` as file drops, preserving even invalid UTF-8.

    Large files are split on line boundaries into rows numbered by ``part``, so tasks can process
    them in parallel. ``file_id`` is a deterministic hash of the path and modification time.
    Streaming mode reads whole files and relies on Spark's reader, so it skips empty and hidden
    files.
    """
    if not streaming:
        return read_listed(
            checkpoint_with_stats(list_files(spark, folder)), folder, part_bytes
        )
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(str(folder), recursiveFileLookup=True)
    return _to_file_drops(files.withColumn("part", F.lit(0)), folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under a directory as ``LISTING_SCHEMA`` rows, without opening them.

    Every action on the result lists the directory again.
    """
    root = spark.range(1, numPartitions=1).select(
        F.lit(Location(spark, folder).qualified()).alias("path"),
        F.lit(False).alias("is_file"),
    )
    top_level = root.mapInArrow(
        lambda batches: _expand_directories(batches, recursive=False), _ENTRY_SCHEMA
    )
    files = top_level.repartition(get_shuffle_partitions(spark)).mapInArrow(
        _expand_directories, _ENTRY_SCHEMA
    )
    file_id = F.xxhash64("path", F.timestamp_millis("millis"))
    return files.withColumn("file_id", file_id).select(LISTING_SCHEMA.names)


def read_listed(
    listing: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like :func:`read_landing`, but read only the files in ``listing``.

    Materialize the listing first, so every sink sees the same files even if new ones arrive.
    """
    return _to_file_drops(_read_files(listing, part_bytes), folder)


def _to_file_drops(files: DataFrame, folder: str) -> DataFrame:
    root = Location(files.sparkSession, folder).qualified()
    relative_path = F.substr("path", F.lit(len(root) + 2))
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substring_index(relative_path, "/", 1).alias("sender"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string"),
        "part",
    )


def _read_files(listing: DataFrame, part_bytes: int) -> DataFrame:
    last_part = f"int(greatest(size - 1, 0) DIV {part_bytes})"
    parts = listing.selectExpr(
        "path", "millis", f"explode(sequence(0, {last_part})) AS part"
    )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                content = _read_lines_in_range(
                    row["path"], row["part"] * part_bytes, part_bytes
                )
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([content])
                )

    schema = "path string, millis bigint, part int, content binary"
    contents = parts.repartition(
        get_shuffle_partitions(listing.sparkSession)
    ).mapInArrow(read_parts, schema)
    return contents.withColumn("modificationTime", F.timestamp_millis("millis"))


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool = True
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its direct children, or all files under it if ``recursive``.

    File rows pass through unchanged.
    """
    for batch in batches:
        if batch["is_file"].true_count:
            yield batch.filter(batch["is_file"])
        for uri in (row["path"] for row in batch.to_pylist() if not row["is_file"]):
            file_system, path = _resolve_uri(uri)
            entries = [
                {
                    "path": uri + entry.path.removeprefix(path),
                    "is_file": entry.is_file,
                    "size": entry.size or 0,
                    "millis": (entry.mtime_ns or 0) // 10**6,
                }
                for entry in file_system.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
                if (entry.is_file or not recursive)
                and not (entry.base_name.startswith(".") and entry.extension == "crc")
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)


def _read_lines_in_range(uri: str, start: int, length: int) -> bytes:
    """Read the complete lines that start within the given byte range of a file."""
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as source:
        end = min(start + length, source.size())
        reader = BufferedReader(source)
        if start:
            reader.seek(start - 1)
            start += len(reader.readline()) - 1
        return reader.read(end - start - 1) + reader.readline() if start < end else b""


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
