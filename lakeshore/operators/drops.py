"""Parse nightly CSV and JSON Lines files line by line using the declared flat schema.

Malformed lines are retained with a ``reason`` and null fields, so they neither fail the job nor
get dropped. Each file is a single row, or is split on line boundaries into rows numbered by
``part``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import (
    csv_fields,
    first_matching_label,
    parse_decimal,
    parse_integer,
)
from lakeshore.functions.times import parse_timestamp
from lakeshore.functions.variants import has_value, integer_only, number_only
from lakeshore.operators.frames import with_columns_evaluated_once, with_parsed_json
from lakeshore.operators.keyed import lookup_join
from lakeshore.schemas import FLAT_FIELDS

# Later files take precedence, then later lines within a file.
DELIVERY_ORDER = ("landed_at", "file_id", "line_pos")

# Files that match on these columns are duplicates.
FILE_DEDUP_KEY = ("sender", "digest")

_CAST_ERROR_REASONS = {
    "event_ts": "bad_timestamp",
    "item_qty": "bad_qty",
    "item_unit_price": "bad_price",
}


def parse_csv_drops(drops: DataFrame) -> DataFrame:
    """Parse ``.csv`` files into one row per line, skipping each file's header."""
    lines = _split_lines(drops, ".csv").where("line_pos > 0")
    lines = with_columns_evaluated_once(lines, _fields=csv_fields(F.col("line")))
    raw = {
        name: F.expr(f"nullif(get(_fields, {index}), '')")
        for index, name in enumerate(FLAT_FIELDS.names)
    }
    parsed = {
        **raw,
        "event_ts": parse_timestamp(raw["event_ts"]),
        "item_qty": parse_integer(raw["item_qty"]),
        "item_unit_price": parse_decimal(raw["item_unit_price"]),
    }
    format_rules = {
        "bad_quoting": "_fields IS NULL",
        "field_count": f"array_size(_fields) != {len(FLAT_FIELDS)}",
    }
    is_present = {name: raw[name].isNotNull() for name in _CAST_ERROR_REASONS}
    return _cast_line_fields(lines, parsed, is_present, format_rules)


def parse_json_drops(drops: DataFrame) -> DataFrame:
    """Parse ``.json`` files into one row per line."""
    numeric_parsers = {"item_qty": integer_only, "item_unit_price": number_only}
    field_defs = (
        f"{name}: {'variant' if name in numeric_parsers else 'string'}"
        for name in FLAT_FIELDS.names
    )
    schema = f"struct<{', '.join(field_defs)}>"
    lines = with_parsed_json(
        _split_lines(drops, ".json"), "_members", F.col("line"), schema
    )
    raw = {name: F.col(f"_members.{name}") for name in FLAT_FIELDS.names}
    parsed = {**raw, "event_ts": parse_timestamp(raw["event_ts"])}
    is_present = {"event_ts": raw["event_ts"].isNotNull()}
    for name, parse in numeric_parsers.items():
        parsed[name], is_present[name] = parse(raw[name]), has_value(raw[name])
    return _cast_line_fields(
        lines, parsed, is_present, {"not_object": "_members IS NULL"}
    )


def parse_drops(drops: DataFrame) -> DataFrame:
    """Parse both formats, also setting ``reason`` on lines with no transaction ID or timestamp.

    Only rejected lines keep their original text, in ``raw``.
    """
    lines = parse_csv_drops(drops).unionByName(parse_json_drops(drops))
    reject_rules = {
        "no_transaction_id": "transaction_id IS NULL",
        "no_timestamp": "event_ts IS NULL",
    }
    lines = lines.withColumn(
        "reason", F.coalesce("reason", first_matching_label(reject_rules))
    )
    return lines.selectExpr("* EXCEPT (line)", "nvl2(reason, line, NULL) AS raw")


def build_ledger_entries(drops: DataFrame) -> DataFrame:
    """Build one metadata row per file. Loadable files have a ``digest`` and a null ``status``."""
    part_digests = (
        "sort_array(collect_list(struct(part, sha2(content, 256) AS digest))).digest"
    )
    files = (
        _ensure_part_column(drops)
        .groupBy("file_id", "sender", "file_path", "landed_at")
        .agg(
            F.expr("sum(octet_length(content)) AS n_bytes"),
            F.expr(f"sha2(array_join({part_digests}, ''), 256) AS digest"),
        )
    )
    skip_rules = {
        "ignored": "NOT (endswith(file_path, '.csv') OR endswith(file_path, '.json'))",
        "unreadable": "n_bytes IS NULL",
        "empty": "n_bytes = 0",
    }
    return files.withColumn("status", first_matching_label(skip_rules)).selectExpr(
        "* EXCEPT (digest)",
        "bigint(NULL) AS duplicate_of",
        "if(status IS NULL, digest, NULL) AS digest",
    )


def mark_duplicates(entries: DataFrame) -> DataFrame:
    """Accept the earliest file per sender and digest, and mark the rest as its duplicates."""
    grouped = entries.where("digest IS NOT NULL").groupBy(*FILE_DEDUP_KEY)
    originals = grouped.agg(
        F.expr("min(struct(landed_at, file_id)).file_id AS _original")
    )
    status = first_matching_label(
        {"accepted": "file_id = _original", "duplicate": "file_id != _original"}
    )
    marked = lookup_join(entries, originals, FILE_DEDUP_KEY).withColumns(
        {
            "status": F.coalesce(status, "status"),
            "duplicate_of": F.nullif("_original", "file_id"),
        }
    )
    return marked.drop("_original")


def _ensure_part_column(drops: DataFrame) -> DataFrame:
    return drops if "part" in drops.columns else drops.withColumn("part", F.lit(0))


def _split_lines(drops: DataFrame, suffix: str) -> DataFrame:
    """Split files ending in ``suffix`` into one row per non-empty line.

    ``line_pos`` starts at 0 in a file's first part and at ``part * 2**32`` in later parts.
    """
    content = (
        "if(part = 0 AND startswith(content, '\ufeff'), substr(content, 2), content)"
    )
    # split() would replace invalid UTF-8 bytes. Round-trip through Latin-1 to preserve them.
    lines = rf"""if(is_valid_utf8(content), split({content}, '\r?\n'), transform(
        split(decode(binary({content}), 'ISO-8859-1'), '\r?\n'),
        line -> string(encode(line, 'ISO-8859-1'))))"""
    files = _ensure_part_column(drops).where(F.col("file_path").endswith(suffix))
    return files.selectExpr(
        "*", f"posexplode(array_remove({lines}, '')) AS (at, line)"
    ).selectExpr(
        "file_id",
        "file_path",
        "landed_at",
        "shiftleft(bigint(part), 32) + at AS line_pos",
        "line",
    )


def _cast_line_fields(
    lines: DataFrame,
    parsed: Mapping[str, Column],
    is_present: Mapping[str, Column],
    format_rules: Mapping[str, str],
) -> DataFrame:
    """Cast and validate each line's fields. Reject the line if a present value casts to null."""
    cast_rules = {
        reason: F.col(name).isNull() & is_present[name]
        for name, reason in _CAST_ERROR_REASONS.items()
    }
    reject_rules = {
        "bad_encoding": "NOT is_valid_utf8(line)",
        **format_rules,
        **cast_rules,
    }
    validated = with_columns_evaluated_once(lines, **parsed).withColumn(
        "reason", first_matching_label(reject_rules)
    )
    return validated.selectExpr(
        "file_path",
        *DELIVERY_ORDER,
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in FLAT_FIELDS.names),
        "make_valid_utf8(line) AS line",
        "reason",
    )
