"""Flatten raw nested transactions into typed rows, one per item.

Conversion never raises. Invalid records get a rejection ``reason`` and do not fail the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.oversized import OVERSIZED
from lakeshore.functions.text import first_matching_label
from lakeshore.functions.times import parse_timestamp
from lakeshore.functions.variants import (
    coerce_integer,
    coerce_number,
    has_value,
    string_or_null,
)
from lakeshore.operators.frames import with_columns_evaluated_once

# Expected record schemas. Casting to one of these yields null unless the value is an object. Fields
# whose JSON type matters stay variants; non-string values in string fields become JSON text.
RECORD_SCHEMA = (
    "struct<transaction_id: variant, timestamp: string,"
    f" customer: variant, items: variant, metadata: variant, {OVERSIZED}: string>"
)
CUSTOMER_SCHEMA = "struct<id: string, segment: string, country: string>"
ITEM_SCHEMA = "struct<sku: string, qty: variant, unit_price: variant>"
METADATA_SCHEMA = "struct<source_app: string, ip_address: string>"

_ITEM_ERROR_CONDITIONS = {
    "bad_items": "NOT item.is_object",
    "bad_qty": "item.has_qty AND item.item_qty IS NULL",
    "bad_price": "item.has_price AND item.item_unit_price IS NULL",
}
_ITEM_COLUMNS = ("item.item_sku", "item.item_qty", "item.item_unit_price")


def serialize_raw_records(records: DataFrame) -> DataFrame:
    """Serialize each ``record``, valid or not, to JSON and extract any string ``transaction_id``."""
    transaction_id = string_or_null(
        F.try_variant_get("record", "$.transaction_id", "variant")
    )
    text = F.coalesce(
        F.try_variant_get("record", f"$.{OVERSIZED}", "string"), F.to_json("record")
    )
    return records.withColumns({"transaction_id": transaction_id, "record": text})


def convert_records(
    records: DataFrame, require_id: bool = False, lenient_times: bool = False
) -> DataFrame:
    """Replace the ``record`` variant with typed header columns and an ``items`` array.

    Invalid records get the first matching rejection ``reason`` and their ``raw`` JSON text. Keyed
    loads set ``require_id`` to also reject records without a transaction ID. See
    :func:`parse_timestamp` for ``lenient_times``.
    """
    fields = F.col("_members")
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(
            records, _members=F.col("record").try_cast(RECORD_SCHEMA)
        ),
        _customer=fields["customer"].try_cast(CUSTOMER_SCHEMA),
        _metadata=fields["metadata"].try_cast(METADATA_SCHEMA),
        event_ts=parse_timestamp(fields["timestamp"], lenient_times),
        items=F.transform(
            fields["items"].try_cast(f"array<{ITEM_SCHEMA}>"), _convert_item
        ),
    )
    error_checks = {
        "oversized": f"_members.{OVERSIZED} IS NOT NULL",
        "not_object": "_members IS NULL",
        "bad_customer": "_members.customer IS NOT NULL AND _customer IS NULL",
        "bad_metadata": "_members.metadata IS NOT NULL AND _metadata IS NULL",
        "bad_timestamp": "event_ts IS NULL",
        "bad_items": F.coalesce(
            _has_item_error("bad_items"), has_value(fields["items"])
        ),
        "bad_qty": _has_item_error("bad_qty"),
        "bad_price": _has_item_error("bad_price"),
    }
    if require_id:
        error_checks["no_transaction_id"] = ~has_value(fields["transaction_id"])
    is_rejected = F.col("reason").isNotNull()
    return with_columns_evaluated_once(
        parsed, reason=first_matching_label(error_checks)
    ).select(
        *(name for name in records.columns if name != "record"),
        fields["transaction_id"].cast("string").alias("transaction_id"),
        "event_ts",
        F.expr("_customer.id AS customer_id"),
        F.expr("_customer.segment AS customer_segment"),
        F.expr("_customer.country AS customer_country"),
        F.expr("_metadata.source_app AS meta_source_app"),
        F.expr("_metadata.ip_address AS meta_ip_address"),
        "items",
        "reason",
        F.when(is_rejected, string_or_null(fields["transaction_id"])).alias(
            "rejected_id"
        ),
        F.when(is_rejected, F.coalesce(fields[OVERSIZED], F.to_json("record"))).alias(
            "raw"
        ),
    )


def explode_items(converted: DataFrame) -> DataFrame:
    """Explode valid records into item rows. A record with no items yields one null item row."""
    items = converted.where("reason IS NULL").selectExpr(
        "* EXCEPT (items, reason, rejected_id, raw)",
        "posexplode_outer(items) AS (item_pos, item)",
    )
    return items.select("*", *_ITEM_COLUMNS).drop("item")


def get_rejected_records(converted: DataFrame) -> DataFrame:
    """Return rejected records with their source position, rejection reason and raw JSON."""
    return converted.where("reason IS NOT NULL").selectExpr(
        "response_id", "record_pos", "reason", "rejected_id AS transaction_id", "raw"
    )


def recover_valid_items(converted: DataFrame) -> DataFrame:
    """Return the items before the first invalid one in records rejected only for item errors.

    ``n_lost`` counts the first invalid item and all items after it.
    """
    error_flags = (
        f"transform(items, item -> {' OR '.join(_ITEM_ERROR_CONDITIONS.values())})"
    )
    recoverable = converted.where(
        F.col("reason").isin(*_ITEM_ERROR_CONDITIONS)
    ).withColumn("n_sound", F.expr(f"int(array_position({error_flags}, true)) - 1"))
    items = recoverable.selectExpr(
        "* EXCEPT (items, reason, rejected_id, raw, n_sound)",
        "array_size(items) - n_sound AS n_lost",
        "posexplode(slice(items, 1, n_sound)) AS (item_pos, item)",
    )
    return items.select("*", *_ITEM_COLUMNS).drop("item")


def empty_null_objects(raw: Column) -> Column:
    """Repair a rejected record by replacing a null ``customer`` or ``metadata`` with ``{}``."""
    return F.regexp_replace(raw, '"(customer|metadata)":null', '"$1":{}')


def _convert_item(item: Column) -> Column:
    """Convert an item's fields, with flags to distinguish failed casts from missing values."""
    return F.struct(
        item["sku"].alias("item_sku"),
        coerce_integer(item["qty"]).alias("item_qty"),
        coerce_number(item["unit_price"]).alias("item_unit_price"),
        item.isNotNull().alias("is_object"),
        has_value(item["qty"]).alias("has_qty"),
        has_value(item["unit_price"]).alias("has_price"),
    )


def _has_item_error(reason: str) -> Column:
    """Return whether any item has the given error, or null if the record has no items array."""
    return F.expr(f"exists(items, item -> {_ITEM_ERROR_CONDITIONS[reason]})")
