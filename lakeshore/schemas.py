"""Explicit schemas for inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(DOUBLE)


def required(name: str, data_type: DataType) -> StructField:
    """Return a non-nullable field. The constraint is enforced on write."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type)


def columns(*fields: StructField) -> StructType:
    return StructType(list(fields))


# Raw inputs

API_RESPONSES = columns(
    required("response_id", LONG),
    required("run_id", LONG),
    required("page", INT),
    required("attempt", INT),
    required("fetched_at", TIMESTAMP),
    optional("http_status", INT),
    optional("retry_after", STRING),
    optional("body", STRING),
)

FETCH_LOG = columns(*API_RESPONSES, required("waited_seconds", LONG))

FILE_DROPS = columns(
    required("file_id", LONG),
    required("sender", STRING),
    required("file_path", STRING),
    required("landed_at", TIMESTAMP),
    optional("content", STRING),
)

WEB_MESSAGES = columns(
    required("message_id", LONG),
    required("published_at", TIMESTAMP),
    optional("payload", STRING),
)

UPLOADS = columns(
    required("upload_id", LONG),
    required("source_uri", STRING),
    required("uploaded_at", TIMESTAMP),
    optional("body", STRING),
)

QUESTIONS = columns(
    required("query_id", LONG),
    optional("content", STRING),
    optional("customer_id", STRING),
    required("asked_at", TIMESTAMP),
    optional("area", STRING),
    optional("embedding", VECTOR),
)

PAYLOADS = columns(
    required("source", STRING),
    required("payload_id", LONG),
    required("received_at", TIMESTAMP),
    required("ingest_date", DATE),
    optional("attributes", STRING),
    optional("payload", STRING),
    # Non-UTF-8 payloads are stored here instead, because other engines reject invalid UTF-8 strings.
    optional("payload_bytes", BinaryType()),
)

DEAD_LETTERS = columns(
    required("stage", STRING),
    required("reason", STRING),
    optional("origin", MapType(STRING, STRING)),
    optional("raw", STRING),
    required("rejected_at", TIMESTAMP),
)

# Transactions

FLAT_FIELDS = columns(
    optional("transaction_id", STRING),
    optional("event_ts", TIMESTAMP),
    optional("customer_id", STRING),
    optional("customer_segment", STRING),
    optional("customer_country", STRING),
    optional("item_sku", STRING),
    optional("item_qty", LONG),
    optional("item_unit_price", DOUBLE),
    optional("meta_source_app", STRING),
    optional("meta_ip_address", STRING),
)

ITEM_KEY = ("transaction_id", "item_sku")

ITEMS = columns(*FLAT_FIELDS, required("ingested_at", TIMESTAMP))

STAGED_ITEMS = columns(required("row_id", LONG), required("batch_id", LONG), *ITEMS)

# Columns that define the load order of staged rows.
STAGING_ORDER = ("batch_id", "row_id")

# Warehouse

STAGED_CUSTOMERS = columns(
    optional("customer_id", STRING),
    optional("segment", STRING),
    optional("country", STRING),
    optional("event_ts", TIMESTAMP),
)

CUSTOMERS = columns(
    required("customer_sk", STRING),
    optional("customer_id", STRING),
    optional("segment", STRING),
    optional("country", STRING),
    required("is_active", BOOLEAN),
    required("start_date", TIMESTAMP),
    optional("end_date", TIMESTAMP),
)

SALES = columns(
    required("sale_id", STRING),
    required("sale_date", DATE),
    required("customer_id", STRING),
    required("region_id", LONG),
    required("customer_segment", STRING),
    required("product_sku", STRING),
    optional("quantity", LONG),
    optional("unit_price", DOUBLE),
    optional("total_amount", DOUBLE),
    optional("created_at", TIMESTAMP),
)

REGIONS = columns(
    required("country", STRING),
    required("region_id", LONG),
    required("region_name", STRING),
)

EVENTS = columns(
    required("event_id", STRING),
    required("message_id", LONG),
    required("published_at", TIMESTAMP),
    required("event_ts", TIMESTAMP),
    optional("visitor_id", STRING),
    optional("customer_id", STRING),
    optional("event_type", STRING),
    optional("sku", STRING),
    optional("channel", STRING),
    optional("transaction_id", STRING),
)

# Retrieval

CHUNK_METADATA = columns(
    optional("source_uri", STRING),
    optional("chunk_index", LONG),
    optional("character_count", LONG),
)

EXPORTED_RECORDS = columns(
    required("id", STRING),
    optional("text", STRING),
    optional("embedding", VECTOR),
    optional("metadata", CHUNK_METADATA),
    required("output_name", STRING),
)

EMBEDDING_RECORDS = columns(
    required("id", STRING),
    required("text", STRING),
    optional("embedding", VECTOR),
    optional("metadata", STRING),
)

VECTORS = columns(
    required("chunk_id", STRING),
    required("doc_id", STRING),
    optional("source_uri", STRING),
    optional("chunk_index", LONG),
    optional("content", STRING),
    optional("embedding", VECTOR),
)

LOADED_VECTORS = columns(
    required("vector_id", LONG), *VECTORS, required("loaded_at", TIMESTAMP)
)
