"""Explicit schemas for the input tables. Timestamps are timezone-naive wall-clock values."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields`` followed by ``columns`` as nullable fields, preserving order."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


DATASOURCES_SCHEMA = schema(datasource=STRING, catalog_url=STRING, active=BOOLEAN)

CATALOG_PAGES_SCHEMA = schema(
    fetch_id=LONG,
    page_url=STRING,
    datasource=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status=INT,
    html=STRING,
)

LINK_QUEUE_SCHEMA = schema(
    link_id=LONG,
    url=STRING,
    display_name=STRING,
    datasource=STRING,
    queued_at=TIMESTAMP_NTZ,
)

DOWNLOADS_SCHEMA = schema(
    response_id=LONG,
    url=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status=INT,
    content_type=STRING,
    content=BINARY,
)

# Downloads from a crawler that saves each response body as a file, allowing bodies of any size.
DOWNLOADS_BY_PATH_SCHEMA = schema(
    response_id=LONG, url=STRING, fetched_at=TIMESTAMP_NTZ, status=INT, path=STRING
)

REDIRECTS_SCHEMA = schema(
    hop_id=LONG, url=STRING, target_url=STRING, status=INT, seen_at=TIMESTAMP_NTZ
)

LEDGER_SCHEMA = schema(
    url=STRING,
    display_name=STRING,
    source=STRING,
    downloaded_at=TIMESTAMP_NTZ,
    filename=STRING,
    datasource=STRING,
)

LEGACY_LEDGER_SCHEMA = schema(
    link=STRING,
    display_name=STRING,
    downloaded_at=TIMESTAMP_NTZ,
    file_name=STRING,
    database=STRING,
)

LEDGER_UPDATES_SCHEMA = schema(*LEDGER_SCHEMA, update_id=LONG)

BRONZE_OBJECTS_SCHEMA = schema(
    object_key=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY
)

INPUT_TABLE_SCHEMAS = {
    "datasources": DATASOURCES_SCHEMA,
    "catalog_pages": CATALOG_PAGES_SCHEMA,
    "link_queue": LINK_QUEUE_SCHEMA,
    "downloads": DOWNLOADS_SCHEMA,
    "redirects": REDIRECTS_SCHEMA,
    "file_ledger": LEDGER_SCHEMA,
    "legacy_ledger": LEGACY_LEDGER_SCHEMA,
    "ledger_updates": LEDGER_UPDATES_SCHEMA,
    "bronze_objects": BRONZE_OBJECTS_SCHEMA,
}
