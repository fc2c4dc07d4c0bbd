"""Record and table schemas, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


POST = record(
    id=STRING,
    title=STRING,
    text=STRING,
    subreddit=STRING,
    timestamp=STRING,
    upvotes=LONG,
    num_comments=LONG,
)
TICK = record(coin=STRING, price_usd=DOUBLE, timestamp=STRING)
RAW_OBJECT = record(object_key=STRING, arrived_at=TIMESTAMP, body=STRING)
# Entries are parsed individually, so one with an unexpected schema does not invalidate the rest.
NOTIFICATION_BODY = record(Records=ArrayType(VariantType()))
HOUR_PARTITIONS = record(year=STRING, month=STRING, day=STRING, hour=STRING)
MEASURES = record(
    price_usd=DOUBLE,
    price_sample_count=LONG,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
FACT = record(record(coin=STRING, ingest_hour=TIMESTAMP, ts_hour=TIMESTAMP), MEASURES)

_INGEST_METADATA = record(object_key=STRING, ingest_ts=TIMESTAMP, arrived_at=TIMESTAMP)
_RAW_SNAPSHOT = record(
    coin=STRING,
    current_ts=STRING,
    price_usd=STRING,
    price_sample_count=LONG,
    sentiment_label=STRING,
    sentiment_score=STRING,
)

TABLES = {
    "posts": record(_INGEST_METADATA, POST),
    "ticks": record(_INGEST_METADATA, TICK),
    "raw_objects": RAW_OBJECT,
    "submissions": record(
        id=STRING,
        title=STRING,
        selftext=STRING,
        subreddit=STRING,
        created_utc=DOUBLE,
        score=LONG,
        num_comments=LONG,
        polled_at=TIMESTAMP,
    ),
    "quote_payloads": record(poll_id=LONG, polled_at=TIMESTAMP, payload=STRING),
    "notifications": record(
        batch_id=LONG,
        received_at=TIMESTAMP,
        records=ArrayType(record(message_id=STRING, body=STRING)),
    ),
    "snapshots": _RAW_SNAPSHOT,
    "snapshot_writes": record(record(write_id=LONG), _RAW_SNAPSHOT),
    "export_files": record(file_path=STRING, dataset=STRING, body=STRING),
    "labeled_posts": record(
        id=STRING,
        title=STRING,
        text=STRING,
        subreddit=STRING,
        created_utc=DOUBLE,
        score=LONG,
        sentiment=STRING,
    ),
    "coins": record(
        coin=STRING,
        priority=INT,
        aliases=ArrayType(STRING),
        display_name=STRING,
        pinned_position=INT,
    ),
    "lexicon": record(word=STRING, weight=DOUBLE),
}


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise a ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(
            f"{input_name}: missing required columns {', '.join(missing)}"
        )


def require_schema(df: DataFrame, expected_schema: StructType, input_name: str) -> None:
    """Raise a ``SchemaError`` if any expected column is missing or has the wrong type."""
    require_columns(df, expected_schema.names, input_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{input_name}: {'; '.join(mismatches)}")


def find_first_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first candidate column name present in ``df``, or None."""
    return next((name for name in candidates if name in df.columns), None)
