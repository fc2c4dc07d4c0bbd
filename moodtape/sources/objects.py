"""Parse raw objects, each containing one JSON document.

An object is a row of ``object_key``, ``arrived_at`` and ``body``. The parsers accept these rows
from the landing zone, a table or a stream. Lines from the same file are separate objects that
share a key and are distinguished by ``line_number``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, inline_outer, lit, size, when
from pyspark.sql.types import StructType

from moodtape.functions.columns import once
from moodtape.functions.documents import parse_json_records
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.object_keys import (
    has_source_prefix,
    parse_key_hour,
    parse_key_source,
)
from moodtape.functions.text import is_blank
from moodtape.sources.raw_files import UNREADABLE_LINE_NUMBER


def parse_objects(
    objects_df: DataFrame, schema: StructType, *sources: str
) -> DataFrame:
    """Parse objects from the given sources, adding ``ingest_hour``, ``records`` and ``reason``.

    A body contains one record or an array of records; a blank body has none. ``reason`` is the
    rejection reason, or null for valid objects. ``body`` is retained only for rejected objects.
    """
    if "line_number" not in objects_df.columns:
        objects_df = objects_df.withColumn("line_number", lit(1).cast("long"))
    rejection_reason = (
        when(col("ingest_hour").isNull(), "no_real_hour")
        .when(col("line_number") == UNREADABLE_LINE_NUMBER, "unreadable_file")
        .when(col("records").isNull() & ~is_blank("body"), "malformed_record")
    )
    return (
        objects_df.where(
            reduce(or_, (has_source_prefix("object_key", source) for source in sources))
        )
        .withColumn("ingest_hour", once(parse_key_hour("object_key")))
        .withColumn("records", once(parse_json_records("body", schema)))
        .withColumn("reason", rejection_reason)
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
    )


def extract_valid_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid objects into one row per record, with source and arrival metadata."""
    return parsed_df.where(col("reason").isNull()).select(
        "object_key",
        parse_key_source("object_key").alias("source"),
        "ingest_hour",
        "arrived_at",
        *extra_columns,
        inline("records"),
    )


def rejected_objects(parsed_df: DataFrame) -> DataFrame:
    """Return each rejected line or file with its location and rejection reason."""
    rejected_df = parsed_df.where(col("reason").isNotNull())
    return rejected_df.select("object_key", "line_number", "reason", "body")


def summarize_ingest_by_folder(parsed_df: DataFrame) -> DataFrame:
    """Count valid records (``kept_records``) and rejected lines and files (``set_aside``) per hour folder."""
    record_count = when(col("records").isNotNull(), size("records")).otherwise(0)
    file_counts_df = (
        parsed_df.where(col("ingest_hour").isNotNull())
        .groupBy("object_key", "ingest_hour")
        .agg(F.sum(record_count).alias("kept"), count("reason").alias("rejected"))
    )
    return file_counts_df.groupBy(
        "ingest_hour", parse_key_source("object_key").alias("source")
    ).agg(F.sum("kept").alias("kept_records"), F.sum("rejected").alias("set_aside"))


def ticks_with_corrupt_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ticks from objects with a valid ingest hour, plus a row with the body of each corrupt one."""
    is_corrupt = col("reason").isNotNull()
    return (
        parsed_df.where(
            col("ingest_hour").isNotNull() & (is_corrupt | (size("records") > 0))
        )
        .select("*", inline_outer("records"))
        .select(
            "object_key",
            "ingest_hour",
            "coin",
            finite_or_null("price_usd").alias("price_usd"),
            "timestamp",
            when(is_corrupt, col("body")).alias("corrupt_record"),
        )
    )
