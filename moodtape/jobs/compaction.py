"""Compact landing zone files into a Parquet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    when,
)

from moodtape import files, schemas
from moodtape.functions.columns import once
from moodtape.functions.hours import collect_distinct_hours
from moodtape.functions.object_keys import (
    hour_partition_columns,
    parse_key_hour,
    parse_key_source,
)
from moodtape.sources.layout import cluster_by_keys, create_empty_dataframe

_GROUP_KEYS = ["source", "ingest_hour"]
_PARTITION_COLUMNS = schemas.HOUR_PARTITIONS.names
_ARCHIVE_SCHEMA = schemas.record(
    schemas.RAW_OBJECT,
    schemas.record(source=schemas.STRING, ingest_hour=schemas.TIMESTAMP),
    schemas.HOUR_PARTITIONS,
)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Read the archive, which is partitioned by hour and sorted by source within each partition."""
    if not files.exists(spark, archive_root):
        return create_empty_dataframe(spark, _ARCHIVE_SCHEMA)
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(files.literal(archive_root))


def compact_objects(objects: DataFrame, archive_root: str) -> DataFrame:
    """Append new objects to the archive, verify it, and return hourly stats for the affected days.

    Nothing is deleted from the archive or the input. Objects whose key has no source or no valid
    hour are also archived, in a single group where both are null.
    """
    spark = objects.sparkSession
    source = parse_key_source("object_key")
    hour = parse_key_hour("object_key")
    parsed_key = struct(source.alias("source"), hour.alias("ingest_hour"))
    has_valid_key = (
        col("place.source").isNotNull() & col("place.ingest_hour").isNotNull()
    )
    keyed_df = objects.select(
        *schemas.RAW_OBJECT.names, once(parsed_key).alias("place")
    ).select(
        *schemas.RAW_OBJECT.names,
        *(when(has_valid_key, col("place")[name]).alias(name) for name in _GROUP_KEYS),
    )
    days = sorted(
        {f"{hour.year:04}{hour:%m%d}" for hour in collect_distinct_hours(keyed_df)}
    )
    partition_filter = concat("year", "month", "day").isin(days) | col("year").isNull()

    existing_df = read_archive(spark, archive_root).where(partition_filter)
    new_df = keyed_df.join(existing_df, "object_key", "left_anti")
    clustered_df = cluster_by_keys(new_df, *_GROUP_KEYS).withColumns(
        hour_partition_columns("ingest_hour")
    )
    writer = clustered_df.sortWithinPartitions(
        *_PARTITION_COLUMNS, "source", "object_key"
    ).write
    writer.partitionBy(*_PARTITION_COLUMNS).mode("append").parquet(archive_root)

    archived_df = read_archive(spark, archive_root).where(partition_filter)
    _verify_archived(objects, archived_df)
    return archived_df.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("object_count"),
        F.sum(octet_length("body")).alias("body_bytes"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
        count_distinct("_metadata.file_path").alias("file_count"),
    )


def _verify_archived(objects: DataFrame, archived_df: DataFrame) -> None:
    """Raise unless each input object is archived exactly once with a matching byte count."""

    def select_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        size = sign * octet_length("body")
        return df.select("object_key", lit(sign).alias("copies"), size.alias("bytes"))

    diff_df = (
        select_signed_counts(objects, 1)
        .union(select_signed_counts(archived_df, -1))
        .groupBy("object_key")
        .agg(
            (F.max("copies") == 1).alias("is_input"),
            F.sum("copies").alias("missing_copies"),
            F.sum("bytes").alias("missing_bytes"),
        )
    )
    is_mismatch = (col("missing_copies") != 0) | (col("missing_bytes") != 0)
    mismatch = diff_df.where(col("is_input") & is_mismatch).drop("is_input").first()
    if mismatch:
        raise RuntimeError(f"the archive does not match its input: {mismatch}")
