"""Shared streaming utilities: file sources, triggers and append-only tables.

Spark retries a micro-batch if the query stops before the checkpoint is written. Every table is
therefore written by batch id or by key, which makes retries idempotent.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from moodtape import files
from moodtape.defaults import MAX_FILES_PER_TRIGGER, MAX_FILE_AGE
from moodtape.functions.hours import collect_distinct_hours, in_hours
from moodtape.functions.times import to_utc_date
from moodtape.sources.keyed import KeyedTable

log = logging.getLogger(__name__)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files under a folder. ``max_files=None`` removes the per-trigger limit."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    root: str,
    handle: Callable[[DataFrame, int], object],
    interval_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handle`` with each micro-batch and its id, checkpointing under ``root``.

    If ``interval_seconds`` is None, the query processes all available data and then stops.
    """
    checkpoint = f"{root}/checkpoint"
    marker_path = f"{root}/_has_checkpoint"
    spark = stream.sparkSession
    if files.exists(spark, marker_path) and not files.exists(spark, checkpoint):
        # Batch ids would restart at 0, so new batches would be mistaken for retries.
        raise FileNotFoundError(
            f"{checkpoint} is gone: restore it, or start anew in another root"
        )
    trigger = {"processingTime": f"{interval_seconds} seconds"}
    if interval_seconds is None:
        trigger = {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    files.touch(spark, marker_path)
    return query


def start_combined_streams(
    first: DataFrame,
    second: DataFrame,
    root: str,
    handle: Callable[[DataFrame, DataFrame, int], object],
    interval_seconds: int | None,
) -> StreamingQuery:
    """Like ``start``, for two streams that share micro-batches and a checkpoint."""
    streams = {"first": first, "second": second}
    left, right = (df.select(struct("*").alias(name)) for name, df in streams.items())

    def split_batch(df: DataFrame, batch_id: int) -> None:
        handle(
            *(df.where(isnotnull(name)).select(f"{name}.*") for name in streams),
            batch_id,
        )

    return start(
        left.unionByName(right, allowMissingColumns=True),
        root,
        split_batch,
        interval_seconds,
    )


def append_micro_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/delivery={batch_id}")
    log.info("appended delivery %d to %s", batch_id, table)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(files.literal(table)).drop("delivery")


def deduplicate_across_batches(
    df: DataFrame, state_path: str, time_column: str, batch_id: int
) -> DataFrame:
    """Return the distinct rows of a micro-batch that were not seen in any earlier batch.

    ``dropDuplicates`` needs either a watermark, which drops late rows, or unbounded state. Instead,
    seen rows are stored in a keyed table partitioned by the date of ``time_column``, and each batch
    reads only the hours it touches. ``df`` must contain no nulls, and is read twice.
    """
    keys = [time_column, *df.drop(time_column).columns]
    state = KeyedTable(
        df.sparkSession, state_path, keys, section=to_utc_date(time_column)
    )
    new_rows = df.distinct()
    if state.last_load() is not None and not state.has_load(batch_id):
        hours = collect_distinct_hours(df, time_column)
        seen = state.versions({str(hour.date()) for hour in hours}).where(
            in_hours(time_column, hours)
        )
        new_rows = new_rows.join(seen, df.columns, "left_anti")
    state.merge(new_rows, batch_id, unique=True)
    return state.read_load(batch_id)
