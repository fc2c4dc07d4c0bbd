"""Backfill a streaming job from archived tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from moodtape import files
from moodtape.sources.layout import repartition_if_small
from moodtape.streaming.runtime import read_parquet_stream
from moodtape.workspace import create_temp_folder, run_concurrently

NUM_MICRO_BATCHES = 3


def replay(
    start: Callable[..., StreamingQuery],
    feeds: Sequence[DataFrame],
    order: Column,
    deliveries: int = NUM_MICRO_BATCHES,
) -> None:
    """Replay whole tables, unchanged, through a streaming job in roughly equal micro-batches.

    ``start`` receives one file stream per feed. Rows are split into ``deliveries`` batches by the
    numeric ``order`` column, ascending, and ties stay in the same batch. The job stops after each
    batch and resumes from its checkpoint for the next.
    """
    spark = feeds[0].sparkSession
    folder = create_temp_folder(spark, "replay")
    sort_keys = reduce(
        DataFrame.union, (feed.select(order.alias("place")) for feed in feeds)
    )
    bounds = sort_keys.approxQuantile(
        "place", [(n + 1) / deliveries for n in range(deliveries)], 0.01
    )
    batch_column = sum(
        (when(order > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
    )

    def stage_feed(index: int) -> DataFrame:
        batched = repartition_if_small(feeds[index]).withColumn(
            "delivery", batch_column
        )
        batched.write.partitionBy("delivery").parquet(f"{folder}/waiting-{index}")
        source_dir = f"{folder}/inbox-{index}"
        files.make_dirs(spark, source_dir)
        if not bounds:
            # Run the job once even on empty input, so that its tables are created.
            feeds[index].limit(0).write.parquet(f"{source_dir}/nothing")
        return read_parquet_stream(
            spark, source_dir, feeds[index].schema, max_files=None
        )

    streams = run_concurrently(
        spark, *(partial(stage_feed, index) for index in range(len(feeds)))
    )
    for batch_index in range(deliveries):
        for index in range(len(feeds)):
            staged_path = f"{folder}/waiting-{index}/delivery={batch_index}"
            if files.exists(spark, staged_path):
                files.move(spark, staged_path, f"{folder}/inbox-{index}/{batch_index}")
        start(*streams, interval_seconds=None).awaitTermination()
