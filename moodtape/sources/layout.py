"""Size-aware partitioning helpers for inputs ranging from kilobytes to terabytes."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from moodtape.functions.columns import null

# Spark's default file open cost, which is also its minimum split size for a scan.
_MIN_SPLIT_BYTES = 4 * 2**20

# Up to this input size, a single task is faster than shuffling for more parallelism.
_SHUFFLE_THRESHOLD_BYTES = 100_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the input files of ``df``; very large if it has no statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small to produce one split per core."""
    return estimate_input_bytes(df) < _get_default_parallelism(df) * _MIN_SPLIT_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; skip large inputs."""
    should_repartition = (
        is_small(df) and estimate_input_bytes(df) > _SHUFFLE_THRESHOLD_BYTES
    )
    return df.repartition(_get_default_parallelism(df)) if should_repartition else df


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a write to reduce the number of files per folder.

    Large inputs use a rebalance hint, which splits a skewed key across tasks according to its size.
    """
    if is_small(df):
        return df.repartition(_get_default_parallelism(df), *keys)
    return df.hint("rebalance", *keys)


def partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.partitionBy(*partition_columns).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [null(field.dataType).alias(field.name) for field in schema]
    )
