"""The hourly fact table, stored as Parquet."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape import files, schemas
from moodtape.functions.hours import (
    PARTITION_PATH_FORMAT,
    collect_distinct_hours,
    build_hours_glob,
)
from moodtape.functions.object_keys import hour_partition_columns
from moodtape.sources.layout import create_empty_dataframe, partition_overwrite_writer
from moodtape.workspace import run_concurrently

_STORAGE_SCHEMA = schemas.record(schemas.FACT, schemas.HOUR_PARTITIONS)

log = logging.getLogger(__name__)


class FactTable:
    """Facts partitioned by the year, month, day and hour of ``ingest_hour``, and sorted by coin.

    A coin has only one or two rows per hour, so partitioning by coin would create a file per row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        """Read the facts for ``hours`` (all by default), including the four partition columns."""
        partition_glob = (
            "year=*"
            if hours is None
            else build_hours_glob(hours, PARTITION_PATH_FORMAT)
        )
        folders = files.glob(self.spark, f"{files.literal(self.root)}/{partition_glob}")
        if not folders:
            return create_empty_dataframe(self.spark, _STORAGE_SCHEMA)
        reader = self.spark.read.schema(_STORAGE_SCHEMA).option("basePath", self.root)
        return reader.parquet(*map(files.literal, folders))

    def replace_hours(self, facts_df: DataFrame, hours: Sequence[datetime]) -> None:
        """Overwrite the partitions for ``hours``, clearing any that have no rows in ``facts_df``."""
        existing_hours = self._stored_hours(hours)
        partition_columns = schemas.HOUR_PARTITIONS.names
        num_partitions = max(
            1, min(len(hours), self.spark.sparkContext.defaultParallelism)
        )
        partitioned_df = (
            facts_df.select(*schemas.FACT.names)
            .repartition(num_partitions, "ingest_hour")
            .withColumns(hour_partition_columns("ingest_hour"))
            .sortWithinPartitions(*partition_columns, "coin")
        )
        _, written_hours = run_concurrently(
            self.spark,
            lambda: partition_overwrite_writer(
                partitioned_df, *partition_columns
            ).parquet(self.root),
            lambda: collect_distinct_hours(facts_df) if existing_hours else [],
        )
        for hour in existing_hours.difference(written_hours):
            folder = f"{self.root}/{PARTITION_PATH_FORMAT.format(hour)}"
            create_empty_dataframe(self.spark, schemas.FACT).write.mode(
                "overwrite"
            ).parquet(folder)
        log.info("replaced the facts of %d hours in %s", len(hours), self.root)

    def _stored_hours(self, hours: Sequence[datetime]) -> set[datetime]:
        hour_by_folder = {PARTITION_PATH_FORMAT.format(hour): hour for hour in hours}
        if not hour_by_folder:
            return set()
        existing_paths = files.glob(
            self.spark, f"{files.literal(self.root)}/{{{','.join(hour_by_folder)}}}"
        )
        return {
            hour_by_folder["/".join(path.split("/")[-4:])] for path in existing_paths
        }
