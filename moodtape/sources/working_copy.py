"""A staging copy of a feed that supports deletes, since jobs never delete from their input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodtape import files
from moodtape.functions.times import to_utc_date
from moodtape.sources.layout import partition_overwrite_writer


class StagingTable:
    """A copy of a feed, partitioned by ``ingest_day``, in a new folder under ``parent``."""

    def __init__(self, name: str, df: DataFrame, parent: str):
        self.name = name
        self.folder = files.OwnedDirectory(df.sparkSession, parent, name)
        with_day = df.withColumn("ingest_day", to_utc_date("ingest_ts").cast("string"))
        self._schema = with_day.schema
        self._replace_days(with_day)

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self._schema).parquet(
            files.literal(self.folder.path)
        )

    def shrink_to(self, remaining: DataFrame, delete_counts: DataFrame) -> None:
        """Keep only the ``remaining`` rows.

        ``delete_counts`` holds the deleted (``lost``) and total (``rows``) row counts per day.
        Fully deleted partitions are dropped, and only partially deleted ones are rewritten.
        """
        by_day = (
            delete_counts.groupBy("ingest_day")
            .agg(F.sum("lost"), F.sum("rows"))
            .collect()
        )
        if days_to_rewrite := [
            day for day, deleted, total in by_day if 0 < deleted < total
        ]:
            rewritten = remaining.where(col("ingest_day").isin(days_to_rewrite))
            self._replace_days(rewritten.select(self._schema.names))
        for day in (day for day, deleted, total in by_day if deleted == total):
            self.folder.remove(f"ingest_day={day}")

    def _replace_days(self, df: DataFrame) -> None:
        # A feed spans only a few days, so output files stay large without a shuffle.
        partition_overwrite_writer(df, "ingest_day").parquet(self.folder.path)
