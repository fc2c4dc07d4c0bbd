"""Progress tracking for incremental jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from moodtape import files
from moodtape.functions.hours import to_utc


class HighWaterMark:
    """A monotonically increasing value, stored in the names of empty files so updates are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def reached(self) -> int | None:
        """The greatest number recorded, or None before the first."""
        names = files.list_dir(self.spark, self.folder)
        return max(
            (int(name) for name in names if not name.startswith(".")), default=None
        )

    def record(self, value: int) -> None:
        files.touch(self.spark, f"{self.folder}/{value}")


def filter_by_arrival_time(
    feed_df: DataFrame, after_micros: int | None, until: datetime | None = None
) -> DataFrame:
    """Keep rows that arrived strictly between ``after_micros`` and ``until``. None means unbounded.

    A job that passes its high-water mark never revisits earlier rows. If rows can arrive out of
    order, ``until`` should therefore be a time up to which the feed is known to be complete.
    """
    if after_micros is not None:
        feed_df = feed_df.where(col("arrived_at") > timestamp_micros(lit(after_micros)))
    return (
        feed_df if until is None else feed_df.where(col("arrived_at") < to_utc(until))
    )
