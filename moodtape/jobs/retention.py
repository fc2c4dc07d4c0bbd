"""Apply retention to raw rows. The job modifies only its own staging copies, never its input."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from moodtape.defaults import RETENTION_DAYS
from moodtape.functions.hours import to_utc
from moodtape.functions.times import truncate_to_hour
from moodtape.sources.working_copy import StagingTable
from moodtape.workspace import materialize


class RetainedFeed(StagingTable):
    """A staging copy of a feed with a retention policy."""

    def expire(self, now: datetime, days: int = RETENTION_DAYS) -> DataFrame:
        """Delete rows that arrived at least ``days`` days before ``now``, and return hourly counts.

        An hour is ``complete``, and can still be recomputed, if this run deleted none of its rows.
        """
        is_expired = col("arrived_at") <= to_utc(now) - timedelta(days=days)
        ingest_hour = truncate_to_hour("ingest_ts").alias("ingest_hour")
        counts_before = materialize(
            self.read()
            .groupBy("ingest_day", ingest_hour)
            .agg(count_if(is_expired).alias("lost"), count("*").alias("rows"))
        )
        self.shrink_to(self.read().where(~is_expired), counts_before)

        counts_after = (
            self.read().groupBy(ingest_hour).agg(count("*").alias("kept_rows"))
        )
        return counts_before.join(counts_after, "ingest_hour", "left").select(
            lit(self.name).alias("feed"),
            "ingest_hour",
            col("lost").alias("expired_rows"),
            coalesce("kept_rows", lit(0)).alias("kept_rows"),
            (col("lost") == 0).alias("complete"),
        )
