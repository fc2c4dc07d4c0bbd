"""Incrementally refresh the fact table by recomputing only the hours that received new files."""

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from moodtape import schemas
from moodtape.functions.hours import EPOCH, in_hours
from moodtape.jobs.hourly import fact_table
from moodtape.operators.hourly import hourly_facts, last_arrivals
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.progress import HighWaterMark, filter_by_arrival_time
from moodtape.workspace import materialize, run_concurrently


class RefreshResult(NamedTuple):
    """The hours recomputed by a refresh, and their facts before the refresh."""

    hours: list[datetime]
    replaced: DataFrame


def _find_changed_hours(feed: DataFrame, progress: HighWaterMark) -> dict[int, int]:
    """Map each hour with new rows to its latest arrival time, both in epoch microseconds."""
    arrivals = last_arrivals(filter_by_arrival_time(feed, progress.reached()))
    return dict(arrivals.select(*map(unix_micros, arrivals.columns)).collect())


def refresh_changed_hours(
    posts: DataFrame,
    ticks: DataFrame,
    output_root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    until: datetime | None = None,
) -> RefreshResult:
    """Fully recompute each hour that has received rows since the last run.

    Rows arriving at or after ``until`` are deferred to a later run. Each feed has its own
    high-water mark, so one may lag behind the other. The marks are committed last, so an
    interrupted run is reprocessed on retry.
    """
    spark = posts.sparkSession
    table = fact_table(spark, output_root)
    posts, ticks = feeds = [
        filter_by_arrival_time(feed, None, until) for feed in (posts, ticks)
    ]
    watermarks = [
        HighWaterMark(spark, f"{output_root}/progress/{name}")
        for name in ("posts", "ticks")
    ]
    arrivals_by_feed = run_concurrently(
        spark, *(partial(_find_changed_hours, *pair) for pair in zip(feeds, watermarks))
    )
    hours = sorted(
        {
            EPOCH + timedelta(microseconds=micros)
            for arrivals in arrivals_by_feed
            for micros in arrivals
        }
    )
    if not hours:
        return RefreshResult([], table.read(hours))

    hour_filter = in_hours("ingest_ts", hours)
    facts, previous_facts = run_concurrently(
        spark,
        lambda: materialize(
            hourly_facts(
                posts.where(hour_filter), ticks.where(hour_filter), tagger, scorer
            )
        ),
        lambda: materialize(table.read(hours)),
    )
    table.replace_hours(facts, hours)
    for watermark, arrivals in zip(watermarks, arrivals_by_feed):
        if arrivals:
            watermark.record(max(arrivals.values()))
    return RefreshResult(hours, previous_facts)


def build_restatement_report(facts: DataFrame, refresh: RefreshResult) -> DataFrame:
    """Return the facts after a refresh with a ``recomputed`` flag and their previous values."""
    join_keys = ["coin", "ingest_hour", "ts_hour"]
    compare_cols = ["price_sample_count", "sentiment_score"]
    previous_facts = refresh.replaced.select(
        *join_keys, struct(*compare_cols).alias("before")
    )
    is_recomputed = in_hours("ingest_hour", refresh.hours)
    old_values = [
        when(is_recomputed, col("before")[name])
        .otherwise(col(name))
        .alias(f"old_{name}")
        for name in compare_cols
    ]
    return facts.join(previous_facts, join_keys, "left").select(
        *schemas.FACT.names, is_recomputed.alias("recomputed"), *old_values
    )
