"""Reconstruct the point-in-time output of every triggered run of the hourly job in one pass.

An hour is reprocessed on each of its file notifications, using the data that had arrived by then.
Instead of replaying the runs, each post is scored once and the feeds are pre-aggregated by coin,
hour and arrival period. A run's result is then a running total over those few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_seconds

from moodtape.defaults import POLL_SECONDS
from moodtape.functions import means
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.stats import mood, round_score
from moodtape.functions.times import period_number
from moodtape.operators.hourly import with_tick_hours
from moodtape.operators.observations import with_ingest_hour
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger

_COIN_HOUR_KEYS = ["coin", "ingest_hour"]


def triggered_runs(
    notified_files: DataFrame, period_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Return one ``run_ts`` per ``ingest_hour`` at the end of each period with a notification for it."""
    requests = notified_files.dropna(subset=["ingest_hour", "received_at"])
    return requests.select(
        "ingest_hour", _next_run_time("received_at", period_seconds)
    ).distinct()


def cumulative_sentiment(
    posts: DataFrame,
    tagger: CoinTagger,
    scorer: Scorer,
    period_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Return cumulative ``posts`` metrics per coin and hour at each ``run_ts`` that has new rows."""
    scored_posts = scorer(tagger.tagged(with_ingest_hour(posts)))
    state = struct(
        "row_count", round_score(means.mean_from_aggregates()).alias("score")
    )
    totals = _running_totals(
        scored_posts, _COIN_HOUR_KEYS, "sentiment_score", period_seconds
    )
    return totals.select(*_COIN_HOUR_KEYS, "run_ts", state.alias("posts"))


def cumulative_prices(
    ticks: DataFrame, period_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Return cumulative ``ticks`` metrics per tick hour, analogous to ``cumulative_sentiment``."""
    state = struct("ts_hour", "row_count", means.mean_from_aggregates().alias("price"))
    keys = [*_COIN_HOUR_KEYS, "ts_hour"]
    totals = _running_totals(with_tick_hours(ticks), keys, "price_usd", period_seconds)
    return totals.select(*_COIN_HOUR_KEYS, "run_ts", state.alias("ticks"))


def facts_as_of_runs(
    runs: DataFrame, sentiment: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row for each run and each coin that has both posts and ticks as of that run.

    Counts only increase, so the maximum state up to a run is the latest, for the latest tick hour.
    """
    coin_runs = runs.join(sentiment.select(_COIN_HOUR_KEYS).distinct(), "ingest_hour")
    timeline = (
        coin_runs.withColumn("is_run", lit(True))
        .unionByName(sentiment, allowMissingColumns=True)
        .unionByName(prices, allowMissingColumns=True)
    )
    cumulative_window = Window.partitionBy(*_COIN_HOUR_KEYS).orderBy("run_ts")
    filled_df = timeline.withColumns(
        {feed: F.max(feed).over(cumulative_window) for feed in ("posts", "ticks")}
    )
    return filled_df.dropna(subset=["is_run", "posts", "ticks"]).select(
        *_COIN_HOUR_KEYS,
        "run_ts",
        col("posts.row_count").alias("observation_count"),
        col("ticks.price").alias("price_usd"),
        col("ticks.row_count").alias("price_sample_count"),
        mood("posts.score").alias("sentiment_label"),
        col("posts.score").alias("sentiment_score"),
    )


def _next_run_time(time_col: str, period_seconds: int) -> Column:
    """Return the end of the period containing ``time_col``, always strictly after that time."""
    period_end = (period_number(time_col, period_seconds) + 1) * period_seconds
    return timestamp_seconds(period_end).alias("run_ts")


def _running_totals(
    df: DataFrame, keys: list[str], value_col: str, period_seconds: int
) -> DataFrame:
    arrived_df = df.where(col("arrived_at").isNotNull()).withColumn(
        value_col, finite_or_null(value_col)
    )
    by_run = arrived_df.groupBy(*keys, _next_run_time("arrived_at", period_seconds))
    cumulative_window = Window.partitionBy(*keys).orderBy("run_ts")
    cumulative_cols = {
        name: merge(name).over(cumulative_window)
        for name, merge in means.MERGE_AGGREGATES.items()
    }
    return by_run.agg(*means.partial_aggregates(value_col)).withColumns(cumulative_cols)
