"""Streaming aggregations of sentiment and prices over time windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from moodtape.defaults import CURRENCY, TRIGGER_INTERVAL_SECONDS, POLL_SECONDS
from moodtape.functions import means
from moodtape.functions.stats import mood, round_score
from moodtape.functions.times import truncate_to_hour, period_start
from moodtape.operators.polls import read_quotes, rejected_quotes, tick_records
from moodtape.operators.prices import filter_valid_ticks
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.progress import HighWaterMark
from moodtape.streaming import runtime
from moodtape.workspace import cached, run_concurrently


def _sliding_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    keys = ["window_start", "window_end", "coin"]
    return KeyedTable(spark, f"{root}/windows", keys, combine=means.MERGE_AGGREGATES)


def start_sliding_sentiment(
    posts: DataFrame,
    root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    length: str = "1 hour",
    slide: str = "15 minutes",
    close_after: str | None = None,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Aggregate each coin's sentiment over sliding windows of ingest time.

    Each micro-batch updates running totals per coin and window. By default, late posts are never
    dropped. ``close_after``, such as ``"7 days"``, sets the allowed lateness: a window is final
    once an earlier batch has contained a post ingested at least that long after the window's end.
    """
    spark = posts.sparkSession
    table = _sliding_totals_table(spark, root)
    high_water_mark = HighWaterMark(spark, f"{root}/newest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = scorer(tagger.tagged(batch_df)).groupBy(
            "coin", window("ingest_ts", length, slide)
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        batch_totals = (
            windows.agg(*means.partial_aggregates("sentiment_score"))
            .withColumns(bounds)
            .drop("window")
        )
        if close_after and (previous_max := high_water_mark.reached()) is not None:
            watermark = timestamp_micros(lit(previous_max)) - lit(close_after).cast(
                "interval"
            )
            batch_totals = batch_totals.where(col("window_end") > watermark)
        table.merge(batch_totals, batch_id, unique=True)
        if close_after and (
            batch_max := batch_df.agg(unix_micros(F.max("ingest_ts"))).first()[0]
        ):
            high_water_mark.record(batch_max)

    return runtime.start(posts, root, process_batch, interval_seconds)


def sliding_sentiment(spark: SparkSession, root: str) -> DataFrame:
    windows = (
        _sliding_totals_table(spark, root)
        .read()
        .select(
            "coin",
            "window_start",
            "window_end",
            col("row_count").alias("observation_count"),
            round_score(means.mean_from_aggregates()).alias("sentiment_score"),
        )
    )
    return windows.withColumn("sentiment_label", mood())


def _quote_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    merge_aggregates = {**means.MERGE_AGGREGATES, "last_quote": F.max}
    return KeyedTable(
        spark, f"{root}/prices", ["ts_hour", "coin"], combine=merge_aggregates
    )


def start_quote_prices(
    payloads: DataFrame,
    root: str,
    *,
    currency: str = CURRENCY,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Update each coin's hourly price from quote payloads, and quarantine malformed ones."""
    table = _quote_totals_table(payloads.sparkSession, root)
    quote = when(
        col("price_usd").isNotNull(), struct("polled_at", "poll_id", "price_usd")
    )

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        with cached(quotes):
            by_hour = tick_records(quotes).groupBy(
                "coin", truncate_to_hour("polled_at").alias("ts_hour")
            )
            batch_totals = by_hour.agg(
                *means.partial_aggregates("price_usd"), F.max(quote).alias("last_quote")
            )
            rejected = rejected_quotes(quotes)
            run_concurrently(
                quotes.sparkSession,
                lambda: table.merge(batch_totals, batch_id, unique=True),
                lambda: runtime.append_micro_batch(
                    rejected, f"{root}/quarantine", batch_id
                ),
            )

    return runtime.start(
        read_quotes(payloads, currency), root, process_batch, interval_seconds
    )


def quote_prices(spark: SparkSession, root: str) -> DataFrame:
    return (
        _quote_totals_table(spark, root)
        .read()
        .select(
            "coin",
            "ts_hour",
            means.mean_from_aggregates().alias("price_usd"),
            col("row_count").alias("price_sample_count"),
            col("last_quote.price_usd").alias("last_price"),
        )
    )


def _joined_totals_table(spark: SparkSession, root: str) -> KeyedTable:
    keys = ["window_start", "coin", "feed"]
    return KeyedTable(spark, f"{root}/windows", keys, combine=means.MERGE_AGGREGATES)


def start_joined_windows(
    posts: DataFrame,
    ticks: DataFrame,
    root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    window_seconds: int = POLL_SECONDS,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Aggregate sentiment and price for each coin over short tumbling windows.

    A stream-stream join would have to close windows. Instead, each feed updates its own running
    totals, so either feed can lag the other by any amount.
    """
    table = _joined_totals_table(posts.sparkSession, root)

    def process_batch(
        new_posts: DataFrame, new_ticks: DataFrame, batch_id: int
    ) -> None:
        prices = filter_valid_ticks(new_ticks).select(
            "coin", "ts", "price_usd", "object_key"
        )
        with cached(prices):
            deduplicated = runtime.deduplicate_across_batches(
                prices, f"{root}/ticks", "ts", batch_id
            )
        scored = scorer(tagger.tagged(new_posts))
        readings = (
            scored.select(lit("posts"), "coin", "ingest_ts", "sentiment_score")
            .union(deduplicated.select(lit("ticks"), "coin", "ts", "price_usd"))
            .toDF("feed", "coin", "ts", "value")
        )
        window_start = period_start("ts", window_seconds).alias("window_start")
        batch_totals = readings.groupBy("coin", window_start, "feed").agg(
            *means.partial_aggregates("value")
        )
        table.merge(batch_totals, batch_id, unique=True)

    return runtime.start_combined_streams(
        posts, ticks, root, process_batch, interval_seconds
    )


def joined_windows(spark: SparkSession, root: str) -> DataFrame:
    """Return the windows that have posts, with tick aggregates where available."""

    def feed_value(feed: str, value: Column) -> Column:
        return F.max(when(col("feed") == feed, value))

    windows = (
        _joined_totals_table(spark, root)
        .read()
        .groupBy("coin", "window_start")
        .agg(
            feed_value("posts", col("row_count")).alias("observation_count"),
            round_score(feed_value("posts", means.mean_from_aggregates())).alias(
                "sentiment_score"
            ),
            coalesce(feed_value("ticks", col("row_count")), lit(0)).alias("tick_count"),
            feed_value("ticks", means.mean_from_aggregates()).alias("price_usd"),
        )
    )
    return windows.where(col("observation_count").isNotNull())
