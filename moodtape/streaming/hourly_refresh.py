"""Keeping the fact table and the snapshot store current as files of either feed arrive.

The root is laid out like the hourly job's output. An hour is rebuilt from running totals over all
its rows so far, so a post is scored only once and no file is too late. Snapshots are stamped by
the hour's latest arrival, not the clock, so a delivery that is repeated puts the same ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodtape.defaults import (
    MAX_FILES_PER_TRIGGER,
    TRIGGER_INTERVAL_SECONDS,
    POLLED_POST_SOURCE,
    PRICE_FEED,
)
from moodtape.functions import means
from moodtape.functions.hours import collect_distinct_hours, in_hours
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.stats import mood, round_score
from moodtape.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, period_number
from moodtape.jobs.hourly import object_quarantine, parsed_feeds, write_results
from moodtape.operators.hourly import to_snapshots, with_tick_hours
from moodtape.operators.observations import with_ingest_hour
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.landing import LandingZone
from moodtape.streaming import runtime
from moodtape.workspace import cached

_KEYS = ["ingest_hour", "coin", "feed", "ts_hour"]


def start_hourly_refresh(
    posts: DataFrame,
    ticks: DataFrame,
    root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Overwrite the facts and upsert the snapshots for the hours each micro-batch affects."""
    refresh = _make_refresh_handler(posts.sparkSession, root)

    def score_and_refresh(
        new_posts: DataFrame, new_ticks: DataFrame, batch_id: int
    ) -> None:
        refresh(_union_feeds(new_posts, new_ticks, tagger, scorer), batch_id)

    return runtime.start_combined_streams(
        posts, ticks, root, score_and_refresh, interval_seconds
    )


def follow_landing_zone(
    spark: SparkSession,
    input_root: str,
    root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    max_files: int = MAX_FILES_PER_TRIGGER,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Refresh hourly results from landing zone files, and quarantine invalid input."""
    refresh = _make_refresh_handler(spark, root)
    quarantine = object_quarantine(spark, root)

    def parse_and_refresh(objects: DataFrame, batch_id: int) -> None:
        with parsed_feeds(objects) as feeds:
            quarantine.merge(feeds.rejected, unique=True)
            refresh(_union_feeds(feeds.posts, feeds.ticks, tagger, scorer), batch_id)

    zone = LandingZone(spark, input_root)
    post_files, tick_files = (
        zone.stream(s, max_files) for s in (POLLED_POST_SOURCE, PRICE_FEED)
    )
    return runtime.start(
        post_files.unionByName(tick_files), root, parse_and_refresh, interval_seconds
    )


def _union_feeds(
    posts: DataFrame, ticks: DataFrame, tagger: CoinTagger, scorer: Scorer
) -> DataFrame:
    """Union both feeds, with ``value`` holding a post's sentiment score or a tick's price."""

    def normalize_feed(
        df: DataFrame, feed: str, value_column: str, *keys: str
    ) -> DataFrame:
        feed_columns = lit(feed).alias("feed"), finite_or_null(value_column).alias(
            "value"
        )
        return df.select("ingest_hour", "coin", "arrived_at", *keys, *feed_columns)

    scores = normalize_feed(
        scorer(tagger.tagged(with_ingest_hour(posts))), "posts", "sentiment_score"
    )
    prices = normalize_feed(with_tick_hours(ticks), "ticks", "price_usd", "ts_hour")
    return scores.unionByName(prices, allowMissingColumns=True)


def _make_refresh_handler(
    spark: SparkSession, root: str
) -> Callable[[DataFrame, int], None]:
    merge_aggregates = {**means.MERGE_AGGREGATES, "last_arrival": F.max}
    totals = KeyedTable(spark, f"{root}/totals", _KEYS, combine=merge_aggregates)

    def refresh(readings: DataFrame, batch_id: int) -> None:
        batch_totals = readings.groupBy(*_KEYS).agg(
            *means.partial_aggregates("value"),
            F.max("arrived_at").alias("last_arrival"),
        )
        totals.merge(batch_totals, batch_id, unique=True)
        hours = collect_distinct_hours(totals.read_load(batch_id))
        with cached(
            _build_facts(totals.read().where(in_hours("ingest_hour", hours)))
        ) as facts:
            write_results(
                facts, to_snapshots(facts, _snapshot_timestamp()), hours, root
            )

    return refresh


def _snapshot_timestamp() -> Column:
    """Return the hour's latest arrival time, with its microseconds replaced by the hour number.

    Hours whose files arrive together therefore get distinct snapshots, ordered by hour.
    """
    micros = pmod(
        period_number("ingest_hour", SECONDS_PER_HOUR), lit(MICROS_PER_SECOND)
    )
    return timestamp_micros(unix_seconds("last_arrival") * MICROS_PER_SECOND + micros)


def _build_facts(totals: DataFrame) -> DataFrame:
    """Build facts from each hour's complete totals, which have only a few rows per coin."""
    is_posts = col("feed") == "posts"
    mean_score = when(
        is_posts, struct(round_score(means.mean_from_aggregates()).alias("score"))
    )
    last_arrival = F.max("last_arrival").over(Window.partitionBy("ingest_hour"))
    return (
        totals.withColumn("last_arrival", last_arrival)
        .withColumn(
            "posts", F.max(mean_score).over(Window.partitionBy("ingest_hour", "coin"))
        )
        .where(~is_posts & col("posts").isNotNull())
        .withColumns(
            {
                "price_usd": means.mean_from_aggregates(),
                "price_sample_count": col("row_count"),
                "sentiment_label": mood("posts.score"),
                "sentiment_score": col("posts.score"),
            }
        )
    )
