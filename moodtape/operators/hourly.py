"""Hourly facts combining each coin's sentiment and average price.

The two feeds are joined on ``ingest_hour``, the hour in which a record was ingested. Hours are
therefore independent: a multi-hour run equals the union of the single-hour runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from moodtape import schemas
from moodtape.functions.columns import ColumnLike
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.stats import label_counts, mean_price, mean_score, mood
from moodtape.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_hour,
    format_snapshot_timestamp,
)
from moodtape.operators.observations import (
    MISSING_TIME_COLUMN_MESSAGE,
    latest_observations,
    with_ingest_hour,
    with_valid_time,
)
from moodtape.operators.prices import deduplicate_valid_ticks
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger


def summarize_sentiment(
    scored: DataFrame, *keys: ColumnLike, count_as: str = "observation_count"
) -> DataFrame:
    """Aggregate counts and mean score per group. The label is based on the mean, not the counts."""
    summary = scored.groupBy(*keys).agg(
        count("*").alias(count_as),
        *label_counts(),
        mean_score(finite_or_null("sentiment_score")).alias("sentiment_score"),
    )
    return summary.withColumn("sentiment_label", mood())


def hourly_sentiment(posts: DataFrame, tagger: CoinTagger, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment per coin and ingest hour, counting every observation of a post.

    Tagging runs first, so posts that match no coin are filtered out before scoring.
    """
    scored = scorer(tagger.tagged(with_ingest_hour(posts)))
    return summarize_sentiment(scored, "coin", "ingest_hour")


def deduplicated_hourly_sentiment(
    posts: DataFrame, tagger: CoinTagger, scorer: Scorer
) -> DataFrame:
    """Compute ``hourly_sentiment`` using only each post's latest observation per hour."""
    latest_posts = latest_observations(
        with_ingest_hour(posts), *TAGGED_COLUMNS, within=["ingest_hour"]
    )
    summary = hourly_sentiment(latest_posts, tagger, scorer)
    return summary.withColumnRenamed("observation_count", "post_count")


def compare_scorers(
    posts: DataFrame, tagger: CoinTagger, scorer: Scorer, candidate: Scorer
) -> DataFrame:
    """Compare two scorers per coin and hour to show what switching to ``candidate`` changes."""
    baseline = scorer(tagger.tagged(with_ingest_hour(posts)))
    rescored = candidate(baseline.withColumnRenamed("sentiment_score", "current_score"))
    comparison = rescored.groupBy("coin", "ingest_hour").agg(
        count("*").alias("observation_count"),
        count_if(col("current_score") != col("sentiment_score")).alias("changed_count"),
        mean_score("current_score").alias("sentiment_score"),
        mean_score().alias("candidate_score"),
    )
    labels = {"sentiment_label": mood(), "candidate_label": mood("candidate_score")}
    return comparison.withColumns(labels)


def with_tick_hours(ticks: DataFrame) -> DataFrame:
    """Drop ticks with invalid timestamps and add ``ingest_hour`` and the event hour ``ts_hour``."""
    return with_valid_time(with_ingest_hour(ticks), "ts").withColumn(
        "ts_hour", truncate_to_hour("ts")
    )


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """Compute the mean price per coin, ingest hour and event hour.

    Ticks without a price are still counted. Event time precedes ingestion, so one ingest hour can
    contain ticks from two event hours.
    """
    return (
        with_tick_hours(ticks)
        .groupBy("coin", "ingest_hour", "ts_hour")
        .agg(
            mean_price(finite_or_null("price_usd")).alias("price_usd"),
            count("*").alias("price_sample_count"),
        )
    )


def join_facts(sentiment: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner-join prices and sentiment on coin and ingest hour, one fact per matched price row."""
    return prices.join(sentiment, ["coin", "ingest_hour"]).select(*schemas.FACT.names)


def hourly_facts(
    posts: DataFrame, ticks: DataFrame, tagger: CoinTagger, scorer: Scorer
) -> DataFrame:
    """Build hourly facts. Both feeds are pre-aggregated by coin and hour before any shuffle."""
    if schemas.find_first_column(posts, ["timestamp", "created_utc"]) is None:
        raise schemas.SchemaError(MISSING_TIME_COLUMN_MESSAGE)
    return join_facts(hourly_sentiment(posts, tagger, scorer), hourly_prices(ticks))


def last_arrivals(*feeds: DataFrame) -> DataFrame:
    """Return the latest file arrival time per ingest hour, including invalid files."""
    arrivals, *remaining = (
        with_ingest_hour(feed).select("ingest_hour", "arrived_at") for feed in feeds
    )
    for df in remaining:
        arrivals = arrivals.unionByName(df)
    return arrivals.groupBy("ingest_hour").agg(
        F.max("arrived_at").alias("last_arrival")
    )


def end_of_hour() -> Column:
    """Return the end of the ingest hour, so reruns yield exactly one snapshot per coin and hour."""
    return timestamp_seconds(unix_seconds("ingest_hour") + SECONDS_PER_HOUR)


def to_snapshots(facts: DataFrame, snapshot_ts: ColumnLike) -> DataFrame:
    """Facts as rows of the snapshot store. Of those sharing a coin and stamp, the latest wins."""
    latest = max_by(struct(*schemas.MEASURES.names), struct("ingest_hour", "ts_hour"))
    return (
        facts.groupBy(
            "coin", format_snapshot_timestamp(snapshot_ts).alias("current_ts")
        )
        .agg(latest.alias("measures"))
        .select("coin", "current_ts", "measures.*")
    )


def event_time_facts(
    posts: DataFrame, ticks: DataFrame, tagger: CoinTagger, scorer: Scorer
) -> DataFrame:
    """Aggregate sentiment and price by event hour after deduplicating posts and ticks."""
    latest_posts = latest_observations(posts, *TAGGED_COLUMNS, "timestamp")
    scored = scorer(tagger.tagged(with_valid_time(latest_posts, "ts")))
    keys = ["coin", truncate_to_hour("ts").alias("ts_hour")]
    sentiment = summarize_sentiment(scored, *keys, count_as="post_count")
    prices = (
        deduplicate_valid_ticks(ticks)
        .groupBy(*keys)
        .agg(
            mean_price("price_usd").alias("price_usd"),
            count("*").alias("price_sample_count"),
        )
    )
    return sentiment.drop("positive_count", "negative_count").join(
        prices, ["coin", "ts_hour"]
    )


def join_coverage(posts: DataFrame, ticks: DataFrame, tagger: CoinTagger) -> DataFrame:
    """Report whether each coin and ingest hour in either feed has a match in the other."""
    join_keys = ["coin", "ingest_hour"]
    post_counts = (
        tagger.tagged(with_ingest_hour(posts))
        .groupBy(*join_keys)
        .agg(count("*").alias("observation_count"))
    )
    tick_counts = (
        with_tick_hours(ticks.where(col("coin").isNotNull()))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("tick_count"),
            count_distinct("ts_hour").alias("tick_hours"),
        )
    )
    status = (
        when(col("tick_count") == 0, "no_price")
        .when(col("observation_count") == 0, "no_posts")
        .otherwise("matched")
    )
    joined = post_counts.join(tick_counts, join_keys, "full").fillna(
        0, ["observation_count", "tick_count"]
    )
    return joined.select(
        *join_keys,
        "observation_count",
        "tick_count",
        status.alias("status"),
        when(status == "matched", col("tick_hours")).otherwise(0).alias("fact_rows"),
    )
