"""Data quality metrics for the post and tick feeds: validity, timeliness and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    map_from_arrays,
)

from moodtape import schemas
from moodtape.defaults import POLL_SECONDS, POSTS_PER_POLL
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.text import is_blank
from moodtape.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    truncate_to_hour,
    parse_time,
    period_number,
    seconds_between,
)
from moodtape.operators.observations import latest_observations, with_valid_time

WAIT_MINUTES = (0, 1, 5, 15, 60, 6 * 60, 24 * 60, 48 * 60)


def _violates(constraint: Column) -> Column:
    return ~coalesce(constraint, lit(False))


def _count_rule_violations(df: DataFrame, feed: str, **feed_rules: Column) -> DataFrame:
    schemas.require_schema(df, schemas.TABLES[feed], f"the {feed} feed")
    rules = {
        "invalid_time": parse_time("timestamp").isNull(),
        "late_file": truncate_to_hour("arrived_at") > truncate_to_hour("ingest_ts"),
        **feed_rules,
    }
    hourly_df = df.groupBy(truncate_to_hour("ingest_ts").alias("ingest_hour")).agg(
        count("*").alias("total_rows"),
        (count("*") - count_distinct("object_key")).alias("repeated_row"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    counts = hourly_df.unpivot(
        ["ingest_hour", "total_rows"], None, "rule", "failed_rows"
    )
    return counts.select(
        lit(feed).alias("feed"), "ingest_hour", "rule", "failed_rows", "total_rows"
    )


def feed_quality(posts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count failing rows per feed, ingest hour and rule. Raise if a feed's schema is invalid."""
    post_violations = _count_rule_violations(
        posts,
        "posts",
        missing_id=col("id").isNull(),
        blank_text=is_blank("text"),
        invalid_upvotes=_violates(col("upvotes") >= 0),
    )
    tick_violations = _count_rule_violations(
        ticks,
        "ticks",
        missing_coin=col("coin").isNull(),
        invalid_price=_violates(finite_or_null("price_usd") > 0),
    )
    return post_violations.unionByName(tick_violations)


def arrival_delays(
    posts: DataFrame, ticks: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Count the late rows per feed that a job run ``wait_minutes`` after each hour ends would miss."""
    post_arrivals, tick_arrivals = (
        df.select(
            lit(feed).alias("feed"),
            truncate_to_hour("ingest_ts").alias("hour"),
            "arrived_at",
        )
        for feed, df in (("posts", posts), ("ticks", ticks))
    )
    delay = seconds_between("hour", "arrived_at") - SECONDS_PER_HOUR
    waits = sorted(set(wait_minutes))
    missed_counts = array(
        *(count_if(delay >= wait * SECONDS_PER_MINUTE) for wait in waits)
    )
    missed_by_wait = map_from_arrays(lit(waits), col("missed"))
    return (
        post_arrivals.union(tick_arrivals)
        .groupBy("feed", "hour")
        .agg(count("*").alias("rows"), missed_counts.alias("missed"))
        .select("feed", "rows", explode(missed_by_wait).alias("wait_minutes", "missed"))
        .groupBy("feed", "wait_minutes")
        .agg(
            F.sum("missed").alias("missed_rows"),
            F.sum("rows").alias("total_rows"),
            count_if(col("missed") > 0).alias("incomplete_hours"),
            count("*").alias("total_hours"),
        )
    )


def poll_capacity(
    posts: DataFrame,
    posts_per_poll: int = POSTS_PER_POLL,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Compare each subreddit's post volume per polling interval with the fetch limit.

    A poll fetches only the newest posts, so an interval at the limit is probably missing some.
    """
    timestamped_df = with_valid_time(
        latest_observations(posts, "subreddit", "timestamp"), "created_at"
    )
    subreddit = lower("subreddit").alias("subreddit")
    post_count = col("count")
    intervals = timestamped_df.groupBy(
        subreddit, period_number("created_at", poll_seconds)
    ).count()
    return intervals.groupBy("subreddit").agg(
        F.sum(post_count).alias("post_count"),
        count("*").alias("active_intervals"),
        count_if(post_count >= posts_per_poll).alias("full_intervals"),
        F.max(post_count).alias("peak_posts"),
    )
