"""Delete posts that were removed from the forum, and recompute the affected facts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from moodtape.functions.hours import collect_distinct_hours, in_hours
from moodtape.operators.hourly import hourly_facts
from moodtape.operators.joins import join_lookup
from moodtape.operators.observations import (
    REMOVED_TEXT,
    latest_observations,
    with_ingest_hour,
)
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.facts import FactTable
from moodtape.sources.working_copy import StagingTable
from moodtape.workspace import materialize, run_concurrently

_COIN_HOUR_KEYS = ["coin", "ingest_hour"]


class PurgeResult(NamedTuple):
    """The result of a purge.

    ``erased`` counts deleted rows per coin and hour, with a null coin for untagged rows.
    ``hours`` lists the recomputed hours, and ``replaced`` holds their facts before the purge.
    """

    erased: DataFrame
    hours: list[datetime]
    replaced: DataFrame


def find_removed_post_ids(posts: DataFrame) -> DataFrame:
    """Return the IDs of posts whose latest observation is marked removed, without shuffling text."""
    flagged_df = posts.withColumn("is_removed", col("text") == REMOVED_TEXT)
    return latest_observations(flagged_df, "is_removed").where("is_removed")


def purge_removed_posts(
    posts: StagingTable,
    ticks: DataFrame,
    facts: FactTable,
    *,
    tagger: CoinTagger,
    scorer: Scorer
) -> PurgeResult:
    """Delete all rows of removed posts, and recompute the hours in which a tagged row is deleted.

    Rows with a null ``id`` and posts that were later restored are retained. The facts are corrected
    first, because the rows being deleted are needed to identify the affected hours.
    """
    stored_posts = posts.read()
    flagged_df = join_lookup(
        stored_posts, materialize(find_removed_post_ids(stored_posts)), ["id"], "left"
    )
    retained_posts = flagged_df.where(col("is_removed").isNull())
    removed_posts = tagger.tag(with_ingest_hour(flagged_df.where("is_removed")))
    deleted_counts = materialize(
        removed_posts.groupBy("ingest_day", *_COIN_HOUR_KEYS).agg(
            count("*").alias("lost")
        )
    )

    hours = collect_distinct_hours(deleted_counts.where(col("coin").isNotNull()))
    feeds = (
        feed.where(in_hours("ingest_ts", hours)) for feed in (retained_posts, ticks)
    )
    corrected_facts, previous_facts = run_concurrently(
        facts.spark,
        lambda: materialize(hourly_facts(*feeds, tagger, scorer)),
        lambda: materialize(facts.read(hours)),
    )
    if hours:
        facts.replace_hours(corrected_facts, hours)

    partition_counts = stored_posts.groupBy("ingest_day").agg(
        count("*").alias("rows"), lit(0).alias("lost")
    )
    posts.shrink_to(
        retained_posts,
        partition_counts.unionByName(deleted_counts, allowMissingColumns=True),
    )
    return PurgeResult(
        deleted_counts.select(*_COIN_HOUR_KEYS, col("lost").alias("erased_count")),
        hours,
        previous_facts,
    )


def build_corrections_report(
    posts: DataFrame, facts: DataFrame, purge: PurgeResult, tagger: CoinTagger
) -> DataFrame:
    """Compare each pre-purge fact with its current value, given the post-purge posts and facts.

    A fact whose posts were all deleted no longer exists, so its new score and label are null.
    """
    join_keys = [*_COIN_HOUR_KEYS, "ts_hour"]
    previous_facts = facts.where(~in_hours("ingest_hour", purge.hours)).unionByName(
        purge.replaced
    )
    tagged_posts = tagger.tagged(with_ingest_hour(posts))
    retained_counts = tagged_posts.groupBy(_COIN_HOUR_KEYS).agg(
        count("*").alias("kept_count")
    )
    count_cols = ["erased_count", "kept_count"]
    sentiment_cols = ["sentiment_score", "sentiment_label"]
    return (
        previous_facts.select(
            *join_keys, col("sentiment_score").alias("old_sentiment_score")
        )
        .join(purge.erased, _COIN_HOUR_KEYS, "left")
        .join(retained_counts, _COIN_HOUR_KEYS, "left")
        .join(facts.select(*join_keys, *sentiment_cols), join_keys, "left")
        .fillna(0, count_cols)
        .select(*join_keys, *count_cols, "old_sentiment_score", *sentiment_cols)
    )
