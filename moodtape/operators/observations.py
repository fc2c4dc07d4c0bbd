"""Derive posts from observations. Every poll re-ingests a post, so each ID has many rows."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from moodtape.defaults import POSTS_PER_POLL
from moodtape.functions.columns import once
from moodtape.functions.text import sha256_digest
from moodtape.functions.times import (
    SECONDS_PER_HOUR,
    parse_timestamp,
    from_epoch,
    truncate_to_hour,
    parse_time,
    seconds_between,
)
from moodtape.operators.ordering import Ordering, apply_ordered_by_key, top_n_per_key
from moodtape.operators.scoring import Scorer
from moodtape.schemas import SchemaError, find_first_column

OBSERVATION_ORDER = ["ingest_ts", "object_key"]
MISSING_TIME_COLUMN_MESSAGE = "posts need a timestamp or a created_utc column"

# Placeholder that the forum substitutes for the text of a removed post.
REMOVED_TEXT = "[removed]"


def with_ingest_hour(df: DataFrame) -> DataFrame:
    """Add ``ingest_hour`` if missing. Files get it from their path, tables from ``ingest_ts``."""
    if "ingest_hour" in df.columns:
        return df
    return df.withColumn("ingest_hour", truncate_to_hour("ingest_ts"))


def created_at(posts: DataFrame) -> Column:
    """Return the post creation time. The source column is chosen per table, never per row."""
    if "timestamp" in posts.columns:
        return parse_timestamp(posts, "timestamp")
    if "created_utc" in posts.columns:
        return coalesce(
            parse_timestamp(posts, "created_utc"), from_epoch("created_utc")
        )
    raise SchemaError(MISSING_TIME_COLUMN_MESSAGE)


def with_valid_time(df: DataFrame, output_col: str) -> DataFrame:
    """Parse the ``timestamp`` string into ``output_col`` and drop rows where it is invalid."""
    return df.withColumn(output_col, once(parse_time("timestamp"))).where(
        col(output_col).isNotNull()
    )


def conform_posts(posts: DataFrame) -> DataFrame:
    """Standardize the time, vote and sentiment columns of live, archived and pre-scored posts."""

    def cast_first_available(data_type: str, *candidates: str) -> Column:
        name = find_first_column(posts, candidates)
        return (col(name) if name else lit(None)).try_cast(data_type)

    conformed_cols = {
        "created_at": created_at(posts),
        "upvotes": cast_first_available("long", "upvotes", "score"),
        "sentiment_label": cast_first_available(
            "string", "sentiment_label", "sentiment"
        ),
        "sentiment_score": cast_first_available("double", "sentiment_score"),
    }
    return posts.withColumns(conformed_cols).withColumn(
        "ts_hour", truncate_to_hour("created_at")
    )


def _deduplicate_posts(
    posts: DataFrame,
    columns: Sequence[str],
    within: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_func(struct(*columns), struct(*OBSERVATION_ORDER))
    posts_with_id = posts.where(col("id").isNotNull())
    return (
        posts_with_id.groupBy("id", *within)
        .agg(selected_row.alias("row"))
        .select("id", *within, "row.*")
    )


def latest_observations(
    posts: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` from the latest row per ID and any extra grouping keys in ``within``."""
    return _deduplicate_posts(posts, columns, within, max_by)


def first_observations(posts: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest row per ID."""
    return _deduplicate_posts(posts, columns, (), min_by)


def get_latest_posts(
    posts: DataFrame,
    count: int = POSTS_PER_POLL,
    subreddits: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest posts per subreddit, ranked newest first and optionally filtered by name."""
    deduplicated_df = latest_observations(
        posts, "subreddit", "timestamp", "title", "upvotes"
    )
    timestamped_df = with_valid_time(deduplicated_df, "created_at").withColumn(
        "subreddit", lower("subreddit")
    )
    subreddit_filter = col("subreddit").isNotNull()
    if subreddits is not None:
        subreddit_filter = col("subreddit").isin([name.lower() for name in subreddits])
    ranked_df = top_n_per_key(
        timestamped_df.where(subreddit_filter),
        ["subreddit"],
        [desc("created_at"), "id"],
        count,
    )
    return ranked_df.select("subreddit", "rank", "id", "created_at", "title", "upvotes")


def edit_history(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Build each post's SCD Type 2 history, with a new version whenever its title or text changes.

    Content is compared by SHA-256 digest to avoid shuffling the text.
    """
    return apply_ordered_by_key(
        posts, "id", OBSERVATION_ORDER, partial(_build_versions, scorer=scorer)
    )


def _build_versions(posts: DataFrame, by_post: Ordering, scorer: Scorer) -> DataFrame:
    observations = scorer(posts).select(
        "id",
        *OBSERVATION_ORDER,
        sha256_digest("title", "text").alias("wording"),
        col("text").eqNullSafe(REMOVED_TEXT).alias("removed"),
        "sentiment_score",
    )
    versioned_df = by_post.run_number(
        by_post.distinct(observations), "wording", "version"
    )

    # Also assign each row to the previous version, to derive that version's valid_to.
    exploded_df = versioned_df.withColumn("is_own", explode(lit([True, False])))
    version = (col("version") - (~col("is_own")).cast("int")).cast("int")

    def when_own_version(name: str) -> Column:
        return when(col("is_own"), col(name))

    return (
        exploded_df.where(version > 0)
        .groupBy("id", version.alias("version"))
        .agg(
            F.min(when_own_version("ingest_ts")).alias("valid_from"),
            F.min(when(~col("is_own"), col("ingest_ts"))).alias("valid_to"),
            count_if("is_own").alias("observation_count"),
            F.max(when_own_version("removed")).alias("removed"),
            F.max(when_own_version("sentiment_score")).alias("sentiment_score"),
        )
    )


def engagement_growth(posts: DataFrame) -> DataFrame:
    """Compute upvote growth for posts observed at least twice with a valid vote count."""
    observations = posts.where(col("upvotes") >= 0).select(
        "id", *OBSERVATION_ORDER, "upvotes"
    )
    return apply_ordered_by_key(observations, "id", OBSERVATION_ORDER, _compute_growth)


def _compute_growth(sightings: DataFrame, by_post: Ordering) -> DataFrame:
    lagged_df = by_post.previous(by_post.distinct(sightings), ["upvotes"])
    observation = struct(*OBSERVATION_ORDER, "upvotes")
    post_stats = lagged_df.groupBy("id").agg(
        F.count("*").alias("observation_count"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
        F.max("upvotes").alias("peak_upvotes"),
        F.max(col("upvotes") - col("previous.upvotes")).alias("biggest_jump"),
    )
    upvote_delta = col("last.upvotes") - col("first.upvotes")
    elapsed_hours = (
        seconds_between("first.ingest_ts", "last.ingest_ts") / SECONDS_PER_HOUR
    )
    return post_stats.where(col("observation_count") >= 2).select(
        "id",
        "observation_count",
        col("first.upvotes").alias("first_upvotes"),
        col("last.upvotes").alias("last_upvotes"),
        "peak_upvotes",
        "biggest_jump",
        try_divide(upvote_delta, elapsed_hours).alias("upvotes_per_hour"),
    )
