"""Maintain a current-state table of posts by upserting their repeated observations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from moodtape.functions.times import SECONDS_PER_DAY, to_utc_date, period_number
from moodtape.operators.observations import OBSERVATION_ORDER, latest_observations
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.progress import filter_by_arrival_time
from moodtape.workspace import materialize, create_temp_folder, run_concurrently

STATE_COLUMNS = ["title", "text", "subreddit", "upvotes", "num_comments"]

_POSTS, _UNDATED = "posts", "undated"


def _table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of posts and their counted observations (the ``sighting`` rows).

    Posts are stored in one partition, and observations in one partition per ingest date. Sharing
    a table ensures that both are updated atomically.
    """
    return KeyedTable(
        spark,
        f"{root}/posts",
        ["id", "sighting"],
        precedence=OBSERVATION_ORDER,
        combine={"first_seen": F.min, "observation_count": F.sum},
        section=_section(),
    )


def _section() -> Column:
    day = coalesce(to_utc_date("sighting.ingest_ts").cast("string"), lit(_UNDATED))
    return when(isnull("sighting"), _POSTS).otherwise(day)


def missing_id_quarantine(spark: SparkSession, root: str) -> KeyedTable:
    """Return the quarantine table for observations with a null ``id``."""
    return KeyedTable(spark, f"{root}/unidentified", ["object_key"])


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Return each post's latest state, first and last seen times, and observation count."""
    posts = _table(spark, root).read(sections=[_POSTS])
    last_seen = col("ingest_ts")
    return posts.select(
        "id",
        *STATE_COLUMNS,
        "first_seen",
        last_seen.alias("last_seen"),
        "observation_count",
    )


def merge_arrivals(posts: DataFrame, root: str, until: datetime | None = None) -> int:
    """Upsert new observations one arrival day at a time, and return the number of days merged.

    The input may be split into arbitrary loads, which may overlap or arrive out of order. Post text
    is read once, however many days are pending. Rows arriving at or after ``until`` are excluded.
    """
    spark = posts.sparkSession
    table = _table(spark, root)
    posts = filter_by_arrival_time(posts, None, until)
    observations = posts.where(col("id").isNotNull()).withColumn(
        "day", coalesce(period_number("arrived_at", SECONDS_PER_DAY), lit(0))
    )
    new_observations = materialize(_find_new_observations(observations, table))
    pending_days = sorted(
        day for (day,) in new_observations.select("day").distinct().collect()
    )
    summaries = _build_daily_summaries(
        observations.where(col("day").isin(pending_days)), new_observations
    )
    updates = summaries.unionByName(new_observations, allowMissingColumns=True)
    staging_path = create_temp_folder(spark, "days")
    run_concurrently(
        spark,
        lambda: updates.write.partitionBy("day").mode("append").parquet(staging_path),
        lambda: missing_id_quarantine(spark, root).merge(
            posts.where(col("id").isNull())
        ),
    )
    staged_df = spark.read.schema(updates.schema).parquet(staging_path)
    for day in pending_days:
        table.merge(staged_df.where(col("day") == day).drop("day"), unique=True)
    if table.last_load() is None:
        table.merge(staged_df.drop("day"))
    return len(pending_days)


def _find_new_observations(observations: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the distinct observations not yet in the table, each with its earliest arrival day."""
    observation_key = struct(*OBSERVATION_ORDER).alias("sighting")
    deduplicated_df = observations.groupBy("id", observation_key).agg(
        F.min("day").alias("day")
    )
    if table.last_load() is None:
        return deduplicated_df
    days = {
        day
        for (day,) in observations.select(observation_key)
        .select(_section())
        .distinct()
        .collect()
    }
    return deduplicated_df.join(table.versions(days), ["id", "sighting"], "left_anti")


def _build_daily_summaries(
    observations: DataFrame, new_observations: DataFrame
) -> DataFrame:
    """Return one summary row per post and day.

    Only new observations are counted: merging state is idempotent, but summing counts is not.
    """
    latest_df = latest_observations(
        observations, *OBSERVATION_ORDER, *STATE_COLUMNS, within=["day"]
    )
    counts = new_observations.groupBy("id", "day").agg(
        F.min("sighting.ingest_ts").alias("first_seen"),
        count("*").alias("observation_count"),
    )
    return latest_df.join(counts, ["id", "day"])
