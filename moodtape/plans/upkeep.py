"""Maintenance jobs that compact, update and validate stored data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.functions.hours import collect_distinct_hours
from moodtape.jobs.compaction import compact_objects
from moodtape.jobs.history import rebuild_history
from moodtape.jobs.hourly import fact_table
from moodtape.jobs.post_table import current_posts, merge_arrivals
from moodtape.jobs.purge import build_corrections_report, purge_removed_posts
from moodtape.jobs.retention import RetainedFeed
from moodtape.jobs.summaries import write_feed_quality, write_hourly_history
from moodtape.operators import quality
from moodtape.operators.hourly import hourly_facts
from moodtape.plans.inputs import Inputs
from moodtape.sources.working_copy import StagingTable
from moodtape.workspace import materialize, create_temp_folder, run_concurrently


def merge_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts in daily batches by arrival time and return each post's current state."""
    root = create_temp_folder(spark, "post-table")
    merge_arrivals(Inputs(spark, data_dir).table("posts"), root)
    return current_posts(spark, root)


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landing zone files into a verified archive and return an hourly summary."""
    raw_objects = Inputs(spark, data_dir).table("raw_objects")
    return compact_objects(
        raw_objects, f"{create_temp_folder(spark, 'compaction')}/archive"
    )


def expire_raw_data(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 1, 6, 12, 30)
) -> DataFrame:
    """Apply seven-day retention to staging copies of both feeds and report expired row counts."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "retention")
    posts_report, ticks_report = run_concurrently(
        spark,
        lambda: RetainedFeed("posts", inputs.table("posts"), root).expire(now),
        lambda: RetainedFeed("ticks", inputs.table("ticks"), root).expire(now),
    )
    return posts_report.unionByName(ticks_report)


def purge_removed_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge removed posts from a staging copy of the feed and report fact table corrections."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "purge")
    rules = inputs.rules()
    ticks = inputs.table("ticks")
    facts = fact_table(spark, root)

    def write_facts() -> None:
        initial_facts = materialize(
            hourly_facts(inputs.spread("posts"), ticks, **rules)
        )
        facts.replace_hours(initial_facts, collect_distinct_hours(initial_facts))

    source_posts = inputs.table("posts")
    staged_posts, _ = run_concurrently(
        spark, lambda: StagingTable("posts", source_posts, root), write_facts
    )
    purge_result = purge_removed_posts(staged_posts, ticks, facts, **rules)
    return build_corrections_report(
        staged_posts.read(), facts.read(), purge_result, rules["tagger"]
    )


def rebuild_snapshot_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each triggered run's snapshots from the rows that had arrived by its run time."""
    inputs = Inputs(spark, data_dir)
    tables = (
        inputs.spread("notifications"),
        inputs.spread("posts"),
        inputs.table("ticks"),
    )
    return rebuild_history(
        *tables, create_temp_folder(spark, "history"), **inputs.rules()
    )


def compact_snapshots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot history as one row per coin and hour so reruns are not overweighted."""
    snapshots = Inputs(spark, data_dir).as_stored("snapshots")
    return write_hourly_history(snapshots, create_temp_folder(spark, "summaries"))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds and write failed row counts per ingest hour and data quality rule."""
    inputs = Inputs(spark, data_dir)
    feeds = inputs.as_stored("posts"), inputs.as_stored("ticks")
    return write_feed_quality(*feeds, create_temp_folder(spark, "summaries"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows still missing at several delays after an hour ends, to guide job scheduling."""
    inputs = Inputs(spark, data_dir)
    return quality.arrival_delays(inputs.table("posts"), inputs.table("ticks"))


def poll_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each subreddit reaches the polling limit of 20 posts per five minutes."""
    return quality.poll_capacity(Inputs(spark, data_dir).table("posts"))
