"""Commands that run the batch jobs."""

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from moodtape import defaults, workspace
from moodtape.cli.arguments import (
    COINS,
    CURRENCY,
    LANDING_ROOT,
    OUTPUT_ROOT,
    POSTS,
    STORE,
    TICKS,
    argument,
    load_coins,
    build_tagger_and_scorer,
    command,
    rule_options,
    time_argument,
)
from moodtape.functions.hours import hour_range
from moodtape.jobs import hourly, ingest, summaries, triggers
from moodtape.jobs.compaction import compact_objects
from moodtape.jobs.dashboard import refresh_dashboard
from moodtape.jobs.end_to_end import land_notify_refresh, run_poll_pipeline
from moodtape.jobs.history import rebuild_history
from moodtape.jobs.late_hours import refresh_changed_hours
from moodtape.jobs.post_table import merge_arrivals
from moodtape.jobs.purge import purge_removed_posts
from moodtape.jobs.retention import RetainedFeed
from moodtape.jobs.upvote_report import run_upvote_report
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.landing import LandingZone
from moodtape.sources.snapshots import SnapshotStore, read_snapshots
from moodtape.sources.working_copy import StagingTable

SUBMISSIONS = argument("submissions", "table of posts as the forum returned them")
QUOTES = argument("quotes", "table of the price service's answers")
NOTIFICATIONS = argument("notifications", "table of delivered message batches")
RUN_NAME = argument("load", "name of this run; give it again to resume after a stop")
LOAD = argument("--load", "name of this landing; a retry with it lands nothing twice")
START = time_argument("--start", "first time to include")
END = time_argument("--end", "last time to include")
UNTIL = time_argument("--until", "leave arrivals from this time on for a later run")


def _read_polls(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.submissions), spark.read.parquet(args.quotes)


def _read_feeds(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.posts), spark.read.parquet(args.ticks)


@command(SUBMISSIONS, QUOTES, LANDING_ROOT, CURRENCY, LOAD)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest polled submissions and quote payloads, partitioned by source and hour."""
    ingest.land_polls(
        *_read_polls(spark, args), args.landing_root, args.currency, args.load
    )


@command(SUBMISSIONS, LANDING_ROOT, LOAD)
def _land_posts(spark: SparkSession, args: Namespace) -> None:
    """Ingest polled submissions, partitioned by subreddit and hour."""
    submissions_df = spark.read.parquet(args.submissions)
    ingest.land_by_subreddit(submissions_df, args.landing_root, args.load).show(
        truncate=False
    )


@command(
    QUOTES,
    LANDING_ROOT,
    CURRENCY,
    LOAD,
    argument("--compression", "codec", default="gzip"),
)
def _land_quotes(spark: SparkSession, args: Namespace) -> None:
    """Write each poll's ticks to the landing zone as one JSON array."""
    quotes_df = spark.read.parquet(args.quotes)
    ingest.land_quote_batches(
        quotes_df, args.landing_root, args.currency, args.compression, args.load
    )


@command(NOTIFICATIONS, OUTPUT_ROOT)
def _triggers(spark: SparkSession, args: Namespace) -> None:
    """Create per-hour recompute requests from file notifications."""
    triggers.request_recomputes(
        spark.read.parquet(args.notifications), args.output_root
    )


@command(
    argument("requests", "output root of 'triggers'"),
    LANDING_ROOT,
    OUTPUT_ROOT,
    rule_options,
)
def _serve_requests(spark: SparkSession, args: Namespace) -> None:
    """Compute facts and snapshots for hours with pending recompute requests."""
    roots = args.requests, args.landing_root, args.output_root
    hours = triggers.process_pending_requests(
        spark, *roots, **build_tagger_and_scorer(spark, args)
    )
    print(f"recomputed {len(hours)} hours")


@command(
    LANDING_ROOT,
    OUTPUT_ROOT,
    time_argument("first_hour", "the hour to run"),
    time_argument("last_hour", "run all hours up to this one", nargs="?"),
    rule_options,
)
def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Compute facts and snapshots for one hour or a range of hours."""
    roots = (args.landing_root, args.output_root)
    hours = (args.first_hour, args.last_hour)
    hourly.run_hour_range(spark, *roots, *hours, **build_tagger_and_scorer(spark, args))


@command(POSTS, TICKS, OUTPUT_ROOT, rule_options)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Compute facts and snapshots for every hour in the posts and ticks tables."""
    hourly.publish(
        *_read_feeds(spark, args),
        args.output_root,
        **build_tagger_and_scorer(spark, args),
    )


@command(POSTS, TICKS, OUTPUT_ROOT, UNTIL, rule_options)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Recompute facts for hours with new posts or ticks."""
    result = refresh_changed_hours(
        *_read_feeds(spark, args),
        args.output_root,
        until=args.until,
        **build_tagger_and_scorer(spark, args),
    )
    print(f"recomputed {len(result.hours)} hours")


@command(
    SUBMISSIONS, QUOTES, LANDING_ROOT, OUTPUT_ROOT, RUN_NAME, CURRENCY, rule_options
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline, from polled API responses to per-coin metrics."""
    run_args = (args.landing_root, args.output_root, args.load)
    scoring_kwargs = build_tagger_and_scorer(spark, args)
    run_poll_pipeline(
        *_read_polls(spark, args), *run_args, currency=args.currency, **scoring_kwargs
    ).show()


@command(
    SUBMISSIONS, QUOTES, LANDING_ROOT, OUTPUT_ROOT, RUN_NAME, CURRENCY, rule_options
)
def _land_and_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest polled API responses, emit file notifications, and recompute the affected hours."""
    run_args = (args.landing_root, args.output_root, args.load)
    scoring_kwargs = build_tagger_and_scorer(spark, args)
    hours = land_notify_refresh(
        *_read_polls(spark, args), *run_args, currency=args.currency, **scoring_kwargs
    )
    print(f"recomputed {len(hours)} hours")


@command(NOTIFICATIONS, POSTS, TICKS, OUTPUT_ROOT, rule_options)
def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct each triggered run's output from the rows available at that point in time."""
    input_dfs = spark.read.parquet(args.notifications), *_read_feeds(spark, args)
    rebuild_history(
        *input_dfs, args.output_root, **build_tagger_and_scorer(spark, args)
    )


@command(POSTS, TICKS, OUTPUT_ROOT, rule_options)
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the posts table without removed posts, and correct the stored facts."""
    posts_df, ticks_df = _read_feeds(spark, args)
    staging_table = StagingTable("posts", posts_df, args.output_root)
    fact_table = hourly.fact_table(spark, args.output_root)
    result = purge_removed_posts(
        staging_table, ticks_df, fact_table, **build_tagger_and_scorer(spark, args)
    )
    print(
        f"corrected {len(result.hours)} hours; the remaining posts are in {staging_table.folder.path}"
    )


@command(
    argument("snapshots", "table of rows to put"), argument("store", "snapshot store")
)
def _put_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Import snapshots into a store, or apply corrections that have a write_id."""
    SnapshotStore(spark, args.store).put(spark.read.parquet(args.snapshots))


@command(
    STORE,
    OUTPUT_ROOT,
    COINS,
    START,
    END,
    argument("--limit", "use only so many of each coin's newest snapshots", type=int),
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard tables."""
    time_range = (args.start, args.end)
    coins_df = load_coins(spark, args)
    refresh_dashboard(
        spark, args.store, args.output_root, *time_range, coins_df, limit=args.limit
    )


@command(STORE, OUTPUT_ROOT)
def _hourly_history(spark: SparkSession, args: Namespace) -> None:
    """Reduce the snapshot store to one row per coin and hour."""
    summaries.write_hourly_history(read_snapshots(spark, args.store), args.output_root)


@command(POSTS, TICKS, OUTPUT_ROOT)
def _quality(spark: SparkSession, args: Namespace) -> None:
    """Count the posts and ticks that violate each data quality rule."""
    summaries.write_feed_quality(*_read_feeds(spark, args), args.output_root)


@command(POSTS, OUTPUT_ROOT, COINS)
def _sketch_posts(spark: SparkSession, args: Namespace) -> None:
    """Write daily sketches for approximate distinct post counts per coin over any date range."""
    tagger = CoinTagger(load_coins(spark, args))
    summaries.write_post_sketches(
        spark.read.parquet(args.posts), tagger, args.output_root
    )


@command(argument("exports", "folder with one subfolder per dataset"), OUTPUT_ROOT)
def _upvote_report(spark: SparkSession, args: Namespace) -> None:
    """Write upvote reports for a directory of exported datasets."""
    run_upvote_report(spark, args.exports, args.output_root)


@command(POSTS, OUTPUT_ROOT, UNTIL)
def _merge_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge newly ingested observations into the current posts table."""
    num_days = merge_arrivals(
        spark.read.parquet(args.posts), args.output_root, args.until
    )
    print(f"merged {num_days} days")


@command(LANDING_ROOT, argument("archive", "folder of the archive"), START, END)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact landing zone files into a Parquet archive, optionally for one hour or a range."""
    if args.end and not args.start:
        raise SystemExit("--end needs --start")
    hours = hour_range(args.start, args.end) if args.start else None
    objects_df = LandingZone(spark, args.landing_root).objects(hours=hours)
    compact_objects(workspace.materialize(objects_df), args.archive).show()


@command(
    POSTS,
    TICKS,
    OUTPUT_ROOT,
    argument(
        "--days", "how long rows are kept", type=int, default=defaults.RETENTION_DAYS
    ),
    time_argument("--now", "count back from this time instead of the clock's"),
)
def _retain(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the posts and ticks tables without expired rows. Inputs are not modified."""
    now = args.now or datetime.now(timezone.utc)
    for name, df in zip(("posts", "ticks"), _read_feeds(spark, args)):
        feed = RetainedFeed(name, df, args.output_root)
        feed.expire(now, args.days).groupBy("feed").sum(
            "expired_rows", "kept_rows"
        ).show()
        print(f"the {name} that are kept are in {feed.folder.path}")
