"""Commands that run the streaming jobs. An inbox is an input directory watched for Parquet files."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodtape import schemas
from moodtape.cli.arguments import (
    CURRENCY,
    LANDING_ROOT,
    OUTPUT_ROOT,
    Argument,
    argument,
    build_tagger_and_scorer,
    command,
    rule_options,
)
from moodtape.defaults import MAX_FILES_PER_TRIGGER, TRIGGER_INTERVAL_SECONDS, POST_FEED
from moodtape.sources.landing import LandingZone
from moodtape.sources.snapshots import read_snapshots
from moodtape.streaming import arrivals, dashboard, windows
from moodtape.streaming.hourly_refresh import follow_landing_zone
from moodtape.streaming.runtime import read_parquet_stream


def _add_trigger_options(parser: ArgumentParser) -> None:
    for add_argument in (
        argument(
            "--max-files",
            "most files in a delivery",
            type=int,
            default=MAX_FILES_PER_TRIGGER,
        ),
        argument(
            "--interval",
            "seconds between deliveries",
            type=int,
            default=TRIGGER_INTERVAL_SECONDS,
        ),
        argument("--drain", "end once all files are processed", action="store_true"),
    ):
        add_argument(parser)


def _input_dir_argument(table: str) -> Argument:
    return argument(table, f"inbox of {table.replace('_', ' ')}")


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    start: Callable[..., StreamingQuery],
    *inboxes: str,
) -> None:
    """Start a streaming query on the named input directories and wait for it to terminate."""
    streams = [
        read_parquet_stream(
            spark, getattr(args, table), schemas.TABLES[table], args.max_files
        )
        for table in inboxes
    ]
    start(
        *streams, interval_seconds=None if args.drain else args.interval
    ).awaitTermination()


@command(LANDING_ROOT, OUTPUT_ROOT, rule_options, _add_trigger_options)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Update facts and snapshots as files arrive in the landing zone."""
    job = partial(follow_landing_zone, spark, args.landing_root, args.output_root)
    _run_streaming_job(
        spark,
        args,
        partial(job, max_files=args.max_files, **build_tagger_and_scorer(spark, args)),
    )


@command(LANDING_ROOT, OUTPUT_ROOT, rule_options, _add_trigger_options)
def _stream_scored_records(spark: SparkSession, args: Namespace) -> None:
    """Tag and score posts as files arrive in the landing zone."""
    objects_df = LandingZone(spark, args.landing_root).stream(POST_FEED, args.max_files)
    job = partial(
        arrivals.start_scoring,
        objects_df,
        args.output_root,
        **build_tagger_and_scorer(spark, args),
    )
    _run_streaming_job(spark, args, job)


@command(_input_dir_argument("posts"), OUTPUT_ROOT, _add_trigger_options)
def _stream_new_posts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate posts across polls, emitting each post once."""
    _run_streaming_job(
        spark, args, partial(arrivals.start_announcing, root=args.output_root), "posts"
    )


@command(_input_dir_argument("notifications"), OUTPUT_ROOT, _add_trigger_options)
def _stream_changed_hours(spark: SparkSession, args: Namespace) -> None:
    """Track the hours affected by file notifications."""
    _run_streaming_job(
        spark,
        args,
        partial(arrivals.start_hour_ledger, root=args.output_root),
        "notifications",
    )


@command(
    _input_dir_argument("quote_payloads"), OUTPUT_ROOT, CURRENCY, _add_trigger_options
)
def _stream_quote_prices(spark: SparkSession, args: Namespace) -> None:
    """Update each coin's hourly price from a stream of quote payloads."""
    job = partial(
        windows.start_quote_prices, root=args.output_root, currency=args.currency
    )
    _run_streaming_job(spark, args, job, "quote_payloads")


@command(
    _input_dir_argument("posts"),
    OUTPUT_ROOT,
    argument(
        "--close-after", "ignore posts that are later than this, such as '7 days'"
    ),
    rule_options,
    _add_trigger_options,
)
def _stream_sliding_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each coin's sentiment over a one-hour sliding window."""
    options = {"root": args.output_root, "close_after": args.close_after}
    job = partial(
        windows.start_sliding_sentiment,
        **options,
        **build_tagger_and_scorer(spark, args),
    )
    _run_streaming_job(spark, args, job, "posts")


@command(
    _input_dir_argument("posts"),
    _input_dir_argument("ticks"),
    OUTPUT_ROOT,
    rule_options,
    _add_trigger_options,
)
def _stream_joined_windows(spark: SparkSession, args: Namespace) -> None:
    """Join sentiment and price in five-minute windows."""
    job = partial(
        windows.start_joined_windows,
        root=args.output_root,
        **build_tagger_and_scorer(spark, args),
    )
    _run_streaming_job(spark, args, job, "posts", "ticks")


@command(
    _input_dir_argument("snapshot_writes"),
    OUTPUT_ROOT,
    argument(
        "--start-from", "snapshots to begin with, if the output root has none yet"
    ),
    _add_trigger_options,
)
def _stream_figures(spark: SparkSession, args: Namespace) -> None:
    """Apply writes to a snapshot store, and keep each coin's headline figures current."""
    metrics = dashboard.LiveMetrics(spark, args.output_root)
    if args.start_from:
        metrics.create(read_snapshots(spark, args.start_from))
    _run_streaming_job(spark, args, metrics.start, "snapshot_writes")


@command(_input_dir_argument("snapshots"), OUTPUT_ROOT, _add_trigger_options)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert whenever a coin's sentiment reverses."""
    _run_streaming_job(
        spark,
        args,
        partial(dashboard.start_flip_alerts, root=args.output_root),
        "snapshots",
    )
