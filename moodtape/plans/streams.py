"""Streaming jobs backfilled by replaying full tables. Each returns its final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from moodtape import schemas
from moodtape.functions.times import parse_time
from moodtape.jobs.hourly import fact_table
from moodtape.plans.inputs import Inputs
from moodtape.streaming import arrivals, dashboard, windows
from moodtape.streaming.hourly_refresh import start_hourly_refresh
from moodtape.streaming.replay import replay
from moodtape.workspace import create_temp_folder


def stream_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the fact table from both feeds, handling late files and restarts."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(start_hourly_refresh, root=root, **inputs.rules())
    replay(
        start_job,
        [inputs.table("posts"), inputs.table("ticks")],
        unix_micros("arrived_at"),
    )
    return fact_table(spark, root).read().select(*schemas.FACT.names)


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, tag and score post files as they arrive, appending each record exactly once."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(arrivals.start_scoring, root=root, **inputs.rules())
    replay(start_job, [inputs.table("raw_objects")], unix_micros("arrived_at"))
    return arrivals.scored_records(spark, root)


def stream_changed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ingest hours affected by notifications and when each was last notified."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(arrivals.start_hour_ledger, root=root)
    replay(start_job, [inputs.table("notifications")], unix_micros("received_at"))
    return arrivals.changed_hours(spark, root)


def stream_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of polled posts, emitting each post exactly once."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(arrivals.start_announcing, root=root)
    replay(start_job, [inputs.table("posts")], unix_micros("arrived_at"))
    return arrivals.announced_posts(spark, root)


def stream_quote_hourly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of quote payloads into running hourly prices per coin."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(windows.start_quote_prices, root=root)
    replay(start_job, [inputs.table("quote_payloads")], unix_micros("polled_at"))
    return windows.quote_prices(spark, root)


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each coin's sentiment over one-hour windows that slide every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(windows.start_sliding_sentiment, root=root, **inputs.rules())
    replay(start_job, [inputs.table("posts")], unix_micros("arrived_at"))
    return windows.sliding_sentiment(spark, root)


def stream_sentiment_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and price streams on five-minute windows, matching the polling interval."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(windows.start_joined_windows, root=root, **inputs.rules())
    replay(
        start_job,
        [inputs.table("posts"), inputs.table("ticks")],
        unix_micros("arrived_at"),
    )
    return windows.joined_windows(spark, root)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's summary metrics as corrections stream into the snapshot store."""
    inputs = Inputs(spark, data_dir)
    metrics = dashboard.LiveMetrics(spark, create_temp_folder(spark, "stream"))
    metrics.create(inputs.table("snapshots"))
    replay(metrics.start, [inputs.table("snapshot_writes")], col("write_id"))
    return metrics.read()


def stream_sentiment_flip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a coin's sentiment switches between positive and negative."""
    inputs = Inputs(spark, data_dir)
    root = create_temp_folder(spark, "stream")
    start_job = partial(dashboard.start_flip_alerts, root=root)
    replay(
        start_job, [inputs.table("snapshots")], unix_micros(parse_time("current_ts"))
    )
    return dashboard.flip_alerts(spark, root)
