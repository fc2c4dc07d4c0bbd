"""Convert file notifications into hourly recompute requests and process those requests."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.functions.hours import collect_distinct_hours
from moodtape.jobs.hourly import run_hours
from moodtape.operators.notifications import (
    build_notifications,
    get_notified_files,
    read_messages,
    recompute_requests,
    rejected_messages,
)
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.landing import LandingZone
from moodtape.sources.progress import HighWaterMark
from moodtape.workspace import cached, materialize, run_concurrently


def _requests_table(spark: SparkSession, output_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_root}/requests", ["batch_id", "ingest_hour"])


def recorded_requests(spark: SparkSession, output_root: str) -> DataFrame:
    return _requests_table(spark, output_root).read()


def message_quarantine(spark: SparkSession, output_root: str) -> KeyedTable:
    key_columns = ["batch_id", "message_position", "record_position"]
    return KeyedTable(spark, f"{output_root}/quarantined_messages", key_columns)


def sent_notifications_table(spark: SparkSession, output_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_root}/notifications", ["batch_id"])


def emit_load_notifications(
    zone: LandingZone, loads: Iterable[str], output_root: str
) -> DataFrame:
    """Record and return file notifications for the loads, for storage without native events."""
    sent_table = sent_notifications_table(zone.spark, output_root)
    batches = build_notifications(
        reduce(DataFrame.union, map(zone.manifest, loads)), bucket=zone.root
    )
    return sent_table.read_load(sent_table.merge(batches, unique=True))


def flatten_batches(batches: DataFrame, output_root: str) -> DataFrame:
    """Return one row per file in the notification batches and quarantine invalid messages."""
    messages = materialize(read_messages(batches))
    message_quarantine(batches.sparkSession, output_root).merge(
        rejected_messages(messages)
    )
    return get_notified_files(messages)


def request_recomputes(batches: DataFrame, output_root: str) -> DataFrame:
    """Record one request per batch and changed hour, and return all recorded requests.

    Requests and quarantined messages are both merged by key, so replaying a batch is idempotent.
    """
    spark = batches.sparkSession
    requests = _requests_table(spark, output_root)
    with cached(read_messages(batches)) as messages:
        run_concurrently(
            spark,
            lambda: requests.merge(
                recompute_requests(get_notified_files(messages)), unique=True
            ),
            lambda: message_quarantine(spark, output_root).merge(
                rejected_messages(messages)
            ),
        )
    return requests.read()


def process_pending_requests(
    spark: SparkSession,
    request_root: str,
    landing_root: str,
    output_root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
) -> list[datetime]:
    """Run the hourly job once for all hours with pending requests, and return those hours.

    A request recorded during the run stays pending, so no file is missed because its hour was
    already in progress. The high-water mark advances last, so an interrupted run can be retried.
    """
    requests = _requests_table(spark, request_root)
    watermark = HighWaterMark(spark, f"{output_root}/served")
    latest_load = requests.last_load()
    last_processed = watermark.reached()
    if latest_load is None or latest_load == last_processed:
        return []
    is_pending = col("first_load").between(
        0 if last_processed is None else last_processed + 1, latest_load
    )
    hours = collect_distinct_hours(requests.read(with_loads=True).where(is_pending))
    if hours:
        run_hours(spark, landing_root, output_root, hours, tagger=tagger, scorer=scorer)
    watermark.record(latest_load)
    return hours
