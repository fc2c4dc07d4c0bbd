"""Ingestion queries that write to the landing zone and parse its files and notifications."""

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.defaults import POST_FEED, PRICE_FEED, QUOTE_BATCH_SOURCE
from moodtape.functions.object_keys import hour_path
from moodtape.jobs import ingest, triggers
from moodtape.jobs.hourly import object_quarantine
from moodtape.operators import notifications, polls
from moodtape.plans.inputs import Inputs
from moodtape.sources import objects
from moodtape.sources.landing import LandingZone
from moodtape.workspace import create_temp_folder


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Reddit submissions to the post feed schema, with ISO 8601 timestamps."""
    return polls.post_records(Inputs(spark, data_dir).table("submissions"))


def explode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each quote payload into one tick per coin, with a coin-specific source."""
    return polls.tick_records(
        polls.read_quotes(Inputs(spark, data_dir).spread("quote_payloads"))
    )


def ingest_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polled posts and quotes, partitioned by source and hour, and read them back."""
    inputs = Inputs(spark, data_dir)
    landing_zone = LandingZone(spark, create_temp_folder(spark, "landing"))
    ingest.land_polls(
        inputs.table("submissions"), inputs.spread("quote_payloads"), landing_zone.root
    )
    landed_records = landing_zone.read(POST_FEED, schemas.POST).unionByName(
        landing_zone.read(PRICE_FEED, schemas.TICK), allowMissingColumns=True
    )
    columns = dict.fromkeys(["timestamp", *schemas.POST.names, *schemas.TICK.names])
    return landed_records.select(
        "source", hour_path("ingest_hour").alias("hour_path"), *columns
    )


def land_posts_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polled posts, partitioned by subreddit and hour, and summarize each partition."""
    submissions = Inputs(spark, data_dir).table("submissions")
    return ingest.land_by_subreddit(submissions, create_temp_folder(spark, "landing"))


def land_quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each poll's ticks as a single JSON array."""
    payloads = Inputs(spark, data_dir).spread("quote_payloads")
    return ingest.land_quote_batches(payloads, create_temp_folder(spark, "landing"))


def scan_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed post files, deriving the source and ingest hour from each object key."""
    raw_objects = Inputs(spark, data_dir).spread("raw_objects")
    parsed = objects.parse_objects(raw_objects, schemas.POST, POST_FEED)
    object_quarantine(spark, create_temp_folder(spark, "scan")).merge(
        objects.rejected_objects(parsed)
    )
    return objects.extract_valid_records(parsed).drop("arrived_at")


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed price files into ticks, with a corrupt-record row per malformed file."""
    raw_objects = Inputs(spark, data_dir).spread("raw_objects")
    parsed = objects.parse_objects(
        raw_objects, schemas.TICK, PRICE_FEED, QUOTE_BATCH_SOURCE
    )
    return objects.ticks_with_corrupt_rows(parsed)


def flatten_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten queue messages into one row per file notification."""
    batches = Inputs(spark, data_dir).spread("notifications")
    return triggers.flatten_batches(
        batches, create_temp_folder(spark, "triggers")
    ).drop("received_at")


def arrival_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one recompute request per notification batch and affected hour."""
    batches = Inputs(spark, data_dir).spread("notifications")
    return triggers.request_recomputes(batches, create_temp_folder(spark, "triggers"))


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with post files, reporting missing, duplicate and orphaned ones."""
    inputs = Inputs(spark, data_dir)
    messages = notifications.read_messages(inputs.spread("notifications"))
    return notifications.reconcile_notifications(
        inputs.table("posts"), notifications.get_notified_files(messages)
    )
