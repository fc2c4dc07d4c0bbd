"""The hourly job: from landed posts and ticks to the fact table and the snapshot store.

Its output root holds the tables ``facts``, ``snapshots``, ``quarantine`` and ``intake``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import VariantType

from moodtape import schemas
from moodtape.defaults import POLLED_POST_SOURCE, PRICE_FEED
from moodtape.functions.hours import collect_distinct_hours, hour_range
from moodtape.functions.object_keys import (
    has_source_prefix,
    parse_key_hour,
    parse_key_source,
)
from moodtape.operators.hourly import (
    to_snapshots,
    end_of_hour,
    hourly_facts,
    last_arrivals,
)
from moodtape.operators.joins import join_lookup
from moodtape.operators.observations import MISSING_TIME_COLUMN_MESSAGE
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.facts import FactTable
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.landing import LandingZone, decode_path
from moodtape.sources.layout import repartition_if_small
from moodtape.sources.objects import (
    summarize_ingest_by_folder,
    extract_valid_records,
    parse_objects,
    rejected_objects,
)
from moodtape.sources.snapshots import SnapshotStore
from moodtape.workspace import cached, materialize, run_concurrently

# Read the time fields as variants to distinguish an explicit null from a missing field.
_TIME_FIELDS = {"timestamp": VariantType(), "created_utc": VariantType()}
_LANDED_POST_SCHEMA = schemas.record(
    title=schemas.STRING, text=schemas.STRING, subreddit=schemas.STRING, **_TIME_FIELDS
)
_LANDED_RECORD_SCHEMA = schemas.record(
    _LANDED_POST_SCHEMA, coin=schemas.STRING, price_usd=schemas.DOUBLE
)


class ParsedFeeds(NamedTuple):
    posts: DataFrame
    ticks: DataFrame
    rejected: DataFrame
    intake: DataFrame


@contextmanager
def parsed_feeds(objects: DataFrame) -> Iterator[ParsedFeeds]:
    """Yield both feeds' valid records and rejected objects, reading and parsing each object once."""
    with cached(
        parse_objects(objects, _LANDED_RECORD_SCHEMA, POLLED_POST_SOURCE, PRICE_FEED)
    ) as parsed_df:
        is_tick = has_source_prefix("object_key", PRICE_FEED)
        timestamp_str = col("timestamp").try_cast("string")
        yield ParsedFeeds(
            posts=extract_valid_records(parsed_df.where(~is_tick)).drop("coin"),
            ticks=extract_valid_records(parsed_df.where(is_tick)).withColumn(
                "timestamp", timestamp_str
            ),
            rejected=rejected_objects(parsed_df),
            intake=summarize_ingest_by_folder(parsed_df),
        )


def fact_table(spark: SparkSession, output_root: str) -> FactTable:
    return FactTable(spark, f"{output_root}/facts")


def snapshot_store(spark: SparkSession, output_root: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output_root}/snapshots")


def object_quarantine(spark: SparkSession, output_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_root}/quarantine", ["object_key", "line_number"])


def intake_table(spark: SparkSession, output_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_root}/intake", ["ingest_hour", "source"])


def damage_report(spark: SparkSession, output_root: str) -> DataFrame:
    """List quarantined lines and files with the valid record count of their partition's last run."""
    partition_cols = {
        "ingest_hour": parse_key_hour("object_key"),
        "source": parse_key_source("object_key"),
    }
    quarantined_df = (
        object_quarantine(spark, output_root).read().withColumns(partition_cols)
    )
    ingest_stats = intake_table(spark, output_root).read()
    return join_lookup(
        quarantined_df, ingest_stats, list(partition_cols), "left"
    ).select(
        "object_key",
        "line_number",
        decode_path("source").alias("source"),
        "ingest_hour",
        "reason",
        col("body").alias("corrupt_record"),
        "kept_records",
    )


def write_results(
    facts: DataFrame, snapshots: DataFrame, hours: Sequence[datetime], output_root: str
) -> int:
    """Overwrite the hours' facts, write their snapshots, and return the snapshot write number."""
    spark = facts.sparkSession
    _, write_number = run_concurrently(
        spark,
        lambda: fact_table(spark, output_root).replace_hours(facts, hours),
        lambda: snapshot_store(spark, output_root).put(snapshots),
    )
    return write_number


def run_hour_range(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    first_hour: datetime,
    last_hour: datetime | None = None,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
) -> None:
    """Process a single hour, or every hour from ``first_hour`` to ``last_hour``."""
    hours = hour_range(first_hour, last_hour)
    run_hours(spark, input_root, output_root, hours, tagger=tagger, scorer=scorer)


def run_hours(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    hours: Sequence[datetime],
    *,
    tagger: CoinTagger,
    scorer: Scorer,
) -> None:
    """Recompute the given hours from their landing zone files; see ``process_raw_objects``.

    Raises ``SchemaError`` if there are posts but none has ``timestamp`` or ``created_utc``.
    """
    with parsed_feeds(read_landed_documents(spark, input_root, hours)) as feeds:
        _require_time_field(feeds.posts)
        _process_feeds(feeds, output_root, tagger, scorer)


def read_landed_documents(
    spark: SparkSession, input_root: str, hours: Sequence[datetime] | None = None
) -> DataFrame:
    """Read every line of both feeds' landed files, optionally limited to the given hours."""
    zone = LandingZone(spark, input_root)
    post_documents, tick_documents = run_concurrently(
        spark,
        lambda: zone.documents(POLLED_POST_SOURCE, hours),
        lambda: zone.documents(PRICE_FEED, hours),
    )
    documents = post_documents.union(tick_documents)
    if hours is not None and len(hours) < spark.sparkContext.defaultParallelism:
        # An hour may be a single file; repartition so parsing and scoring don't run in one task.
        return repartition_if_small(documents)
    return documents


def process_raw_objects(
    objects: DataFrame, output_root: str, *, tagger: CoinTagger, scorer: Scorer
) -> None:
    """Recompute the hours that have posts, and quarantine invalid objects.

    ``objects`` must contain all raw objects for those hours. Each coin gets one snapshot per hour,
    timestamped at the end of the hour. Hours with no valid posts are left unchanged, so a rerun
    cannot delete facts whose raw data has expired.
    """
    with parsed_feeds(objects) as feeds:
        _process_feeds(feeds, output_root, tagger, scorer)


def _require_time_field(posts: DataFrame) -> None:
    """Raise if there are posts but none has a time field.

    The explicit schema always includes both time columns, so the values must be checked instead.
    """
    timestamped_posts = posts.where(
        col("timestamp").isNotNull() | col("created_utc").isNotNull()
    )
    if timestamped_posts.isEmpty() and not posts.isEmpty():
        raise schemas.SchemaError(MISSING_TIME_COLUMN_MESSAGE)


def _process_feeds(
    feeds: ParsedFeeds, output_root: str, tagger: CoinTagger, scorer: Scorer
) -> None:
    spark = feeds.posts.sparkSession
    facts, hours, *_ = run_concurrently(
        spark,
        lambda: materialize(hourly_facts(feeds.posts, feeds.ticks, tagger, scorer)),
        lambda: collect_distinct_hours(feeds.posts),
        lambda: object_quarantine(spark, output_root).merge(feeds.rejected),
        lambda: intake_table(spark, output_root).merge(feeds.intake, unique=True),
    )
    write_results(facts, to_snapshots(facts, end_of_hour()), hours, output_root)


def publish(
    posts: DataFrame,
    ticks: DataFrame,
    output_root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
) -> int:
    """Process every hour in both feeds, timestamping its snapshots with its latest arrival time.

    Republishing an hour after a late-arriving file therefore adds to the snapshot history, while
    republishing an unchanged hour does not. Returns the snapshot write number.
    """
    facts, arrivals = run_concurrently(
        posts.sparkSession,
        lambda: materialize(hourly_facts(posts, ticks, tagger, scorer)),
        lambda: materialize(last_arrivals(posts, ticks)),
    )
    snapshots = to_snapshots(facts.join(arrivals, "ingest_hour"), "last_arrival")
    return write_results(
        facts, snapshots, collect_distinct_hours(arrivals), output_root
    )
