"""Ingestion streams that output scored records, new posts and changed ingest hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from moodtape import schemas
from moodtape.defaults import TRIGGER_INTERVAL_SECONDS, POST_FEED
from moodtape.operators.notifications import (
    get_notified_files,
    read_messages,
    rejected_messages,
)
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.objects import (
    extract_valid_records,
    parse_objects,
    rejected_objects,
)
from moodtape.streaming import runtime
from moodtape.workspace import cached, run_concurrently


def start_scoring(
    objects: DataFrame,
    root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Parse, tag and score post files as they arrive, and quarantine invalid ones."""

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            scored = scorer(tagger.tag(extract_valid_records(parsed))).select(
                "object_key",
                "ingest_hour",
                "id",
                "coin",
                "sentiment_label",
                "sentiment_score",
            )
            rejected = rejected_objects(parsed)
            run_concurrently(
                parsed.sparkSession,
                lambda: runtime.append_micro_batch(scored, f"{root}/scored", batch_id),
                lambda: runtime.append_micro_batch(
                    rejected, f"{root}/quarantine", batch_id
                ),
            )

    post_files = parse_objects(objects, schemas.POST, POST_FEED)
    return runtime.start(post_files, root, process_batch, interval_seconds)


def scored_records(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_appended(spark, f"{root}/scored")


def start_announcing(
    posts: DataFrame,
    root: str,
    *,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Deduplicate posts by id and append the first observation of each.

    The state holds only the first and last batch timestamp per id, not the post content. Using an
    aggregation reduces frequently polled posts before the shuffle. Ids are never evicted, so the
    state grows with the number of posts and should use the RocksDB state store.
    """
    posts_with_id = posts.where(col("id").isNotNull())
    # In a stream this is the micro-batch start time, which is checkpointed and reused on retry.
    timestamped = posts_with_id.select("id", current_timestamp().alias("delivered"))
    new_flags = timestamped.groupBy("id").agg(
        (F.min("delivered") == F.max("delivered")).alias("is_new")
    )
    observation = struct("arrived_at", "object_key", "subreddit", "title", "upvotes")
    observations = posts_with_id.select("id", observation.alias("sighting"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_id = batch_df.groupBy("id").agg(
            F.max("is_new").alias("is_new"), F.min("sighting").alias("row")
        )
        new_posts = by_id.where("is_new").select("id", "row.*")
        output = new_posts.select(
            "id", "object_key", "arrived_at", "subreddit", "title", "upvotes"
        )
        runtime.append_micro_batch(output, f"{root}/new_posts", batch_id)

    combined = new_flags.unionByName(observations, allowMissingColumns=True)
    return runtime.start(combined, root, process_batch, interval_seconds, "update")


def announced_posts(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_appended(spark, f"{root}/new_posts")


def _hourly_stats_table(spark: SparkSession, root: str) -> KeyedTable:
    merge_aggregates = {
        "notification_count": F.sum,
        "object_count": F.sum,
        "first_received_at": F.min,
        "last_received_at": F.max,
    }
    return KeyedTable(spark, f"{root}/hours", ["ingest_hour"], combine=merge_aggregates)


def start_hour_ledger(
    batches: DataFrame,
    root: str,
    *,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Count notifications and the distinct files they reference per ingest hour."""
    hourly_stats = _hourly_stats_table(batches.sparkSession, root)

    def update_counts(messages: DataFrame, batch_id: int) -> None:
        notified_files = get_notified_files(messages).dropna(subset=["ingest_hour"])
        new_files = runtime.deduplicate_across_batches(
            notified_files.select("ingest_hour", "object_key"),
            f"{root}/files",
            "ingest_hour",
            batch_id,
        )
        events = notified_files.select("ingest_hour", "received_at").unionByName(
            new_files, allowMissingColumns=True
        )
        counts = events.groupBy("ingest_hour").agg(
            count("received_at").alias("notification_count"),
            count("object_key").alias("object_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        hourly_stats.merge(counts, batch_id, unique=True)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            rejected = rejected_messages(messages)
            run_concurrently(
                messages.sparkSession,
                lambda: update_counts(messages, batch_id),
                lambda: runtime.append_micro_batch(
                    rejected, f"{root}/quarantine", batch_id
                ),
            )

    return runtime.start(read_messages(batches), root, process_batch, interval_seconds)


def changed_hours(spark: SparkSession, root: str) -> DataFrame:
    return _hourly_stats_table(spark, root).read()
