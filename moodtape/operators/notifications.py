"""Build and parse file-arrival notifications, and derive the hours that need recomputing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    min_by,
    now,
    posexplode,
    posexplode_outer,
    row_number,
    sha1,
    sort_array,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from moodtape import schemas
from moodtape.defaults import (
    MAX_FILES_PER_TRIGGER,
    POLLED_POST_SOURCE,
    PROCESSED_POST_PREFIX,
    RAW_PREFIX,
)
from moodtape.functions.columns import once
from moodtape.functions.documents import parse_json_object
from moodtape.functions.object_keys import hour_path, parse_key_hour

_POSITION_COLUMNS = ["batch_id", "message_position", "record_position", "message_id"]


def build_notifications(
    landed_files: DataFrame, bucket: str, batch_size: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Build batches of S3-style event notifications, with one message per ``object_key``.

    Each batch holds files from a single hour. IDs are derived from the object keys, so replaying
    a load produces the same batches.
    """
    key = col("object_key")
    hour = parse_key_hour("object_key")
    s3_location = struct(
        struct(lit(bucket).alias("name")).alias("bucket"),
        struct(key.alias("key")).alias("object"),
    )
    body = to_json(struct(array(struct(s3_location.alias("s3"))).alias("Records")))
    message = struct(sha1(key).alias("message_id"), body.alias("body"))
    position = row_number().over(Window.partitionBy("hour").orderBy(key)) - 1
    return (
        landed_files.select(key, hour.alias("hour"))
        .withColumn("batch", floor(position / batch_size))
        .groupBy("hour", "batch")
        .agg(
            F.min(key).alias("first"),
            sort_array(collect_list(message)).alias("records"),
        )
        .select(
            xxhash64("first").alias("batch_id"), now().alias("received_at"), "records"
        )
    )


def read_messages(batches: DataFrame) -> DataFrame:
    """Parse messages into one row per record, keeping one row for a message with no records.

    ``reason`` is the rejection reason. It is null for a valid record and for a parseable message
    without records, such as a test event. Only rejected rows keep their ``body``.
    """
    messages = batches.select(
        "batch_id",
        "received_at",
        posexplode("records").alias("message_position", "message"),
    ).withColumn(
        "parsed", once(parse_json_object("message.body", schemas.NOTIFICATION_BODY))
    )
    records = messages.select(
        "*", posexplode_outer("parsed.Records").alias("record_position", "entry")
    ).withColumns(
        {
            "message_id": col("message.message_id"),
            "bucket_name": try_variant_get("entry", "$.s3.bucket.name", "string"),
            "object_key": try_variant_get("entry", "$.s3.object.key", "string"),
        }
    )
    reason = (
        when(col("parsed").isNull(), "unreadable_body")
        .when(col("record_position").isNull(), None)
        .when(~_has_bucket_and_key(), "no_bucket_or_key")
        .when(col("ingest_hour").isNull(), "no_real_hour")
    )
    return (
        records.withColumn("ingest_hour", once(parse_key_hour("object_key")))
        .withColumn("reason", reason)
        .withColumn("body", when(col("reason").isNotNull(), col("message.body")))
        .drop("message", "parsed", "entry")
    )


def _has_bucket_and_key() -> Column:
    return coalesce((col("bucket_name") != "") & (col("object_key") != ""), lit(False))


def get_notified_files(messages: DataFrame) -> DataFrame:
    """Return the records with a bucket and a key. ``ingest_hour`` is null if the key has no hour."""
    return messages.where(_has_bucket_and_key()).select(
        *_POSITION_COLUMNS, "bucket_name", "object_key", "ingest_hour", "received_at"
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    rejected_df = messages.where(col("reason").isNotNull())
    return rejected_df.select(*_POSITION_COLUMNS, "object_key", "reason", "body")


def recompute_requests(notified_files: DataFrame) -> DataFrame:
    """Build one request to run the hourly job for each batch and ingest hour."""
    by_batch_hour = notified_files.dropna(subset=["ingest_hour"]).groupBy(
        "batch_id", "ingest_hour"
    )
    partition_path = hour_path("ingest_hour")
    return by_batch_hour.agg(
        partition_path.alias("job_name"),
        concat(lit(f"{RAW_PREFIX}/{POLLED_POST_SOURCE}/"), partition_path).alias(
            "input_path"
        ),
        concat(lit(f"{PROCESSED_POST_PREFIX}/"), partition_path).alias("output_path"),
        count("*").alias("notification_count"),
        min_by("message_id", "message_position").alias("first_message_id"),
    )


def reconcile_notifications(posts: DataFrame, notified_files: DataFrame) -> DataFrame:
    """Find files with missing or duplicate notifications, and notified files that never landed."""
    file_events = posts.select("object_key", "arrived_at").unionByName(
        notified_files.select("object_key", "received_at"), allowMissingColumns=True
    )
    notification_count = count("received_at")
    problem = (
        when(F.min("arrived_at").isNull(), "unknown_file")
        .when(notification_count == 0, "unannounced")
        .when(notification_count > 1, "repeated")
    )
    reconciled_df = file_events.groupBy("object_key").agg(
        problem.alias("problem"),
        notification_count.alias("notification_count"),
        F.min("arrived_at").alias("arrived_at"),
        F.min("received_at").alias("first_received_at"),
    )
    return reconciled_df.where(col("problem").isNotNull())
