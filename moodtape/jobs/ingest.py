"""Write polled posts and quotes to the landing zone as raw records, partitioned by source and hour.

Each job takes an optional load ID. A scheduler should reuse the same ID when it retries a run, so
that the write is idempotent; without one, every call appends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    size,
    to_json,
    transform,
    when,
)

from moodtape import schemas
from moodtape.defaults import (
    CURRENCY,
    POLLED_POST_SOURCE,
    POST_FEED,
    PRICE_FEED,
    QUOTE_BATCH_SOURCE,
    RAW_PREFIX,
)
from moodtape.functions.object_keys import hour_path
from moodtape.functions.times import format_iso_timestamp
from moodtape.operators.polls import (
    post_records,
    read_quotes,
    rejected_quotes,
    tick_records,
)
from moodtape.sources.landing import LandingZone, generate_load_id
from moodtape.workspace import cached, materialize, run_concurrently


def land_polls(
    submissions: DataFrame,
    payloads: DataFrame,
    landing_root: str,
    currency: str = CURRENCY,
    load: str | None = None,
) -> dict[str, str]:
    """Land posts under one source and ticks under one per coin. Returns each feed's load ID."""
    zone = LandingZone(submissions.sparkSession, landing_root)
    load = load or generate_load_id()
    load_ids = {POLLED_POST_SOURCE: f"{load}.posts", PRICE_FEED: f"{load}.ticks"}
    with cached(read_quotes(payloads, currency)) as quotes:
        ticks = tick_records(quotes).select("source", "polled_at", *schemas.TICK.names)
        run_concurrently(
            zone.spark,
            lambda: zone.land(
                post_records(submissions), "polled_at", load_ids[POLLED_POST_SOURCE]
            ),
            lambda: zone.land(ticks, "polled_at", load_ids[PRICE_FEED]),
            lambda: zone.quarantine(rejected_quotes(quotes), "quotes", load),
        )
    return load_ids


def land_archive(
    posts: DataFrame, ticks: DataFrame, landing_root: str, load: str | None = None
) -> None:
    """Backfill archived posts and ticks into the hourly partitions of their ``ingest_ts``."""
    zone = LandingZone(posts.sparkSession, landing_root)
    load = load or generate_load_id()

    def land_feed(df: DataFrame, source: str, feed: str) -> None:
        records = df.drop("object_key", "arrived_at").withColumn("source", lit(source))
        zone.land(records, "ingest_ts", f"{load}.{feed}")

    run_concurrently(
        zone.spark,
        lambda: land_feed(posts, POLLED_POST_SOURCE, "posts"),
        lambda: land_feed(ticks, PRICE_FEED, "ticks"),
    )


def land_by_subreddit(
    submissions: DataFrame, landing_root: str, load: str | None = None
) -> DataFrame:
    """Land posts under one source per subreddit and return partition stats for the hours written."""
    zone = LandingZone(submissions.sparkSession, landing_root)
    load = f"{load or generate_load_id()}.subreddits"
    records = post_records(submissions, by_subreddit=True)
    rejected_df = records.where(col("source").isNull()).withColumn(
        "reason", lit("no_subreddit")
    )
    run_concurrently(
        zone.spark,
        lambda: zone.land(records.where(col("source").isNotNull()), "polled_at", load),
        lambda: zone.quarantine(rejected_df.drop("source"), "posts", load),
    )
    return _build_folder_report(zone.read(POST_FEED, schemas.POST, zone.hours_of(load)))


def _build_folder_report(landed_df: DataFrame) -> DataFrame:
    """Summarize each partition. Grouping sets produce per-post and per-file rows in one scan."""
    partition_cols = ["source", "ingest_hour"]
    file_cols = ["object_key", "file_size"]
    grouped_df = landed_df.groupingSets(
        [[*partition_cols, "id"], [*partition_cols, *file_cols]],
        *partition_cols,
        "id",
        *file_cols,
    ).agg(count("*").alias("records"), F.sum("upvotes").alias("votes"))
    is_file_row = col("object_key").isNotNull()
    return grouped_df.groupBy(
        "source", hour_path("ingest_hour").alias("hour_path")
    ).agg(
        F.sum(when(is_file_row, col("records"))).alias("record_count"),
        count("id").alias("post_count"),
        F.sum(when(is_file_row, col("votes"))).alias("upvote_sum"),
        F.sum("file_size").alias("size_bytes"),
    )


def land_quote_batches(
    payloads: DataFrame,
    landing_root: str,
    currency: str = CURRENCY,
    compression: str = "gzip",
    load: str | None = None,
) -> DataFrame:
    """Land each poll's ticks as one JSON array, verify the round trip, and return the polls."""
    zone = LandingZone(payloads.sparkSession, landing_root)
    load = f"{load or generate_load_id()}.batches"
    quotes = materialize(read_quotes(payloads, currency))
    polls = quotes.where(size("ticks") > 0).withColumn(
        "timestamp", format_iso_timestamp("polled_at")
    )
    ticks_json = to_json(
        transform("ticks", lambda tick: tick.withField("timestamp", col("timestamp"))),
        {"ignoreNullFields": "false"},
    )
    source = lit(QUOTE_BATCH_SOURCE).alias("source")
    lines = polls.select(source, "polled_at", ticks_json.alias("line"))
    run_concurrently(
        zone.spark,
        lambda: zone.land_lines(lines, "polled_at", load, compression),
        lambda: zone.quarantine(rejected_quotes(quotes), "quotes", load),
    )
    landed_df = zone.read(QUOTE_BATCH_SOURCE, schemas.TICK, zone.hours_of(load))
    _verify_ticks_round_trip(
        tick_records(quotes), landed_df.join(zone.manifest(load), "object_key")
    )
    partition_path = concat(
        lit(f"{RAW_PREFIX}/{QUOTE_BATCH_SOURCE}/"), hour_path("polled_at")
    )
    return polls.select(
        "poll_id",
        partition_path.alias("folder"),
        "timestamp",
        size("ticks").alias("tick_count"),
        "ticks",
    )


def _verify_ticks_round_trip(expected_df: DataFrame, landed_df: DataFrame) -> None:
    fields = schemas.TICK.names
    signed_df = expected_df.select(*fields, lit(1).alias("sign")).union(
        landed_df.select(*fields, lit(-1))
    )
    diff_df = signed_df.groupBy(*fields).agg(F.sum("sign").alias("missing"))
    mismatch = diff_df.where(col("missing") != 0).first()
    if mismatch:
        raise RuntimeError(
            f"the landed arrays do not read back as the polled ticks: {mismatch}"
        )
