"""Streaming results must match batch results despite failures, retries and out-of-order data."""

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_position, col, lit, rand, unix_micros

from moodtape.jobs.hourly import object_quarantine, snapshot_store
from moodtape.jobs.ingest import land_archive
from moodtape.operators.word_lookup import MAX_INLINE_ENTRIES
from moodtape.plans import streams
from moodtape.sources.landing import LandingZone
from moodtape.streaming import dashboard, runtime, windows
from moodtape.streaming.hourly_refresh import follow_landing_zone, start_hourly_refresh
from moodtape.streaming.replay import replay
from tests.awkward import generate_edge_case_tables, write_tables
from tests.evening import (
    FACTS,
    POSTS,
    TICKS,
    stopping_before,
    read_stored_facts,
    upload,
    upload_records,
)
from tests.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    post,
    collect_sorted_rows,
    snapshot,
    table,
    tick,
)
from tests.stated import REFERENCE_SQL

STREAMS = [query for query in REFERENCE_SQL if query.__module__ == streams.__name__]
ORDER_DEPENDENT_STREAMS = [
    streams.stream_distinct_posts,
    streams.stream_sentiment_flip_alerts,
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture
def crashes(monkeypatch):
    """Fail each micro-batch once after its writes so that it is reprocessed on restart."""
    original_start = runtime.start
    failed_batch_ids = []

    def start_with_retry(stream, root, process_batch, *options):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            failed_batch_ids.append(batch_id)
            raise InterruptedError("made-up crash")

        try:
            original_start(stream, root, process_then_fail, *options).awaitTermination()
        except StreamingQueryException as exc:
            assert "made-up crash" in str(exc)
        return original_start(stream, root, process_batch, *options)

    monkeypatch.setattr(runtime, "start", start_with_retry)
    return failed_batch_ids


@pytest.mark.parametrize("query", STREAMS, ids=name_of)
def test_micro_batch_retry_is_idempotent(spark, awkward_dir, crashes, query):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)
    assert crashes == [0, 1, 2]


@pytest.mark.parametrize(
    "query", [q for q in STREAMS if q not in ORDER_DEPENDENT_STREAMS], ids=name_of
)
def test_handles_out_of_order_rows_and_duplicates(
    spark, awkward_dir, monkeypatch, query
):
    def replay_in_random_order(start, feeds, _):
        randomized_feeds = [
            feed.withColumn("lot", rand(seed)) for seed, feed in enumerate(feeds)
        ]
        replay(start, randomized_feeds, col("lot"), deliveries=4)

    monkeypatch.setattr(streams, "replay", replay_in_random_order)
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


@pytest.mark.parametrize("layout", ["lines", "objects"])
def test_late_file_refreshes_only_its_hour_partition(spark, rules, tmp_path, layout):
    zone, output = tmp_path / "zone", tmp_path / "out"

    def land_and_process(posts, ticks):
        if layout == "objects":
            upload_records(zone, posts + ticks)
        else:
            land_archive(
                table(spark, "posts", posts), table(spark, "ticks", ticks), str(zone)
            )
        options = {"max_files": 6, "interval_seconds": None}
        follow_landing_zone(
            spark, str(zone), str(output), **options, **rules
        ).awaitTermination()

    land_and_process(POSTS, [])
    assert read_stored_facts(spark, output).isEmpty()
    land_and_process([], TICKS)
    assert_rows(read_stored_facts(spark, output), FACTS)
    unaffected_files = set(output.glob("facts/*/*/*/hour=21/*"))
    published = set(collect_sorted_rows(snapshot_store(spark, str(output)).read()))

    land_and_process([], [tick("22:30", 80.0)])
    updated_fact = ("bitcoin", at("22:00"), at("22:00"), 85.0, 2, "negative", -1.0)
    assert_rows(read_stored_facts(spark, output), [*FACTS[:-1], updated_fact])
    assert set(output.glob("facts/*/*/*/hour=21/*")) == unaffected_files
    (new_snapshot,) = (
        set(collect_sorted_rows(snapshot_store(spark, str(output)).read())) ^ published
    )
    assert new_snapshot[2:] == updated_fact[3:]


def test_retried_ingest_is_processed_exactly_once(spark, rules, tmp_path):
    zone = f"{tmp_path}/zone"
    output = f"{tmp_path}/out"
    feeds = table(spark, "posts", POSTS), table(spark, "ticks", TICKS)

    def run_stream():
        follow_landing_zone(
            spark, zone, output, interval_seconds=None, **rules
        ).awaitTermination()

    with stopping_before("finished"):
        land_archive(*feeds, zone, "monday")
    (pending_file,) = tmp_path.glob("zone/raw/reddit/*/*/*/*/22/*")
    pending_file.rename(f"{zone}/_loads/monday.posts/files/{pending_file.name}")
    run_stream()
    assert_rows(read_stored_facts(spark, output), FACTS[:-1])
    land_archive(*feeds, zone, "monday")
    run_stream()
    assert_rows(read_stored_facts(spark, output), FACTS)


def test_stream_reads_files_regardless_of_age(spark, tmp_path):
    folder = tmp_path / "raw/feed/2025/11/25/21"
    batch_counts = []
    folder.mkdir(parents=True)
    readers = {
        "zone": LandingZone(spark, str(tmp_path)).stream("feed"),
        "inbox": runtime.read_parquet_stream(
            spark, f"{tmp_path}/inbox/*", spark.range(0).schema
        ),
    }
    for age_days in (0, 30, 20_000):
        upload(folder, f"{age_days}.json", "{}")
        spark.range(1).coalesce(1).write.parquet(f"{tmp_path}/inbox/{age_days}")
        for file in (
            folder / f"{age_days}.json",
            *tmp_path.glob(f"inbox/{age_days}/*"),
        ):
            os.utime(file, (0, time.time() - age_days * 86_400))
        for name, stream in readers.items():
            root = f"{tmp_path}/out/{name}"
            runtime.start(
                stream,
                root,
                lambda batch_df, _: batch_counts.append(batch_df.count()),
                None,
            ).awaitTermination()
    assert batch_counts == [1] * 6


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_hourly_refresh,
        streams.stream_sliding_sentiment,
        streams.stream_sentiment_price_windows,
    ],
    ids=name_of,
)
def test_supports_lexicon_above_inline_limit(spark, tmp_path, monkeypatch, query):
    monkeypatch.setattr(streams, "replay", partial(replay, deliveries=1))
    tables = generate_edge_case_tables()
    filler = [
        {"word": f"word{n}", "weight": 1.0} for n in range(MAX_INLINE_ENTRIES + 1)
    ]
    folder = write_tables(tmp_path, tables | {"lexicon": [*filler, *tables["lexicon"]]})
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)


def test_multi_hour_batch_writes_one_snapshot_per_hour_even_on_retry(
    spark, rules, crashes, tmp_path
):
    arrival = {"arrived_at": at("23:45:07.5")}
    posts = table(
        spark, "posts", [post(hour, **arrival) for hour in ("21:00", "22:00")]
    )
    ticks = table(
        spark, "ticks", [tick("21:00", 1.0, **arrival), tick("22:00", 2.0, **arrival)]
    )
    job = partial(start_hourly_refresh, root=str(tmp_path), **rules)
    replay(job, [posts, ticks], unix_micros("arrived_at"), deliveries=2)
    snapshots = collect_sorted_rows(
        snapshot_store(spark, str(tmp_path)).read(), "current_ts", "price_usd"
    )
    assert [(ts[:19], price) for ts, price in snapshots] == [
        ("2025-11-25T23:45:07", 1.0),
        ("2025-11-25T23:45:07", 2.0),
    ]
    assert crashes == [0]


def test_landing_zone_stream_quarantines_corrupt_objects(spark, rules, tmp_path):
    zone = tmp_path / "zone"
    output = f"{tmp_path}/out"
    upload_records(zone, POSTS + TICKS)
    # Simulate an HTML error page in place of a tick payload.
    key = "raw/coingecko/bitcoin/2025/11/25/21/page.json"
    upload(zone, key, "<html>busy</html>")
    follow_landing_zone(
        spark, str(zone), output, interval_seconds=None, **rules
    ).awaitTermination()
    assert_rows(read_stored_facts(spark, output), FACTS)
    quarantined = object_quarantine(spark, output).read()
    assert_rows(quarantined, [(key, 1, "malformed_record", "<html>busy</html>")])


def test_superseded_score_does_not_affect_live_metrics(spark, tmp_path):
    writes = [
        snapshot("20:00", 1, 0.1, write_id=1),
        snapshot("21:00", 9, 1e17, write_id=2),
        snapshot("21:00", 2, 0.3, write_id=4),
        snapshot("21:00", 7, 0.9, write_id=3),
    ]
    metrics = dashboard.LiveMetrics(spark, str(tmp_path))
    arrival_order = array_position(lit([1, 2, 4, 3]), col("write_id"))
    replay(
        metrics.start,
        [table(spark, "snapshot_writes", writes)],
        arrival_order,
        deliveries=4,
    )
    assert collect_sorted_rows(metrics.read()) == [
        ("bitcoin", 2, at("21:00"), 2.0, None, 0.2)
    ]


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    job = partial(windows.start_quote_prices, root=str(tmp_path))
    payloads = table(
        spark, "quote_payloads", [(1, at("21:00"), '{"bitcoin": {"usd": 1}}')]
    )
    replay(job, [payloads], col("poll_id"), deliveries=2)
    (tmp_path / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        replay(job, [payloads], col("poll_id"), deliveries=2)


def test_sliding_window_watermark_drops_late_rows(spark, rules, tmp_path):
    rows = [post("10:00"), post("20:00"), post("10:05", arrived_at=at("23:00"))]
    options = {"length": "15 minutes", "close_after": "2 hours"}
    job = partial(
        windows.start_sliding_sentiment, root=str(tmp_path), **options, **rules
    )
    replay(job, [table(spark, "posts", rows)], unix_micros("arrived_at"))
    result = windows.sliding_sentiment(spark, str(tmp_path))
    counts = collect_sorted_rows(result, "window_start", "observation_count")
    assert counts == [(at("10:00"), 1), (at("20:00"), 1)]
