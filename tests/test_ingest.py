"""Tests for landing zone ingestion. The malformed payloads and message bodies are synthetic."""

import gzip
import json
from collections import defaultdict

import pytest

from moodtape import schemas
from moodtape.jobs import ingest, triggers
from moodtape.plans.ingest import land_posts_by_subreddit
from moodtape.sources.landing import LandingZone
from tests.awkward import generate_edge_case_tables
from tests.evening import stopping_before
from tests.rows import assert_rows, at, collect_sorted_rows, table

SUBMISSIONS = [
    ("a", "naïve ₿", "", "Bitcoin", 1764104400.5, 3, None, at("21:05")),
    ("b", None, None, "", None, None, None, at("22:05")),
]
PAYLOADS = [
    (1, at("21:00"), '{"ethereum": {"usd": null}, "bitcoin": {"usd": 2, "eur": 1.5}}'),
    (2, at("21:05"), "<html>"),
    (3, at("21:10"), '{"status": {"error_code": 429}}'),
    (4, at("21:15"), "{}"),
]


@pytest.fixture
def polls(spark):
    return table(spark, "submissions", SUBMISSIONS), table(
        spark, "quote_payloads", PAYLOADS
    )


def test_files_are_compact_gzip_json_with_nulls_and_unescaped_text(polls, tmp_path):
    ingest.land_polls(*polls, str(tmp_path))
    (file,) = tmp_path.glob("raw/reddit/cryptocurrency/2025/11/25/21/*")
    assert gzip.decompress(file.read_bytes()).decode() == (
        '{"id":"a","title":"naïve ₿","text":"","subreddit":"Bitcoin",'
        '"timestamp":"2025-11-25T21:00:00.500000+00:00","upvotes":3,"num_comments":null}\n'
    )


def test_duplicate_records_respect_records_per_file_limit(
    spark, polls, tmp_path, monkeypatch
):
    monkeypatch.setattr("moodtape.sources.landing.RECORDS_PER_FILE", 4)
    ingest.land_polls(
        table(spark, "submissions", SUBMISSIONS[:1] * 10), polls[1], str(tmp_path)
    )
    landed = tmp_path.glob("raw/reddit/**/*.gz")
    assert sorted(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in landed
    ) == [2, 4, 4]


def test_uses_requested_currency_and_quarantines_quotes_without_it(
    spark, polls, tmp_path
):
    ingest.land_polls(*polls, str(tmp_path), currency="eur")
    zone = LandingZone(spark, str(tmp_path))
    landed = zone.read("coingecko", schemas.TICK)
    assert collect_sorted_rows(landed, "source", "price_usd") == [
        ("coingecko/bitcoin", 1.5)
    ]
    assert collect_sorted_rows(
        zone.quarantined("quotes"), "poll_id", "member", "reason"
    ) == [
        (1, "ethereum", "no_such_currency"),
        (2, None, "unreadable_payload"),
        (3, "status", "no_such_currency"),
        (4, None, "no_quotes"),
    ]


def test_landing_is_append_only_and_named_loads_are_idempotent(spark, polls, tmp_path):
    def land(load_id):
        ingest.land_polls(*polls, str(tmp_path), load=load_id)
        return set(tmp_path.rglob("*.gz"))

    initial_files = land("monday")
    assert land("monday") == initial_files
    assert land(None) > initial_files
    assert LandingZone(spark, str(tmp_path)).read("reddit", schemas.POST).count() == 4
    with pytest.raises(ValueError, match="a load is named"):
        land("../elsewhere")


def test_load_interrupted_before_staged_marker_is_invisible_until_retried(
    spark, polls, tmp_path
):
    with stopping_before("staged"):
        ingest.land_polls(*polls, str(tmp_path), load="monday")
    assert not (tmp_path / "raw").exists()
    ingest.land_polls(*polls, str(tmp_path), load="monday")
    assert LandingZone(spark, str(tmp_path)).read("reddit", schemas.POST).count() == 2


def test_retry_commits_only_missing_files(spark, polls, tmp_path):
    with stopping_before("finished"):
        ingest.land_polls(*polls, str(tmp_path), load="monday")
    committed_file, pending_file = sorted(tmp_path.glob("raw/reddit/**/*.gz"))
    pending_file.rename(tmp_path / "_loads/monday.posts/files" / pending_file.name)
    stat_before = committed_file.stat()
    ingest.land_polls(*polls, str(tmp_path), load="monday")
    assert committed_file.stat() == stat_before
    landed = LandingZone(spark, str(tmp_path)).read("reddit", schemas.POST)
    assert collect_sorted_rows(landed, "id") == [("a",), ("b",)]


def test_unsafe_subreddit_names_map_to_visible_directories_inside_zone(spark, tmp_path):
    names = ["..", "../../x", "_hidden", "a=b", "50% ~*", "é", "a/b"]
    submissions = table(
        spark,
        "submissions",
        [{"subreddit": name, "polled_at": at("21:00")} for name in names],
    )
    report = ingest.land_by_subreddit(submissions, str(tmp_path))
    assert_rows(report.select("source"), [(f"reddit/{name}",) for name in names])
    assert len(list(tmp_path.glob("raw/reddit/*/2025/11/25/21/*.gz"))) == len(names)


def test_subreddit_partition_report_matches_input_aggregates(spark, awkward_dir):
    partitions = defaultdict(list)
    for row in generate_edge_case_tables()["submissions"]:
        if row["subreddit"]:
            hour = f"{row['polled_at']:%Y/%m/%d/%H}"
            partitions[f"reddit/{row['subreddit'].lower()}", hour].append(row)

    def compute_metrics(rows):
        votes = [row["score"] for row in rows if row["score"] is not None]
        return (
            len(rows),
            len({row["id"] for row in rows} - {None}),
            sum(votes) if votes else None,
        )

    report = land_posts_by_subreddit(spark, awkward_dir).drop("size_bytes")
    assert_rows(
        report, [(*key, *compute_metrics(rows)) for key, rows in partitions.items()]
    )


def test_quarantines_missing_subreddit_and_accepts_long_name(spark, tmp_path):
    long_subreddit_row = ("c", None, None, "ü" * 300, None, None, None, at("21:05"))
    submissions = table(spark, "submissions", [*SUBMISSIONS, long_subreddit_row])
    sizes = collect_sorted_rows(
        ingest.land_by_subreddit(submissions, str(tmp_path)), "size_bytes"
    )
    assert sizes == sorted((file.stat().st_size,) for file in tmp_path.rglob("*.gz"))
    assert len(sizes) == 2
    quarantined = LandingZone(spark, str(tmp_path)).quarantined("posts")
    assert collect_sorted_rows(quarantined, "id", "reason") == [("b", "no_subreddit")]


def test_poll_is_written_as_single_json_array(spark, polls, tmp_path):
    (poll,) = ingest.land_quote_batches(
        polls[1], str(tmp_path), compression="none"
    ).collect()
    (file,) = (tmp_path / poll.folder).iterdir()
    assert json.loads(file.read_text()) == [
        {"coin": "bitcoin", "price_usd": 2.0, "timestamp": "2025-11-25T21:00:00+00:00"},
        {
            "coin": "ethereum",
            "price_usd": None,
            "timestamp": "2025-11-25T21:00:00+00:00",
        },
    ]
    quarantined = LandingZone(spark, str(tmp_path)).quarantined("quotes")
    assert collect_sorted_rows(quarantined, "poll_id") == [(2,), (3,), (4,)]


def test_quote_batch_read_back_mismatch_raises(polls, tmp_path):
    ingest.land_quote_batches(polls[1], str(tmp_path), load="monday")
    with pytest.raises(RuntimeError, match="do not read back"):
        ingest.land_quote_batches(
            polls[1], str(tmp_path), currency="eur", load="monday"
        )


def test_requests_are_deduplicated_and_invalid_messages_are_quarantined(
    spark, tmp_path
):
    def make_body(*keys):
        entries = [
            {"s3": {"bucket": {"name": "zone"}, "object": {"key": key}}} for key in keys
        ]
        return json.dumps({"Records": entries})

    bodies = [
        "ping",
        '{"Event": "Test"}',
        make_body("raw/a/2025/11/25/21/1", "raw/a/manual/2", ""),
        make_body("raw/b/2025/11/25/21/3", "raw/a/2025/11/25/22/4"),
    ]
    messages = [{"message_id": f"m{i}", "body": body} for i, body in enumerate(bodies)]
    batches = table(spark, "notifications", [(7, at("22:30"), messages)])
    for _ in range(2):
        requests = triggers.request_recomputes(batches, str(tmp_path))
    assert collect_sorted_rows(
        requests, "job_name", "notification_count", "first_message_id"
    ) == [
        ("2025/11/25/21", 2, "m2"),
        ("2025/11/25/22", 1, "m3"),
    ]
    quarantined = triggers.message_quarantine(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        quarantined, "batch_id", "message_position", "reason"
    ) == [
        (7, 0, "unreadable_body"),
        (7, 2, "no_bucket_or_key"),
        (7, 2, "no_real_hour"),
    ]
