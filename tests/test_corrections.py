"""Test the jobs that purge removed posts, apply incremental loads and rebuild history."""

import json

from moodtape.jobs import triggers
from moodtape.jobs.end_to_end import split_into_loads, land_notify_refresh
from moodtape.jobs.history import rebuild_history
from moodtape.jobs.hourly import fact_table, publish
from moodtape.jobs.purge import build_corrections_report, purge_removed_posts
from moodtape.operators.notifications import (
    build_notifications,
    get_notified_files,
    read_messages,
)
from moodtape.sources.working_copy import StagingTable
from tests.evening import read_stored_facts
from tests.rows import assert_rows, at, post, collect_sorted_rows, table, tick


def test_purge_deletes_removed_posts_and_recomputes_only_affected_hours(
    spark, rules, tmp_path
):
    duplicate = post("21:00", "gone", "bad")
    retained_posts = [
        post("20:00", "back", "[removed]"),
        post("20:05", "back", "good"),
        post("21:00", "kept", "good"),
        post("21:05", None, "[removed]"),
    ]
    removed_posts = [
        duplicate,
        duplicate,
        post("22:00", "gone", "bad"),
        post("2025-11-26 01:00", "gone", "[removed]"),
        post("20:00", "untagged", "[removed]", subreddit="other"),
    ]
    feed = table(spark, "posts", retained_posts + removed_posts)
    ticks = table(spark, "ticks", [tick(f"{hour}:00", 1.0) for hour in (20, 21, 22)])
    publish(feed, ticks, str(tmp_path), **rules)
    posts = StagingTable("posts", feed, str(tmp_path))
    facts = fact_table(spark, str(tmp_path))
    unaffected_files = set(tmp_path.glob("facts/*/*/*/hour=20/*"))

    purge = purge_removed_posts(posts, ticks, facts, **rules)
    report = build_corrections_report(
        posts.read(), facts.read(), purge, rules["tagger"]
    ).drop("coin", "ts_hour")
    assert collect_sorted_rows(report) == [
        (at("20:00"), 0, 2, 0.5, 0.5, "positive"),
        (at("21:00"), 2, 2, -0.25, 0.5, "positive"),
        (at("22:00"), 1, 0, -1.0, None, None),
    ]
    assert collect_sorted_rows(posts.read(), "object_key") == sorted(
        (row["object_key"],) for row in retained_posts
    )
    assert set(tmp_path.glob("facts/*/*/*/hour=20/*")) == unaffected_files

    paths_before = set(tmp_path.rglob("*"))
    rerun = purge_removed_posts(posts, ticks, facts, **rules)
    assert (
        rerun.hours == []
        and rerun.erased.isEmpty()
        and set(tmp_path.rglob("*")) == paths_before
    )


def test_rebuilt_history_uses_only_data_that_arrived_before_each_run(
    spark, rules, tmp_path
):
    posts = [
        post("21:01", "a", "good"),
        post("21:04", "b", "bad", arrived_at=at("21:10")),
        post("21:30", "c", "bad", arrived_at=at("2025-11-28 00:00")),
    ]
    ticks = [
        tick("21:00", 5.0, timestamp="2025-11-25T20:59:00", arrived_at=at("21:06")),
        tick("21:11", None),
        tick("21:20", 8.0),
        tick("21:01", 7.0, timestamp="2025-11-25T20:59:30", arrived_at=at("23:00")),
    ]
    s3_location = {
        "bucket": {"name": "zone"},
        "object": {"key": posts[0]["object_key"]},
    }
    messages = [{"body": json.dumps({"Records": [{"s3": s3_location}]})}]
    times = ["21:04:59", "21:05", "21:09", "21:10", "2025-11-27 09:00"]
    tables = (
        table(
            spark,
            "notifications",
            [(n, at(time), messages) for n, time in enumerate(times)],
        ),
        table(spark, "posts", posts),
        table(spark, "ticks", ticks),
    )
    for _ in range(2):
        history = rebuild_history(*tables, str(tmp_path), **rules)
        assert collect_sorted_rows(history.drop("coin", "ingest_hour")) == [
            (at("21:10"), 1, 5.0, 1, "positive", 1.0),
            (at("21:15"), 2, None, 1, "neutral", 0.0),
            (at("2025-11-27 09:05"), 2, 8.0, 2, "neutral", 0.0),
        ]


def test_notifications_round_trip_and_are_batched_by_hour(spark):
    keys = [
        f'raw/feed/é "/2025/11/25/{hour}/{n}' for hour in (21, 22) for n in range(3)
    ]
    landed_files = table(spark, "object_key string", [(key,) for key in keys])
    batches = build_notifications(landed_files, "zone", batch_size=2)
    assert batches.dtypes == table(spark, "notifications", []).dtypes
    notified_files = get_notified_files(read_messages(batches))
    assert collect_sorted_rows(notified_files, "object_key") == [(key,) for key in keys]
    assert collect_sorted_rows(notified_files.groupBy("batch_id").count(), "count") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_loads_are_idempotent_and_order_independent(spark, rules, tmp_path):
    zone = tmp_path / "zone"
    output = f"{tmp_path}/out"
    texts = {"21:05": "good", "21:55": "", "22:05": "bad"}
    submissions = [
        ("a", "", text, "Bitcoin", None, 1, 0, at(time)) for time, text in texts.items()
    ]
    payloads = [
        (n, at(f"{20 + n}:00"), f'{{"bitcoin": {{"usd": {n}}}}}') for n in (1, 2)
    ]
    polls = table(spark, "submissions", submissions), table(
        spark, "quote_payloads", payloads
    )
    loads = dict(zip(["early", "late"], split_into_loads(*polls, 2)))
    refreshed_hours = [
        land_notify_refresh(*loads[name], str(zone), output, name, **rules)
        for name in ("late", "early", "late")
    ]
    assert refreshed_hours == [[at("21:00"), at("22:00")], [at("21:00")], []]
    assert_rows(
        read_stored_facts(spark, output).drop("coin", "ts_hour"),
        [
            (at("21:00"), 1.0, 1, "positive", 0.5),
            (at("22:00"), 2.0, 1, "negative", -1.0),
        ],
    )
    notified_files = get_notified_files(
        read_messages(triggers.sent_notifications_table(spark, output).read())
    )
    landed_files = sorted(
        (str(file.relative_to(zone)),) for file in zone.glob("raw/**/*.gz")
    )
    assert collect_sorted_rows(notified_files, "object_key") == landed_files
    assert triggers.message_quarantine(spark, output).read().isEmpty()
