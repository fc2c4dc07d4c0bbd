import gzip
import json

import pytest
from pyspark.sql.functions import lit

from moodtape import schemas
from moodtape.jobs import end_to_end, late_hours, triggers
from moodtape.jobs.compaction import compact_objects
from moodtape.jobs.hourly import (
    damage_report,
    object_quarantine,
    publish,
    run_hour_range,
    process_raw_objects,
    snapshot_store,
)
from moodtape.jobs.ingest import land_archive, land_polls
from moodtape.operators import hourly
from moodtape.operators.tagging import CoinTagger
from moodtape.plans.hourly_sql import FIGURES_OF_POLLS
from moodtape.plans.inputs import Inputs
from moodtape.sources.facts import FactTable
from moodtape.sources.landing import LandingZone
from moodtape.sources.objects import parse_objects, ticks_with_corrupt_rows
from moodtape.sources.snapshots import SnapshotStore
from tests.evening import FACTS, POSTS, TICKS, read_stored_facts, upload, upload_records
from tests.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_sorted_rows,
    snapshot,
    table,
    tick,
)


@pytest.fixture(scope="module")
def feeds(spark):
    return table(spark, "posts", POSTS), table(spark, "ticks", TICKS)


@pytest.fixture(scope="module")
def landing(feeds, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("landing"))
    land_archive(*feeds, root)
    return root


def make_notifications(spark, batch_id: int, keys: list[str]):
    s3_entities = [{"bucket": {"name": "zone"}, "object": {"key": key}} for key in keys]
    messages = [
        {"body": json.dumps({"Records": [{"s3": entity}]})} for entity in s3_entities
    ]
    return table(spark, "notifications", [(batch_id, at("23:00"), messages)])


def test_hourly_runs_are_idempotent_and_order_independent(
    spark, landing, rules, tmp_path
):
    for hours in (["22:00"], ["21:00"], ["23:00"], ["20:00", "23:30"]):
        run_hour_range(spark, landing, str(tmp_path), *map(at, hours), **rules)
        if hours != ["22:00"]:
            assert_rows(read_stored_facts(spark, tmp_path), FACTS)
    snapshots = snapshot_store(spark, str(tmp_path)).read()
    assert collect_sorted_rows(snapshots, "coin", "current_ts", "price_usd") == [
        ("bitcoin", "2025-11-25T22:00:00.000000", 101.0),
        ("bitcoin", "2025-11-25T23:00:00.000000", 90.0),
        ("dogecoin", "2025-11-25T22:00:00.000000", 0.5),
        ("ethereum", "2025-11-25T22:00:00.000000", 10.0),
    ]


def test_rerun_with_no_facts_clears_only_its_own_partition(
    spark, landing, rules, tmp_path
):
    run_hour_range(spark, landing, str(tmp_path), at("21:00"), at("22:00"), **rules)
    no_coin_rules = rules | {"tagger": CoinTagger(table(spark, "coins", []))}
    run_hour_range(spark, landing, str(tmp_path), at("21:00"), **no_coin_rules)
    assert_rows(read_stored_facts(spark, tmp_path), FACTS[-1:])


@pytest.mark.parametrize("layout", ["lines", "objects"])
def test_rerun_preserves_facts_for_hours_with_expired_files(
    spark, landing, rules, tmp_path, layout
):
    zone = tmp_path / "zone"
    output = f"{tmp_path}/out"
    posts, ticks = POSTS[-2:], TICKS[-1:]
    if layout == "objects":
        upload_records(zone, posts + ticks)
    else:
        land_archive(
            table(spark, "posts", posts), table(spark, "ticks", ticks), str(zone)
        )
    for root in (landing, str(zone)):
        run_hour_range(spark, root, output, at("21:00"), at("23:00"), **rules)
    assert_rows(read_stored_facts(spark, output), FACTS)


def test_deduplication_counts_each_post_once_per_hour(feeds, rules):
    hourly_df = hourly.deduplicated_hourly_sentiment(feeds[0], **rules)
    assert collect_sorted_rows(hourly_df)[0] == (
        "bitcoin",
        at("21:00"),
        3,
        1,
        1,
        0.0,
        "neutral",
    )


def test_post_timestamp_column_is_required_but_nullable(spark, feeds, rules, tmp_path):
    posts, ticks = feeds

    def land_and_run(zone_name, landed_posts):
        land_archive(landed_posts, ticks, f"{tmp_path}/{zone_name}")
        run_hour_range(
            spark, f"{tmp_path}/{zone_name}", f"{tmp_path}/out", at("21:00"), **rules
        )

    with pytest.raises(schemas.SchemaError, match="timestamp or a created_utc"):
        land_and_run("timeless", posts.drop("timestamp"))
    land_and_run(
        "archived",
        posts.drop("timestamp").withColumn("created_utc", lit(None).cast("double")),
    )
    assert_rows(read_stored_facts(spark, tmp_path / "out"), FACTS[:-1])


def test_missing_landing_root_raises(spark, rules, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing zone"):
        run_hour_range(
            spark, f"{tmp_path}/nowhere", str(tmp_path), at("21:00"), **rules
        )
    with pytest.raises(FileNotFoundError, match="no landing zone"):
        LandingZone(spark, f"{tmp_path}/nowhere").objects()


def test_reads_single_record_files_and_quarantines_corrupt_ones(spark, rules, tmp_path):
    zone = tmp_path / "a zone [1]"
    output = str(tmp_path / "out")
    upload_records(zone, POSTS + TICKS)
    # Synthetic corrupt files.
    corrupt_files = {
        "raw/coingecko/bitcoin/2025/11/25/21/cut.json.gz": gzip.compress(
            b'{"coin": "x"}'
        )[:-9],
        "raw/reddit/cryptocurrency/2025/11/25/21/page.json": "<html>busy</html>",
    }
    for key, body in corrupt_files.items():
        upload(zone, key, body)
    for _ in range(2):
        run_hour_range(spark, str(zone), output, at("00:00"), at("23:00"), **rules)
    assert_rows(read_stored_facts(spark, output), FACTS)
    quarantined = collect_sorted_rows(
        object_quarantine(spark, output).read(), "object_key", "reason"
    )
    assert quarantined == list(
        zip(corrupt_files, ["unreadable_file", "malformed_record"])
    )


def test_landed_polls_are_recomputed_and_compacted_by_actual_object_key(
    spark, rules, tmp_path
):
    zone = tmp_path / "a zone [1] 50%"
    output = f"{tmp_path}/out"
    submissions = [
        ("a", "", "good", "Bitcoin", None, 1, 0, at(time))
        for time in ("21:05", "22:05")
    ]
    payloads = [
        (n, at(f"{20 + n}:00"), f'{{"bitcoin": {{"usd": {n}}}}}') for n in (1, 2)
    ]
    polls = table(spark, "submissions", submissions), table(
        spark, "quote_payloads", payloads
    )
    land_polls(*polls, str(zone))
    keys = sorted(str(file.relative_to(zone)) for file in zone.glob("raw/**/*.gz"))

    triggers.request_recomputes(make_notifications(spark, 1, keys), output)
    processed_hours = triggers.process_pending_requests(
        spark, output, str(zone), output, **rules
    )
    assert processed_hours == [at("21:00"), at("22:00")]
    facts = [
        ("bitcoin", hour, hour, float(n), 1, "positive", 1.0) for n, hour, _ in payloads
    ]
    assert_rows(read_stored_facts(spark, output), facts)
    archived = compact_objects(
        LandingZone(spark, str(zone)).objects(), f"{tmp_path}/archive"
    )
    assert (
        collect_sorted_rows(archived, "first_key") == [(key,) for key in keys]
        and len(keys) == 4
    )


def test_quarantines_malformed_lines_and_truncated_files_in_mixed_layout(
    spark, rules, tmp_path
):
    zone = tmp_path / "zone"
    output = f"{tmp_path}/out"
    land_archive(
        table(spark, "posts", POSTS[:5]), table(spark, "ticks", TICKS[2:]), str(zone)
    )
    upload_records(zone, POSTS[5:])
    first_tick, second_tick = (
        json.dumps({name: row[name] for name in schemas.TICK.names})
        for row in TICKS[:2]
    )
    # Synthetic corrupt files.
    prefix = "raw/coingecko/bitcoin/2025/11/25/21"
    upload(zone, f"{prefix}/a.jsonl.gz", f"<html>\n{first_tick}\n</html>\n")
    upload(zone, f"{prefix}/b.json", f"{second_tick}\r\n\r\n{first_tick[:9]}")
    upload(
        zone,
        f"{prefix}/c.jsonl.gz",
        gzip.compress(f"{first_tick}\n".encode() * 9, 0)[:-20],
    )
    run_hour_range(spark, str(zone), output, at("21:00"), at("23:00"), **rules)
    assert_rows(read_stored_facts(spark, output), FACTS)
    assert collect_sorted_rows(object_quarantine(spark, output).read()) == [
        (f"{prefix}/a.jsonl.gz", 1, "malformed_record", "<html>"),
        (f"{prefix}/a.jsonl.gz", 3, "malformed_record", "</html>"),
        (f"{prefix}/b.json", 3, "malformed_record", first_tick[:9]),
        (f"{prefix}/c.jsonl.gz", 0, "unreadable_file", None),
    ]


def test_malformed_first_line_is_reported_once_without_dropping_others(
    spark, rules, tmp_path
):
    zone = tmp_path / "zone"
    output = f"{tmp_path}/out"
    prefix = "raw/coingecko/a/2025/11/25/21"
    # Synthetic corrupt files.
    upload(
        zone,
        f"{prefix}/a.json.gz",
        'oops\n{"price_usd": "x"}\noops\n[]\n \n[{}, {}]\n[{}, 1]',
    )
    upload(zone, f"{prefix}/b.json.gz", gzip.compress(b"{}")[:10])
    for _ in range(2):
        run_hour_range(spark, str(zone), output, at("21:00"), **rules)
    report = damage_report(spark, output)
    assert collect_sorted_rows(report, "line_number", "reason", "corrupt_record") == [
        (0, "unreadable_file", None),
        (1, "malformed_record", "oops"),
        (3, "malformed_record", "oops"),
        (7, "malformed_record", "[{}, 1]"),
    ]
    partition_counts = set(
        collect_sorted_rows(report, "source", "ingest_hour", "kept_records")
    )
    assert partition_counts == {("coingecko/a", at("21:00"), 3)}


def test_unusable_files_and_posts_without_timestamps_preserve_facts(
    spark, landing, rules, tmp_path
):
    run_hour_range(spark, landing, str(tmp_path), at("21:00"), at("22:00"), **rules)
    # Synthetic files: one corrupt, one empty, and one post without a timestamp.
    bodies = {"21": "<html>", "22": "", "05": '{"text": "good"}'}
    rows = [
        (f"raw/reddit/cryptocurrency/2025/11/25/{hour}/x", None, body)
        for hour, body in bodies.items()
    ]
    process_raw_objects(table(spark, "raw_objects", rows), str(tmp_path), **rules)
    assert_rows(read_stored_facts(spark, tmp_path), FACTS)


def test_reads_one_hour_of_prices_across_coin_partitions(spark, tmp_path):
    upload(
        tmp_path,
        "raw/coingecko/a/2025/11/25/21/1.json.gz",
        '{"coin": "é", "price_usd": 1}',
    )
    upload(
        tmp_path,
        "raw/coingecko/b/2025/11/25/21/2.json",
        '[{"coin": "b"},\n{"price_usd": "x"}]',
    )
    upload(tmp_path, "raw/coingecko/b/2025/11/25/22/3.json", '{"coin": "later"}')
    # Synthetic truncated file.
    upload(tmp_path, "raw/coingecko/b/2025/11/25/21/4.json", '[{"coin": "b"},')

    def read_ticks(hour):
        objects = LandingZone(spark, str(tmp_path)).documents("coingecko", [at(hour)])
        return ticks_with_corrupt_rows(
            parse_objects(objects, schemas.TICK, "coingecko")
        )

    assert collect_sorted_rows(
        read_ticks("21:00"), "coin", "price_usd", "corrupt_record"
    ) == [
        (None, None, None),
        (None, None, '[{"coin": "b"},'),
        ("b", None, None),
        ("é", 1.0, None),
    ]
    assert (
        read_ticks("05:00").isEmpty()
        and read_ticks("05:00").dtypes == read_ticks("21:00").dtypes
    )


def test_publish_preserves_history_and_is_idempotent(spark, feeds, rules, tmp_path):
    store = snapshot_store(spark, str(tmp_path))
    store.put(table(spark, "snapshots", [snapshot("10:00", "n/a", current_ts="junk")]))
    publish(*feeds, str(tmp_path), **rules)
    initial_rows = collect_sorted_rows(store.read())
    publish(*feeds, str(tmp_path), **rules)
    assert collect_sorted_rows(store.read()) == initial_rows and len(initial_rows) == 5

    late_ticks = table(spark, "ticks", [tick("22:30", 80.0, arrived_at=at("23:45"))])
    put_result = publish(feeds[0], feeds[1].union(late_ticks), str(tmp_path), **rules)
    inserted = store.outcomes(put_result).where("outcome = 'inserted'")
    assert collect_sorted_rows(inserted, "current_ts", "price_usd") == [
        ("2025-11-25T23:45:00.000000", "85.0")
    ]


def test_only_hours_with_new_arrivals_are_recomputed(spark, feeds, rules, tmp_path):
    def refresh(ticks):
        return late_hours.refresh_changed_hours(feeds[0], ticks, str(tmp_path), **rules)

    assert len(refresh(feeds[1]).hours) == 3
    unchanged_files = set(tmp_path.glob("facts/*/*/*/hour=21/*"))
    late_ticks = table(
        spark, "ticks", [tick("22:30", 80.0, arrived_at=at("2025-11-27 01:00"))]
    )
    second_run = refresh(feeds[1].union(late_ticks))
    report = late_hours.build_restatement_report(
        read_stored_facts(spark, tmp_path), second_run
    ).where("recomputed")
    assert second_run.hours == [at("22:00")]
    assert collect_sorted_rows(report, "price_usd", "old_price_sample_count") == [
        (85.0, 1)
    ]
    assert set(tmp_path.glob("facts/*/*/*/hour=21/*")) == unchanged_files
    assert refresh(feeds[1].union(late_ticks)).hours == []


def test_refresh_picks_up_records_from_lagging_feed(spark, feeds, rules, tmp_path):
    posts, ticks = feeds
    late_hours.refresh_changed_hours(
        posts, ticks.where(ticks.ingest_ts < at("22:00")), str(tmp_path), **rules
    )
    assert late_hours.refresh_changed_hours(
        posts, ticks, str(tmp_path), **rules
    ).hours == [at("22:00")]
    assert_rows(read_stored_facts(spark, tmp_path), FACTS)


def test_each_recompute_request_is_processed_once(spark, landing, rules, tmp_path):
    requests_dir = f"{tmp_path}/requests"
    output = f"{tmp_path}/out"

    def notify(batch_id: int, rows: list[dict]) -> None:
        batch = make_notifications(spark, batch_id, [row["object_key"] for row in rows])
        triggers.request_recomputes(batch, requests_dir)

    def process_pending(root=landing):
        return triggers.process_pending_requests(
            spark, requests_dir, root, output, **rules
        )

    assert process_pending() == []
    notify(1, POSTS[:2])
    notify(2, POSTS[2:4])
    with pytest.raises(FileNotFoundError):
        process_pending(f"{tmp_path}/nowhere")
    assert process_pending() == [at("21:00")]
    notify(1, POSTS[:2])
    notify(3, POSTS[8:9])
    assert process_pending() == [at("22:00")]
    assert process_pending() == []
    assert_rows(read_stored_facts(spark, output), FACTS)


def test_pipeline_recovers_from_interruption_after_each_stage(
    spark, data_root, tmp_path, monkeypatch
):
    data = Inputs(spark, f"{data_root}/sf0.001")
    polls = data.table("submissions"), data.table("quote_payloads")
    rules = {"tagger": data.tagger(), "scorer": data.scorer()}

    def run():
        return end_to_end.run_poll_pipeline(
            *polls, f"{tmp_path}/raw", f"{tmp_path}/out", "first", **rules
        )

    def interrupt_after(stage):
        def wrapper(*args, **kwargs):
            stage(*args, **kwargs)
            raise InterruptedError

        return wrapper

    stages = [
        (LandingZone, "land"),
        (FactTable, "replace_hours"),
        (SnapshotStore, "put"),
    ]
    for cls, method_name in stages:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cls, method_name, interrupt_after(getattr(cls, method_name)))
            run()
    assert_matches_sql(
        run().drop("latest_sample_count"), FIGURES_OF_POLLS, data.data_dir
    )
