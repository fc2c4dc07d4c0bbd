"""Tests for the dashboard and upvote report against hand-computed results."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from moodtape.jobs.dashboard import refresh_dashboard
from moodtape.jobs.upvote_report import (
    UpvoteReportError,
    dataset_status_table,
    read_summaries,
    run_upvote_report,
    write_upvote_reports,
)
from moodtape.operators import dashboard, upvotes
from moodtape.schemas import SchemaError
from moodtape.sources.exports import parse_export_records, read_export_folder
from moodtape.sources.snapshots import SnapshotStore
from tests.rows import assert_rows, at, collect_sorted_rows, snapshot, table

SNAPSHOTS = [
    snapshot("18:00", 100, 0.5, sentiment_label="positive"),
    snapshot("19:00", 110, -0.25, " Bitcoin ", sentiment_label="negative"),
    snapshot("20:00", 120, 0.5, sentiment_label="positive"),
    snapshot("21:00", 130, 0.75, sentiment_label="positive"),
    snapshot("22:00", "abc", 0.0),
    snapshot("23:00", 999, 1.0, current_ts="junk"),
    snapshot("20:00", 1234.5, 0.0, "a_coin", sentiment_label="neutral"),
    snapshot("21:00", 1234.5, 0.5, "a_coin", sentiment_label="POSITIVE"),
]


@pytest.fixture(scope="module")
def store(spark):
    return table(spark, "snapshots", SNAPSHOTS)


def test_refresh_writes_all_panels_and_overwrites_previous_output(
    spark, store, tmp_path
):
    source = f"{tmp_path}/store"
    output = f"{tmp_path}/panels"
    SnapshotStore(spark, source).put(store)
    panels = refresh_dashboard(spark, source, output)
    columns = [
        "coin_display",
        "snapshot_count",
        "avg_sentiment",
        "price_text",
        "correlation_text",
    ]
    assert collect_sorted_rows(panels["figures"], *columns) == [
        ("A Coin", 2, 0.25, "1,234.50", "Insufficient data"),
        ("Bitcoin", 5, 0.3, "Unavailable", "0.45"),
    ]
    assert collect_sorted_rows(panels["menu"], "menu_position", "coin_key") == [
        (1, "bitcoin"),
        (2, "a_coin"),
    ]
    assert collect_sorted_rows(panels["time_range"]) == [(at("18:00"), at("22:00"))]
    top_highlights = panels["highlights"].where("coin_key = 'bitcoin' AND rank <= 2")
    assert [
        ts.hour for *_, ts in collect_sorted_rows(top_highlights, "side", "rank", "ts")
    ] == [21, 18, 19, 22]
    assert [panels[name].count() for name in ("series", "distribution", "recent")] == [
        13,
        4,
        7,
    ]

    refresh_dashboard(spark, source, output, at("18:00"), at("19:00"))
    row_counts = {
        name: spark.read.parquet(f"{output}/{name}").count() for name in panels
    }
    assert list(row_counts.values()) == [1, 2, 1, 4, 2, 4, 2]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/time_range")) == [
        (at("18:00"), at("22:00"))
    ]


@pytest.mark.parametrize(
    ("start", "end", "count"), [("19:00", "18:00", 2), ("01:00", "02:00", 0)]
)
def test_time_filtered_dashboard_lists_all_coins(
    spark, store, tmp_path, start, end, count
):
    store.write.parquet(f"{tmp_path}/store")
    panels = refresh_dashboard(
        spark, f"{tmp_path}/store", f"{tmp_path}/out", at(start), at(end)
    )
    menu_metrics = dashboard.join_menu_metrics(panels["menu"], panels["figures"])
    bounds = at("18:00"), at("22:00")
    assert collect_sorted_rows(
        menu_metrics, "menu_position", "range_start", "range_end", "snapshot_count"
    ) == [
        (1, *bounds, count),
        (2, *bounds, 0),
    ]
    assert collect_sorted_rows(
        menu_metrics.where("coin_key = 'a_coin'"), "latest_ts", "correlation"
    ) == [(None, None)]


def test_refresh_rejects_blank_path_and_missing_columns(spark, store, tmp_path):
    with pytest.raises(ValueError, match="blank"):
        refresh_dashboard(spark, " ", str(tmp_path))
    store.drop("price_usd", "coin").write.parquet(f"{tmp_path}/store")
    with pytest.raises(SchemaError, match="coin, price_usd"):
        refresh_dashboard(spark, f"{tmp_path}/store", str(tmp_path))


def test_normalize_accepts_timestamp_column_and_missing_sample_count(store):
    variant = store.drop("price_sample_count").withColumn("timestamp", lit(at("05:00")))
    history = dashboard.normalize_snapshots(variant)
    assert collect_sorted_rows(history, "ts", "price_sample_count") == [
        (at("05:00"), None)
    ] * len(SNAPSHOTS)


def test_select_range_swaps_reversed_bounds_and_limits_after_filtering(store):
    def get_prices(coin, **options):
        selection = dashboard.select_range(
            store, coin, at("21:00"), at("19:00"), **options
        )
        return collect_sorted_rows(selection, "position", "price_usd")

    assert get_prices("bitcoin") == [(1, 110.0), (2, 120.0), (3, 130.0)]
    assert get_prices("bitcoin", limit=2) == [(1, 120.0), (2, 130.0)]
    assert get_prices("unknown") == []
    with pytest.raises(ValueError, match="must be positive"):
        get_prices("bitcoin", limit=0)


def test_range_filter_handles_utc_offsets_across_date_boundaries(spark):
    timestamps = [
        "2025-11-24T13:00:00-11:00",
        "2025-11-26 12:59:59+13:00",
        "2025-11-26T00:00:00",
    ]
    store = table(
        spark, "snapshots", [snapshot("00:00", current_ts=ts) for ts in timestamps]
    )
    one_day = dashboard.filter_history_between(store, at("00:00"), at("23:59:59"))
    assert collect_sorted_rows(one_day, "ts") == [(at("00:00"),), (at("23:59:59"),)]
    assert (
        dashboard.filter_history_between(store, datetime.min, datetime.max).count() == 3
    )
    with_timestamp = store.withColumn("timestamp", lit(at("2020-01-01 00:00")))
    assert (
        dashboard.filter_history_between(
            with_timestamp, None, at("2021-01-01 00:00")
        ).count()
        == 3
    )


def test_refresh_with_limit_keeps_latest_snapshots_per_coin(spark, store, tmp_path):
    SnapshotStore(spark, f"{tmp_path}/store").create(store)
    panels = refresh_dashboard(
        spark, f"{tmp_path}/store", f"{tmp_path}/panels", limit=3
    )
    actual = collect_sorted_rows(
        panels["figures"], "coin_key", "snapshot_count", "latest_ts"
    )
    assert actual == [("a_coin", 2, at("21:00")), ("bitcoin", 3, at("22:00"))]


def test_time_bounds_default_to_last_week_without_valid_timestamps(store):
    history = dashboard.normalize_snapshots(store.where("current_ts = 'junk'"))
    bounds = dashboard.time_bounds(history, now=at("12:00"))
    assert collect_sorted_rows(bounds) == [(at("2025-11-18 12:00"), at("12:00"))]


def test_fractional_votes_are_valid_but_not_bucketed(spark):
    votes = [0, 1, 10, 11, 100, 101, 0.5, 10.5, -1, None, math.nan]
    posts = table(
        spark, "upvote_ratio double, score double", [(1.0, vote) for vote in votes]
    )
    assert_rows(
        upvotes.compute_upvote_metrics(posts),
        [("score", 11, 8, 29.25, 101.0, 0.0, 1, 2, 2, 1)],
    )
    with pytest.raises(SchemaError, match="upvotes, ups, score, upvote_ratio"):
        upvotes.compute_upvote_metrics(spark.range(1))


@pytest.fixture
def exports(tmp_path):
    contents = {
        "daily/1.txt": json.dumps(
            [{"upvotes": 0}, {"upvotes": 7}, {"upvotes": 101}], indent=2
        ),
        "daily/2.txt": '[{"upvotes": ',
        "sheet/1.json": 'title,ups\n"a, ""b""",4\n',
        "titles/1.txt": "title\nhello\n",
        "hidden/1.txt": '{"upvotes": -1}',
    }
    # All files are synthetic; the second is intentionally truncated.
    for name, content in contents.items():
        (tmp_path / "exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / name).write_text(content)
    return str(tmp_path / "exports")


def test_valid_datasets_write_one_file_per_report_and_invalid_ones_raise(
    spark, exports, tmp_path
):
    for _ in range(2):
        with pytest.raises(
            UpvoteReportError, match="'hidden' has no vote.*'titles' has none"
        ):
            run_upvote_report(spark, exports, f"{tmp_path}/out")

    def read_report(name):
        (file,) = tmp_path.glob(f"out/{name}/dataset=daily/*.csv")
        return file.read_text().splitlines()

    assert read_report("summary") == [
        "metric,value",
        "average_upvotes,36.00",
        "total_posts,4",
        "posts_with_valid_upvotes,3",
        "upvote_column_used,upvotes",
    ]
    assert read_report("detailed_stats")[1:] == ["36.0,3,101.0,0.0"]
    assert read_report("upvote_distribution")[1:] == ["1,1,0,1"]
    partitions = {folder.name for folder in tmp_path.glob("out/*/dataset=*")}
    assert partitions == {"dataset=daily", "dataset=sheet"}


def test_failed_dataset_drops_stale_summary_and_all_failures_are_recorded(
    spark, tmp_path
):
    def write_reports(votes: dict[str, int]) -> None:
        rows = [
            (f"{name}/1", name, f'{{"upvotes": {vote}}}')
            for name, vote in votes.items()
        ]
        write_upvote_reports(
            table(spark, "export_files", rows), str(tmp_path), strict=True
        )

    write_reports({"stays": 1, "turns": 2})
    with pytest.raises(UpvoteReportError, match="25 datasets failed in all"):
        write_reports({"turns": -1, **{f"bad{n}": -1 for n in range(24)}})
    assert set(
        collect_sorted_rows(read_summaries(spark, str(tmp_path)), "dataset")
    ) == {("stays",)}
    assert (
        dataset_status_table(spark, str(tmp_path))
        .read()
        .where("status <> 'ok'")
        .count()
        == 25
    )


def test_export_format_is_detected_unless_specified(spark, exports):
    sheet = read_export_folder(spark, f"{exports}/sheet")
    columns = ["dataset", "format", "corrupt", "title"]
    assert collect_sorted_rows(parse_export_records(sheet), *columns) == [
        ("sheet", "csv", False, 'a, "b"')
    ]
    assert collect_sorted_rows(parse_export_records(sheet, "json"), *columns) == [
        ("sheet", "json", True, None)
    ]
    with pytest.raises(ValueError, match="json, csv"):
        parse_export_records(sheet, "xml")
