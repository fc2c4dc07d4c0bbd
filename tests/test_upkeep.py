import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, expr, lit

from moodtape import schemas
from moodtape.jobs.compaction import compact_objects, read_archive
from moodtape.jobs.post_table import (
    current_posts,
    merge_arrivals,
    missing_id_quarantine,
)
from moodtape.jobs.retention import RetainedFeed
from moodtape.operators.quality import feed_quality
from moodtape.plans.upkeep import compact_raw_files
from moodtape.plans.upkeep_sql import CURRENT_POSTS
from moodtape.sources.tables import read_table
from moodtape.workspace import materialize
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    post,
    collect_sorted_rows,
    table,
)


def parse_source_and_hour(key: str) -> tuple:
    match = re.fullmatch(r"raw/(.+)/(\d{4}/\d\d/\d\d/\d\d)/[^/]*", key)
    try:
        return match[1], datetime.strptime(match[2], "%Y/%m/%d/%H").replace(
            tzinfo=timezone.utc
        )
    except (TypeError, ValueError):
        return None, None


def test_compaction_report_matches_input_statistics(spark, awkward_dir):
    sizes_by_partition = defaultdict(dict)
    for key, _, body in generate_edge_case_tables()["raw_objects"]:
        sizes_by_partition[parse_source_and_hour(key)][key] = len(body.encode())
    expected = [
        (*partition, len(sizes), sum(sizes.values()), min(sizes), max(sizes), 1)
        for partition, sizes in sizes_by_partition.items()
    ]
    assert_rows(compact_raw_files(spark, awkward_dir), expected)


def test_overlapping_compaction_runs_archive_each_object_once(
    spark, awkward_dir, tmp_path
):
    objects = read_table(spark, awkward_dir, "raw_objects")
    archive = f"{tmp_path}/archive"
    before_cutoff = col("arrived_at") < at("2025-12-31 00:00")
    for batch_df in (
        objects.where(before_cutoff),
        objects.where(~before_cutoff),
        objects,
    ):
        compact_objects(batch_df, archive)
    assert collect_sorted_rows(
        read_archive(spark, archive), *objects.columns
    ) == collect_sorted_rows(objects)
    with pytest.raises(RuntimeError, match="does not match"):
        compact_objects(objects.withColumn("body", lit("other")), archive)


def test_retention_uses_arrival_time_and_is_idempotent(spark, tmp_path):
    rows = [
        post("2025-11-24 10:00", "whole day"),
        post("11:00", "exactly seven days", arrived_at=at("12:00")),
        post("11:30", "late", arrived_at=at("12:00:00.000001")),
        post("2025-12-09 10:00", "after now"),
    ]
    feed = RetainedFeed("posts", table(spark, "posts", rows), str(tmp_path))
    now = at("2025-12-02 12:00")
    columns = ["ingest_hour", "expired_rows", "kept_rows"]
    assert [row[1:] for row in collect_sorted_rows(feed.expire(now), *columns)] == [
        (1, 0),
        (1, 1),
        (0, 1),
    ]
    assert collect_sorted_rows(feed.read(), "id") == [("after now",), ("late",)]
    retained_files = set(tmp_path.rglob("*.parquet"))
    assert [row[1:] for row in collect_sorted_rows(feed.expire(now), *columns)] == [
        (0, 1),
        (0, 1),
    ]
    assert set(tmp_path.rglob("*.parquet")) == retained_files


def test_incremental_post_merges_match_batch_result(spark, awkward_dir, tmp_path):
    posts = read_table(spark, awkward_dir, "posts")
    root = str(tmp_path)
    for cutoff in (
        "2025-12-01 00:00",
        "2025-12-30 12:20",
        "2025-12-31 11:40",
        "2026-02-01 00:00",
    ):
        merge_arrivals(posts.where(col("arrived_at") < at(cutoff)), root)
    assert merge_arrivals(posts, root) == 0
    assert_matches_sql(current_posts(spark, root), CURRENT_POSTS, awkward_dir)
    null_id_posts = posts.where(col("id").isNull()).distinct()
    assert (
        collect_sorted_rows(missing_id_quarantine(spark, root).read())
        == collect_sorted_rows(null_id_posts)
        != []
    )


@pytest.mark.parametrize(
    "cut", ["hash(object_key)", "-day(arrived_at)", "int(rand(1) * 3)"]
)
def test_merge_is_independent_of_batch_split_and_order(
    spark, awkward_dir, tmp_path, cut
):
    posts = materialize(
        read_table(spark, awkward_dir, "posts").withColumn(
            "part", expr(f"pmod({cut}, 3)")
        )
    )
    for batch_id in range(3):
        merge_arrivals(posts.where(col("part") == batch_id).drop("part"), str(tmp_path))
    assert_matches_sql(current_posts(spark, str(tmp_path)), CURRENT_POSTS, awkward_dir)


def test_merges_posts_with_same_arrival_time_across_batches(spark, tmp_path):
    rows = [post("21:00", "a"), post("21:00", "b"), post("21:00", "a")]
    for batch in (rows[:1], rows[1:], rows):
        merge_arrivals(table(spark, "posts", batch), str(tmp_path))
    counts = collect_sorted_rows(
        current_posts(spark, str(tmp_path)), "id", "observation_count"
    )
    assert counts == [("a", 2), ("b", 1)]


def test_quality_report_validates_schemas(spark):
    posts = table(spark, "posts", [])
    ticks = table(spark, "ticks", [])
    with pytest.raises(
        schemas.SchemaError, match="posts feed: missing required columns title"
    ):
        feed_quality(posts.drop("title"), ticks)
    with pytest.raises(schemas.SchemaError, match="price_usd is string, not double"):
        feed_quality(posts, ticks.withColumn("price_usd", lit("1")))
