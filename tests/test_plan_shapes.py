"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from moodtape.jobs.hourly import fact_table, publish
from moodtape.plans import (
    dashboard,
    discussion,
    hourly,
    posts,
    prices,
    timeseries,
    upvotes,
)
from moodtape.plans.inputs import Inputs
from moodtape.sources import layout
from moodtape.sources.snapshots import SnapshotStore
from tests.rows import get_executed_plan


@pytest.fixture
def data(spark, data_root, setting, monkeypatch) -> Inputs:
    """Return small input tables, with settings that force large-table query plans."""
    monkeypatch.setattr(layout, "is_small", lambda df: False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 2000)
    return Inputs(spark, f"{data_root}/sf0.001")


def test_sentiment_price_join_shuffles_only_aggregates_and_avoids_python_udfs(
    spark, data
):
    plan = get_executed_plan(hourly.sentiment_price_join(spark, data.data_dir))
    assert "Python" not in plan
    assert set(re.findall(r"Exchange .*\n\W*(\w+)", plan)) == {"HashAggregate"}
    assert (
        "struct<ingest_ts:timestamp,title:string,text:string,subreddit:string>" in plan
    )


def test_filters_do_not_recompute_tags_or_scores(spark, data):
    plan = get_executed_plan(discussion.top_posts_per_coin_day(spark, data.data_dir))
    assert plan.count("regexp_extract_all(") == 1
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [
        dashboard.sentiment_highlights,
        dashboard.recent_snapshots,
        posts.newest_posts,
        discussion.top_posts_per_coin_day,
        discussion.trending_terms,
        discussion.approx_frequent_terms,
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, data, query):
    plan = get_executed_plan(query(spark, data.data_dir))
    assert re.search(r"Exchange .*\n\W*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        prices.price_at_post_time,
        discussion.coin_co_mentions,
        discussion.mention_spikes,
        discussion.evaluate_lexicon_scorer,
        timeseries.sentiment_lead_lag,
        timeseries.coin_return_correlations,
        dashboard.coin_menu,
    ],
)
def test_range_pairwise_and_total_queries_avoid_cross_joins(spark, data, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, data.data_dir))
    )


@pytest.mark.parametrize(
    "query", [posts.post_edit_history, posts.post_engagement_growth]
)
def test_ordinary_posts_are_shuffled_only_once(spark, data, query):
    assert get_executed_plan(query(spark, data.data_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("query", "tables"),
    [(timeseries.smoothed_sentiment, 1), (prices.price_at_post_time, 2)],
)
def test_reused_inputs_are_scanned_once(spark, data, setting, query, tables):
    setting("spark.sql.adaptive.enabled", False)
    assert get_executed_plan(query(spark, data.data_dir)).count("FileScan") == tables


def test_filters_are_pushed_down_to_file_scans(spark, data, rules, tmp_path):
    def get_filters(df, filter_type="PushedFilters") -> str:
        return re.search(rf"{filter_type}: \[(.*?)\], ", get_executed_plan(df))[1]

    assert "upvotes,0" in get_filters(
        upvotes.approx_upvote_quantiles(spark, data.data_dir)
    )
    assert "price_usd,0.0" in get_filters(prices.price_candles(spark, data.data_dir))
    assert "current_ts,2025-12-14" in get_filters(
        dashboard.select_coin_range(spark, data.data_dir)
    )

    store = SnapshotStore(spark, f"{tmp_path}/snapshots")
    store.put(data.table("snapshots"))
    publish(data.table("posts"), data.table("ticks"), str(tmp_path), **rules)
    assert "current_ts,2026" in get_filters(store.read().where("current_ts >= '2026'"))
    facts = (
        fact_table(spark, str(tmp_path)).read().where("coin = 'bitcoin' AND day = '31'")
    )
    assert "coin,bitcoin" in get_filters(facts) and "31" in get_filters(
        facts, "PartitionFilters"
    )
