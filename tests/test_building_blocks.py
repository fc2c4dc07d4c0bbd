"""Test skew-resistant windows, joins and graph algorithms against brute-force results."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
)

from moodtape.operators import correlations, joins, timeseries
from moodtape.operators.dashboard import normalize_snapshots
from moodtape.operators.graphs import connected_components, page_rank
from moodtape.operators.ordering import (
    Ordering,
    median_of_ranks,
    top_n_per_key,
    value_ranks,
)
from moodtape.plans import dashboard, posts, posts_sql, prices
from moodtape.plans.inputs import Inputs
from moodtape.plans.timeseries import smoothed_sentiment
from tests.rows import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_sorted_rows,
    snapshot,
    table,
)
from tests.stated import REFERENCE_SQL

KEYS = st.sampled_from(["hot", "hot", "cold", None])
EVENTS = st.lists(
    st.tuples(KEYS, st.integers(0, 30), st.sampled_from([1, 2, None])), min_size=25
)


@pytest.mark.parametrize("in_blocks", [True, False])
@given(events=EVENTS)
def test_window_functions_match_sequential_scan_per_key(spark, in_blocks, events):
    events = [
        (key, time, tiebreaker, value)
        for tiebreaker, (key, time, value) in enumerate(events)
    ]
    df = table(spark, "key string, time int, tie int, value int", events)
    ordering = Ordering(
        ["key"], ["time", "tie"], floor(col("time") / 4) if in_blocks else None
    )
    positions, previous, runs = [], [], []
    for key in {event[0] for event in events}:
        group = sorted(
            (event for event in events if event[0] == key), key=lambda event: event[1:3]
        )
        positions += [(*event, position) for position, event in enumerate(group, 1)]
        previous += [
            (*event, prev and prev[2:]) for event, prev in zip(group, [None, *group])
        ]
        for run_number, (_, run) in enumerate(
            itertools.groupby(group, lambda event: event[3]), 1
        ):
            runs += [(*event, run_number) for event in run]
    assert_rows(ordering.position(df).select(*df.columns, "position"), positions)
    assert_rows(ordering.previous(df, ["tie", "value"]), previous)
    assert_rows(
        ordering.run_number(df, "value", "run").select(*df.columns, "run"), runs
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (posts.post_edit_history, posts_sql.POST_VERSIONS),
        (posts.post_engagement_growth, posts_sql.UPVOTE_GROWTH),
    ],
    ids=["versions", "growth"],
)
def test_splitting_skewed_posts_into_blocks_preserves_results(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr("moodtape.operators.ordering.ROWS_PER_WINDOW", 5)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_time_blocks_are_subdivided_only_for_bursts(spark, salting, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 20)
    # One row per minute for ten hours, plus a burst of 400 rows within 10 ms.
    micros = when(col("id") < 600, col("id") * 60_000_000).otherwise(col("id") * 25)
    df = spark.range(1000).select(
        lit("coin").alias("key"), timestamp_micros(micros).alias("ts")
    )
    sizes = collect_sorted_rows(
        df.groupBy(joins.TimeBlocks(df, ["key"], "ts", 300).start).count(), "count"
    )
    assert sizes[-1] <= (20,) and len(sizes) < 170


@pytest.mark.parametrize(
    "query",
    [dashboard.price_sentiment_series, smoothed_sentiment, prices.price_at_post_time],
    ids=lambda query: query.__name__,
)
def test_smaller_time_blocks_preserve_results(
    spark, awkward_dir, salting, monkeypatch, query
):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 1)
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


def test_top_n_above_window_group_limit_threshold(spark, setting):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    df = spark.range(500).withColumn("key", col("id") < 498)
    top_df = top_n_per_key(df, ["key"], [desc("id")], 3)
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (495, 3),
        (496, 2),
        (497, 1),
        (498, 2),
        (499, 1),
    ]
    with pytest.raises(ValueError, match="must be positive"):
        top_n_per_key(df, ["key"], ["id"], 0)


def test_medians_are_exact_when_a_key_spans_many_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    sizes = {"even": 600, "odd": 301, "pair": 2, "single": 1}
    values = {
        key: [rng.randrange(400) / 8 for _ in range(size)]
        for key, size in sizes.items()
    }
    df = table(
        spark, "key string, value double", [(k, v) for k in values for v in values[k]]
    )
    medians = (
        value_ranks(df, ["key"], "value").groupBy("key").agg(median_of_ranks("value"))
    )
    assert_rows(
        medians, [(key, statistics.median(group)) for key, group in values.items()]
    )


@pytest.fixture(params=["plain", "broadcasting", "salting"])
def either_join(request):
    if request.param != "plain":
        request.getfixturevalue(request.param)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, setting, salting, how
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(900).select(
        expr("nullif(greatest(id, 599), 700)").alias("key"), "id"
    )
    lookup = spark.range(590, 800).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = joins.join_lookup(df, lookup, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )
    partitions = {
        partition
        for key, partition in collect_sorted_rows(joined, "key", spark_partition_id())
        if key == 599
    }
    assert len(partitions) > 4


@given(
    EVENTS,
    st.lists(st.tuples(KEYS, st.integers(0, 45)), min_size=25),
    st.integers(1, 12),
)
def test_as_of_join_matches_latest_event_within_max_age(
    spark, events, probes, block_seconds
):
    def to_timestamp(second):
        return at("21:00") + timedelta(seconds=second)

    events = [
        (key, to_timestamp(second), tiebreaker)
        for tiebreaker, (key, second, _) in enumerate(events)
    ]
    probes = [(key, to_timestamp(second)) for key, second in probes]

    def get_latest_event(key, time):
        recent = [
            e[1:]
            for e in events
            if e[0] == key and 0 <= (time - e[1]).total_seconds() <= 7
        ]
        return max(recent, default=None) if key else None

    joined = joins.join_as_of(
        table(spark, "key string, asked timestamp", probes),
        table(spark, "key string, time timestamp, tie int", events),
        "key",
        probe_time="asked",
        event_order=["time", "tie"],
        max_age_seconds=7,
        block_seconds=block_seconds,
    )
    assert_rows(joined, [(*probe, get_latest_event(*probe)) for probe in probes])


def test_connected_components_on_chain_star_and_random_graphs(spark, either_join):
    rng = random.Random(2)
    edges = list(itertools.pairwise(range(200)))
    edges += itertools.pairwise(rng.sample(range(1000, 1200), 200))
    edges += [(2999, leaf) for leaf in range(2000, 2300)] * 2
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(table(spark, "a int, b int", [*edges, (9000, 9000)]))
    assert_rows(
        actual, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("steps", [1, 12])
def test_page_rank_matches_power_iteration(spark, either_join, steps):
    weights = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (2, 0): 2, (2, 3): 5, (4, 0): 1}
    ranks = [1 / 6] * 6
    for _ in range(steps):
        inflow = [0.0] * 6
        for source, rank in enumerate(ranks):
            out_weights = {
                b: weight for (a, b), weight in weights.items() if a == source
            }
            out_weights = out_weights or dict.fromkeys(range(6), 1)
            for target, weight in out_weights.items():
                inflow[target] += rank * weight / sum(out_weights.values())
        ranks = [0.15 / 6 + 0.85 * contribution for contribution in inflow]
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = table(spark, "source long, target long, weight long", rows)
    assert_rows(page_rank(spark.range(6).toDF("node"), edges, steps), enumerate(ranks))


@pytest.mark.parametrize("half_life", [20, 21_600])
def test_exponential_smoothing_matches_recurrence_over_long_series(spark, half_life):
    rng = random.Random(3)
    ts, rows, expected = at("00:00"), [], []
    ewma = None
    for _ in range(1500):
        gap_seconds = (
            half_life * rng.choices([0.001, 0.3, 2, 300, 3000], [40, 30, 30, 1, 0.3])[0]
        )
        ts += timedelta(seconds=gap_seconds)
        score = rng.uniform(-1, 1)
        decay = 0.5 ** (gap_seconds / half_life)
        ewma = score if ewma is None else decay * ewma + (1 - decay) * score
        rows.append(snapshot(ts.isoformat(), score=score))
        expected.append((ts, round(ewma, 9)))
    history = normalize_snapshots(table(spark, "snapshots", rows))
    smoothed = timeseries.smoothed_scores(history, half_life)
    assert_rows(smoothed.select("ts", "smoothed_score"), expected)


def test_correlation_matrix_is_independent_of_tile_size(spark, awkward_dir):
    history = Inputs(spark, awkward_dir).history()
    expected = collect_sorted_rows(correlations.pair_correlations(history))
    assert len(expected) > 10
    assert_rows(correlations.pair_correlations(history, coins_per_tile=1), expected)
