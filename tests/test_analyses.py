"""Test sentiment signal and feed quality analyses against hand-computed cases."""

import random

from moodtape.operators import discussion, quality, signals
from moodtape.operators.dashboard import normalize_snapshots
from moodtape.sources.tables import default_coins
from tests.rows import assert_rows, at, post, collect_sorted_rows, snapshot, table, tick


def build_history(spark, snapshots):
    return normalize_snapshots(table(spark, "snapshots", snapshots))


def test_backtest_trades_on_sentiment_preceding_each_return(spark):
    hours = [(100, 0.5), (200, 0.2), (150, 0.0), (15, None), (30, 1.0)]
    history = build_history(
        spark, [snapshot(f"{10 + n}:00", *hour) for n, hour in enumerate(hours)]
    )
    # Buy before the rise to 200, hold through the drop to 150, and sell before the crash.
    equity, peak_equity = 0.9 * 1.5 * 0.9, 0.9 * 2
    expected = ("bitcoin", 4, 2, 2, equity - 1, -0.7, 1 - equity / peak_equity)
    assert_rows(signals.backtest(history, fee=0.1), [expected])


def test_sentiment_tracking_past_returns_adds_no_signal(spark):
    rng = random.Random(8)
    returns = [0.0]
    for _ in range(480):
        returns.append(0.8 * returns[-1] + rng.gauss(0, 0.01))
    snapshots, price = [], 100.0
    for hour, (current_return, next_return) in enumerate(zip(returns, returns[1:])):
        price *= 1 + current_return
        time = f"2025-11-{1 + hour // 24:02} {hour % 24:02}:00"
        for coin, tracked_return in [("echo", current_return), ("seer", next_return)]:
            snapshots.append(
                snapshot(time, price, tracked_return + rng.gauss(0, 0.005), coin)
            )
    result = signals.incremental_signal(build_history(spark, snapshots))
    lagging, leading = collect_sorted_rows(result, "coin_key", "correlation", "t_value")
    assert lagging[1] > 0.6 and abs(lagging[2]) < 3
    assert leading[1] > 0.6 and leading[2] > 10


def test_file_arriving_exactly_at_cutoff_is_late(spark):
    posts = [post("21:10"), post("21:20", arrived_at=at("22:05")), post("22:10")]
    feeds = table(spark, "posts", posts), table(spark, "ticks", [tick("21:00", 1.0)])
    delays = quality.arrival_delays(*feeds, wait_minutes=[5, 6])
    assert collect_sorted_rows(delays) == [
        ("posts", 5, 1, 3, 1, 2),
        ("posts", 6, 0, 3, 0, 2),
        ("ticks", 5, 0, 1, 0, 1),
        ("ticks", 6, 0, 1, 0, 1),
    ]


def test_poll_capacity_ignores_duplicate_posts(spark):
    rows = [("21:00", "a"), ("21:04", "b"), ("21:05", "c"), ("21:05", "c")]
    posts = table(spark, "posts", [post(*row) for row in rows])
    assert collect_sorted_rows(quality.poll_capacity(posts, posts_per_poll=2)) == [
        ("bitcoin", 3, 2, 1, 2)
    ]


def test_only_higher_priority_coin_overrides_subreddit_tag(spark):
    texts = {"a": "eth or btc", "b": "doge", "c": "gas", "d": "fees"}
    rows = [
        post("21:00", post_id, text, subreddit="Ethereum")
        for post_id, text in texts.items()
    ]
    posts = table(spark, "posts", [*rows, post("21:00", "e", "btc", subreddit="other")])
    overrides = discussion.tag_overrides(posts, default_coins(spark))
    assert collect_sorted_rows(overrides) == [("ethereum", "bitcoin", 1, 0.25)]
