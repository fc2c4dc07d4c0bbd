"""Query tests on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date, timedelta

import pytest

from moodtape.plans import dashboard, discussion, hourly, ingest, prices, timeseries
from tests.awkward import write_tables
from tests.rows import (
    LEXICON,
    assert_rows,
    at,
    post,
    collect_sorted_rows,
    snapshot,
    tick,
)

B, E = "bitcoin", "ethereum"
COINS = [
    {"coin": B, "priority": 1, "aliases": ["btc", "king"]},
    {"coin": E, "priority": 2, "aliases": ["eth", "king"]},
    {"coin": "ada", "priority": 3, "aliases": ["ada"]},
]
TODAY = date(2025, 11, 25)
TOMORROW = date(2025, 11, 26)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    default_tables = {"coins": COINS, "lexicon": LEXICON}
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, default_tables | tables)
    )


def hour(offset: float):
    return at("00:00") + timedelta(hours=offset)


def history(coin: str, series: dict[float, tuple]) -> list[dict]:
    """Build snapshots from a mapping of hour offset to (price, sentiment score)."""
    return [
        snapshot(f"{hour(n):%Y-%m-%d %H:%M}", *values, coin)
        for n, values in series.items()
    ]


def elsewhere(time: str, post_id: str, text: str | None, **fields) -> dict:
    """Build a post in a subreddit that does not map to any coin."""
    return post(time, post_id, text, **{"subreddit": "other", **fields})


def test_candles_order_by_timestamp_then_key_and_skip_invalid_ticks(run):
    ticks = [
        tick("21:00", 5.0),
        tick("21:00", 9.0),
        tick("21:59:59", 7.0),
        tick("22:00", 6.0),
    ]
    ticks += [ticks[1], tick("23:00", 1.0, timestamp="2025-11-25T23:30:00+02:00")]
    ticks += [tick("21:10", price) for price in (0.0, None, math.inf)] + [
        tick("21:10", 3.0, None)
    ]
    assert_rows(
        run(prices.price_candles, ticks=ticks),
        [
            (B, "hour", at("21:00"), 5, 9, 1, 7, 4),
            (B, "hour", at("22:00"), 6, 6, 6, 6, 1),
            (B, "day", at("00:00"), 5, 9, 1, 6, 5),
        ],
    )


def test_feed_gaps_must_exceed_fifteen_minutes(run):
    times = ["21:00", "21:15", "21:15", "21:30:00.5", "2025-11-26 00:00"]
    ticks = [
        *(tick(time, 1.0) for time in times),
        tick("22:00", None),
        tick("22:00", 1.0, E),
    ]
    assert_rows(
        run(prices.tick_feed_gaps, ticks=ticks),
        [
            (B, at("21:15"), at(times[3]), 900.5, 2),
            (B, at(times[3]), hour(24), 8999.5, 28),
        ],
    )


def test_outliers_are_above_twice_or_below_half_the_daily_median(run):
    ticks = [tick("21:00", price) for price in (4.0, 5.0, 9.0, 11.0, 20.0, 21.0, None)]
    result_df = run(
        prices.price_tick_outliers,
        ticks=[*ticks, ticks[5], tick("2025-11-26 00:00", 99.0)],
    )
    assert_rows(
        result_df.drop("object_key"),
        [(B, hour(21), 4, 10, 0.4), (B, hour(21), 21, 10, 2.1)],
    )


def test_returns_after_posts_require_prices_at_most_one_hour_old(run):
    ticks = [
        tick("10:00", 50.0),
        tick("10:00", 100.0),
        tick("11:30", 120.0),
        tick("15:00", 90.0),
    ]
    posts = [
        post("10:00", "a", "good"),
        post("11:00", "b", "good"),
        post("11:00:01", "c", "bad"),
    ]
    assert_rows(
        run(
            prices.returns_after_posts,
            posts=[*posts, post("10:00", None, "good")],
            ticks=ticks,
        ),
        [(B, "positive", 1, 2, 0.1, 0.1, 0.5), (B, "positive", 6, 1, -0.1, -0.1, 0)],
    )


def test_volatility_looks_back_twenty_three_clock_hours(run):
    prices_by_hour = {
        0: 100,
        1: 999,
        1.5: 110,
        2: None,
        3: 0,
        4: 5,
        23: 100,
        24: 90,
        25: 81,
    }
    snapshots = history(B, {n: (price, None) for n, price in prices_by_hour.items()})
    assert_rows(
        run(timeseries.hourly_returns_volatility, snapshots=snapshots),
        [
            (B, hour(1), 110, 0.1, 1, None),
            (B, hour(24), 90, -0.1, 2, math.sqrt(0.02)),
            (B, hour(25), 81, -0.1, 2, 0),
        ],
    )


def test_prices_and_scores_are_forward_filled_independently(run):
    snapshots = history(
        B, {0: (None, 0.5), 1: (10, None), 3: (77, 0.9), 3.5: (None, -0.5)}
    )
    assert_rows(
        run(timeseries.filled_hourly_series, snapshots=snapshots),
        [
            (B, hour(0), True, None, 0.5, None),
            (B, hour(1), True, 10, 0.5, 0),
            (B, hour(2), False, 10, 0.5, 1),
            (B, hour(3), True, 10, -0.5, 2),
        ],
    )


def test_positive_lag_means_sentiment_leads_returns(run):
    leading = history(B, {0: (1, 0.1), 1: (2, 0.2), 2: (6, 0.3), 3: (24, None)})
    at_max_lag = history(
        E, {0: (None, 0.5), 23: (1, None), 24: (2, None), 25: (3, None)}
    )
    assert_rows(
        run(timeseries.sentiment_lead_lag, snapshots=leading + at_max_lag),
        [
            (B, -1, 1, None),
            (B, 0, 2, None),
            (B, 1, 3, 1),
            (B, 2, 2, None),
            (B, 3, 1, None),
        ]
        + [(E, 24, 1, None)],
    )


def test_rolling_correlation_uses_one_week_range_window(run):
    series = {0: (1, 0.1), 1: (2, 0.3), 2: (None, 0.9), 167: (3, 0.2), 169: (9, 0.2)}
    assert_rows(
        run(timeseries.rolling_price_sentiment_corr, snapshots=history(B, series)),
        [(B, hour(0), 1, None), (B, hour(1), 2, 1)]
        + [(B, hour(167), 3, 0.5), (B, hour(169), 2, None)],
    )


def test_regime_ends_on_label_change_or_missing_hour(run):
    series = {
        0: (10, 0.2),
        1: (15, 0.6),
        2: (0, 0.19),
        3: (8, -0.2),
        4: (8, None),
        5: (None, -1),
    }
    assert_rows(
        run(timeseries.sentiment_regimes, snapshots=history(B, series)),
        [
            (B, hour(0), hour(1), "positive", 2, 0.4, 0.5),
            (B, hour(2), hour(2), "neutral", 1, 0.19, None),
            (B, hour(3), hour(3), "negative", 1, -0.2, 0),
            (B, hour(5), hour(5), "negative", 1, -1, None),
        ],
    )


def test_regression_fits_line_and_handles_constant_series(run):
    def make_snapshots(coin: str, hourly_prices: list, scores: list) -> list[dict]:
        return history(coin, dict(enumerate(zip(hourly_prices, [*scores, None]))))

    # The returns of these prices are 1, 3 and 2.
    snapshots = make_snapshots("fit", [1, 2, 8, 24], [-1, 0, 1]) + make_snapshots(
        "mute", [1, 2, 8, 24], [0.1] * 3
    )
    snapshots += make_snapshots("steady", [1, 2, 4, 8], [-1, 0, 1]) + make_snapshots(
        "short", [1, 2, 4], [0, 1]
    )
    assert_rows(
        run(timeseries.sentiment_return_regression, snapshots=snapshots),
        [
            ("fit", 3, 0.5, 2, 0.25),
            ("mute", 3, None, None, None),
            ("steady", 3, 0, 1, None),
        ],
    )


def test_rank_correlation_uses_average_rank_for_ties(run):
    snapshots = history(B, {0: (1, 0.1), 0.5: (2, 0.1), 1: (1000, 0.2), 2: (None, 0.9)})
    snapshots += history(E, {0: (5, 0.1), 1: (5, 0.2)}) + history("ada", {0: (1, None)})
    assert_rows(
        run(timeseries.price_sentiment_rank_corr, snapshots=snapshots),
        [(B, 3, math.sqrt(0.75)), (E, 2, None), ("ada", 0, None)],
    )


def test_coins_group_transitively_with_inclusive_correlation_threshold(run):
    def make_snapshots(
        coin: str, fast_weight: int, slow_weight: int, hours: int = 12
    ) -> list[dict]:
        """Build snapshots whose percent returns combine two uncorrelated square waves."""
        price, series = 100.0, {0: (100.0, None)}
        for n in range(hours):
            price *= (
                1 + (fast_weight * (-1) ** n + slow_weight * (-1) ** (n // 2)) / 100
            )
            series[n + 1] = price, None
        return history(coin, series)

    # The correlations are 0.6 for a and b, 0.8 for b and c, and 0 for a and c.
    snapshots = (
        make_snapshots("a", 1, 0)
        + make_snapshots("b", 3, 4)
        + make_snapshots("c", 0, 1)
    )
    snapshots += make_snapshots("flat", 0, 0) + make_snapshots("young", 1, 0, hours=11)
    assert_rows(
        run(timeseries.co_moving_coin_groups, snapshots=snapshots),
        [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)]
        + [("flat", "flat", 1, 0), ("young", "young", 1, 0)],
    )


def test_market_mood_index_weights_coins_equally(run):
    snapshots = history(B, {0: (10, None), 1: (99, -1), 1.5: (12, 0.2)})
    snapshots += history(E, {1: (5, -0.8)}) + history("ada", {1: (None, None)})
    assert_rows(
        run(timeseries.market_mood_index, snapshots=snapshots),
        [(hour(0), 1, 0, 0, None, None), (hour(1), 3, 1, 1, -0.3, 0.2)],
    )


def test_downsampling_keeps_earliest_min_and_max_on_ties(run):
    series = {
        0: (3, None),
        1: (9, None),
        2: (1, None),
        3: (9, None),
        5.5: (1, None),
        6: (None, 0.5),
    }
    assert_rows(
        run(dashboard.downsample_chart_series, snapshots=history(B, series)),
        [
            (B, "price_usd", hour(0), 5, 3, 1, 1, hour(2), 9, hour(1)),
            (B, "sentiment_score", hour(6), 1, 0.5, 0.5, 0.5, hour(6), 0.5, hour(6)),
        ],
    )


def test_labels_are_counted_as_stored_and_capitalised_afterwards(run):
    labels = ["positive", "positive", "POSITIVE", "very BAD", None]
    snapshots = [
        snapshot(f"10:0{n}", sentiment_label=label) for n, label in enumerate(labels)
    ]
    assert_rows(
        run(dashboard.sentiment_distribution, snapshots=snapshots),
        [(B, "positive", "Positive", 2), (B, "POSITIVE", "Positive", 1)]
        + [(B, "very BAD", "Very bad", 1)],
    )


def test_series_drop_nulls_independently_and_keep_duplicate_timestamps(run):
    snapshots = history(B, {0: (None, 0.5), 1: (2, None)}) + history(
        " Bitcoin", {1: (1, "NaN")}
    )
    assert_rows(
        run(dashboard.price_sentiment_series, snapshots=snapshots),
        [(B, "price_usd", 1, hour(1), 1), (B, "price_usd", 2, hour(1), 2)]
        + [(B, "sentiment_score", 1, hour(0), 0.5)],
    )


def test_recent_snapshots_enforces_row_limit_on_tied_timestamps(run):
    snapshots = history(B, {n: (n or None, None) for n in range(500)})
    snapshots += history("BITCOIN", {0: (7, 0)})
    assert_rows(
        run(dashboard.recent_snapshots, snapshots=snapshots),
        [(B, n + 1, B, hour(n), n or None, None, None, None) for n in range(500)],
    )


def test_highlight_formatting_rounds_exact_value_half_to_even(run):
    snapshots = [
        snapshot("10:00:59", 1234567.125, 0.375, sentiment_label="very GOOD"),
        snapshot("11:00", 2.675, 0.375),
        snapshot("12:00", None, -0.001, sentiment_label=""),
        snapshot("13:00", 1, None),
    ]
    highest_df = run(dashboard.sentiment_highlights, snapshots=snapshots).where(
        "side = 'highest'"
    )
    assert collect_sorted_rows(
        highest_df, "rank", "time_text", "score_text", "price_text", "label_text"
    ) == [
        (1, "2025-11-25 10:00 UTC", "0.38", "$1,234,567.12", "Very good"),
        (2, "2025-11-25 11:00 UTC", "0.38", "$2.67", "Unknown"),
        (3, "2025-11-25 12:00 UTC", "-0.00", "n/a", ""),
    ]


def test_engagement_weighting_counts_each_post_once_with_latest_votes(run):
    posts = [
        post("2025-11-24 23:00", "a", "bad", upvotes=500),
        post("00:00", "a", "good", upvotes=5, num_comments=3),
        post("23:59:59", "b", "bad", upvotes=-4, num_comments=None),
    ]
    result_df = run(discussion.engagement_weighted_sentiment, posts=posts)
    assert_rows(result_df, [(B, TODAY, 2, 10, 0.8, 0)])


def test_rollup_averages_rows_and_distinguishes_null_subreddit_from_subtotals(run):
    posts = [
        post("10:00", "a", "good"),
        post("11:00", None, "good", subreddit="BITCOIN"),
    ]
    posts.append(post("2025-11-26 00:00", "a", "btc bad", subreddit=None))
    positive = (2, 1, 2, 0, 1)
    negative = (1, 1, 0, 1, -1)
    total = (3, 1, 2, 1, 0.333333333)
    assert_rows(
        run(discussion.sentiment_rollup, posts=posts),
        [
            ("coin_subreddit_day", B, B, TODAY, *positive),
            ("coin_subreddit_day", B, None, TOMORROW, *negative),
            ("coin_subreddit", B, B, None, *positive),
            ("coin_subreddit", B, None, None, *negative),
            ("coin_day", B, None, TODAY, *positive),
            ("coin_day", B, None, TOMORROW, *negative),
            ("coin", B, None, None, *total),
            ("all", None, None, None, *total),
        ],
    )


MENTIONS = [
    elsewhere("10:00", "a", "king btc"),
    elsewhere("10:00", "b", "eth"),
    elsewhere("2025-11-26 10:00", "b", "eth ada"),
    elsewhere("10:00", "c", None),
    post("10:00", "d", None),
    post("10:00", None, "eth"),
]


def test_share_of_voice_uses_earliest_record_per_post(run):
    result_df = run(discussion.coin_share_of_voice, posts=MENTIONS)
    assert_rows(result_df, [(TODAY, B, 2, 2, 0.5), (TODAY, E, 2, 1, 0.5)])


def test_co_mentions_use_latest_record_per_post(run):
    result_df = run(discussion.coin_co_mentions, posts=MENTIONS)
    assert_rows(result_df, [("ada", E, 1, 1, 2, 1.5), (B, E, 1, 2, 2, 0.75)])


def test_spike_requires_five_posts_and_three_times_the_full_day_baseline(run):
    hourly_counts = [
        (B, 0, 40),
        (B, 24, 5),
        (B, 25, 4),
        (E, 23, 41),
        (E, 24, 5),
        ("ada", 24, 5),
    ]
    posts = [
        post(
            f"{hour(n):%Y-%m-%d %H:%M}",
            f"{coin}/{n}/{k}",
            None if k else "good",
            subreddit=coin,
        )
        for coin, n, count in hourly_counts
        for k in range(count)
    ]
    assert_rows(
        run(
            discussion.mention_spikes,
            posts=[*posts, post("2025-11-26 01:30", f"{B}/0/0")],
        ),
        [(B, hour(24), 5, 40 / 24, 0.2), ("ada", hour(24), 5, 0, 0.2)],
    )


def test_top_posts_keeps_five_and_breaks_ties_by_ascending_id(run):
    votes = {"f": 9, "e": 3, "d": 3, "C": 3, "b": 0, "a": 0, "x": -1, "y": None}
    posts = [
        post("10:00", post_id, "good", upvotes=count)
        for post_id, count in votes.items()
    ]
    posts += [
        post("10:00", "n", "flat", upvotes=99),
        post("10:00", "t", "bad", timestamp="soon"),
    ]
    posts.append(
        post("10:00", "z", "bad bad bad good", timestamp="2025-11-25T23:00:00-01:00")
    )
    expected_positive = [
        (B, TODAY, "positive", rank, post_id, "thread", votes[post_id], 1)
        for rank, post_id in enumerate("fCdea", 1)
    ]
    assert_rows(
        run(discussion.top_posts_per_coin_day, posts=posts),
        [*expected_positive, (B, TOMORROW, "negative", 1, "z", "thread", 1, -0.5)],
    )


def test_confusion_matrix_has_nine_rows_and_null_for_zero_denominators(run):
    examples = [
        ("good", "positive"),
        ("great", "POSITIVE"),
        (None, "positive"),
        ("good", "negative"),
    ]
    examples += [("bad", "unsure"), ("bad", None)]
    labeled = [{"text": text, "sentiment": label} for text, label in examples]
    assert_rows(
        run(discussion.evaluate_lexicon_scorer, labeled_posts=labeled),
        [
            ("negative", "negative", 0, 0, None),
            ("negative", "neutral", 0, 0, 0),
            ("negative", "positive", 1, 1, 1 / 3),
            ("neutral", "negative", 0, None, None),
            ("neutral", "neutral", 0, None, 0),
            ("neutral", "positive", 0, None, 0),
            ("positive", "negative", 0, 0, None),
            ("positive", "neutral", 1, 1 / 3, 1),
            ("positive", "positive", 2, 2 / 3, 2 / 3),
        ],
    )


def test_trending_terms_rank_by_growth_then_post_count_then_term(run):
    texts_by_day = {
        "23": ["moon"],
        "24": ["old"],
        "25": ["moon MOON zoom to old"] * 3 + ["old few"] * 2,
    }
    texts_by_day["25"] += ["old"] * 2
    posts = [
        post(f"2025-11-{day} 10:00", f"{day}/{n}", text, title=None)
        for day, texts in texts_by_day.items()
        for n, text in enumerate(texts)
    ]
    assert_rows(
        run(discussion.trending_terms, posts=posts),
        [(B, TODAY, 1, "old", 7, 1, 4), (B, TODAY, 2, "moon", 3, 0, 4)]
        + [(B, TODAY, 3, "zoom", 3, 0, 4)],
    )


def test_cashtags_count_once_per_post_and_do_not_assign_a_coin(run):
    posts = [
        elsewhere("10:00", "a", "$KING x$king $100"),
        post("10:00", "b", None, title="$king, $é2"),
    ]
    assert_rows(
        run(discussion.missed_cashtags, posts=posts),
        [("king", 2, 1, B), ("é", 1, 0, None)],
    )


def test_lexicon_suggestions_exclude_neutral_words_despite_class_imbalance(run):
    texts = {
        "positive": ["the moon good"] * 399 + ["rare"],
        "negative": ["the rug", "the"] * 20,
    }
    labeled = [
        {"text": text, "sentiment": label} for label in texts for text in texts[label]
    ]
    result_df = run(discussion.missing_lexicon_words, labeled_posts=labeled)
    assert_rows(result_df, [("moon", 399, 0, 1), ("rug", 0, 20, -1)])


def test_frequent_terms_require_at_least_one_occurrence_per_thousand_tokens(run):
    posts = [
        post("10:00", "a", "x " * 2996 + "Edge edge,edge rare"),
        post("10:00", "b", None),
    ]
    assert_rows(
        run(
            discussion.approx_frequent_terms,
            posts=[*posts, *[post("10:00", None, "good")] * 2],
        ),
        [
            ("neutral", "edge", 3, 3000),
            ("neutral", "x", 2996, 3000),
            ("positive", "good", 2, 2),
        ],
    )


def test_link_campaigns_group_posts_transitively_by_exact_url(run):
    posts = [
        post("10:00", "b", "good http://1 http://1"),
        post("10:00", "C", "http://1 https://2", subreddit="BITCOIN"),
        post("10:00", "d", "https://2 http://3", subreddit=None),
        post("10:00", "e", "http://1, (http://1"),
        post("10:00", "f", "http://1"),
        post("11:00", "f", None),
    ]
    assert_rows(
        run(discussion.link_campaign_groups, posts=posts), [("C", 3, 3, 1, 0.333333333)]
    )


def test_prescored_labels_are_case_sensitive_and_do_not_set_aggregate_label(run):
    rows = [
        (hour(24).timestamp() - 0.5, label) for label in ("positive", "POSITIVE", None)
    ]
    rows += [(None, "negative"), (-1.0, "negative")]
    labeled = [
        {"subreddit": "Bitcoin", "created_utc": time, "sentiment": label}
        for time, label in rows
    ]
    labeled.append({"sentiment": "positive"})
    assert_rows(
        run(discussion.prescored_sentiment_by_coin, labeled_posts=labeled),
        [(B, TODAY, 3, 1, 0, None, "neutral"), (B, None, 2, 0, 2, None, "neutral")],
    )


def test_whole_post_sentiment_includes_titles_and_text_beyond_512_characters(run):
    posts = [
        post("10:00", "a", " " * 509 + "bad"),
        post("10:00", "b", " " * 509 + "good"),
    ]
    posts += [
        post("10:59", "c", None, title="great"),
        post("10:59", None, None, title=None),
    ]
    result_df = run(hourly.whole_post_sentiment, posts=posts)
    assert_rows(result_df, [(B, hour(10), 4, 2, -0.25, 0.25, "negative", "positive")])


def test_posts_and_ticks_are_deduplicated_and_grouped_by_event_hour(run):
    event_time = {"timestamp": "2025-11-25T10:59:59"}
    posts = [
        post("11:00", "a", "bad", **event_time),
        post("15:00", "a", "good", **event_time),
    ]
    posts += [post("10:00", post_id, None) for post_id in "bcde"] + [
        post("11:00", "f", "bad")
    ]
    ticks = [tick("10:00", 1.0)] * 2 + [
        tick("11:00", 3.0, **event_time),
        tick("11:00", 0.0),
    ]
    result_df = run(hourly.event_time_sentiment_price, posts=posts, ticks=ticks)
    assert_rows(result_df, [(B, hour(10), 5, 0.2, "positive", 2, 2)])


def test_join_coverage_audit_reports_missing_side_per_hour(run):
    ticks = [tick("10:00", None), tick("10:00", 1.0, timestamp="2025-11-25T09:59:59")]
    ticks += [
        tick("11:00", 1.0, timestamp=None),
        tick("11:00", 1.0, "Bitcoin"),
        tick("11:00", 1.0, None),
    ]
    assert_rows(
        run(
            hourly.join_coverage_audit,
            posts=[post("10:59")] * 3 + [post("11:00")],
            ticks=ticks,
        ),
        [
            (B, hour(10), 3, 2, "matched", 2),
            (B, hour(11), 1, 0, "no_price", 0),
            ("Bitcoin", hour(11), 0, 1, "no_posts", 0),
        ],
    )


def test_reconciliation_flags_missing_duplicate_and_orphaned_notifications(run):
    def make_batch(batch_id: int, time: str, keys: list[str]) -> tuple:
        records = [
            {"s3": {"bucket": {"name": f"b{batch_id}"}, "object": {"key": key}}}
            for key in keys
        ]
        return batch_id, at(time), [{"body": json.dumps({"Records": records})}]

    posts = [
        {"object_key": key, "arrived_at": hour(9)}
        for key in ("once", "once", "twice", "never")
    ]
    batches = [
        make_batch(1, "11:00", ["once", "twice"]),
        make_batch(2, "10:00", ["twice", "stray", "stray"]),
    ]
    batches.append((3, None, None))
    assert_rows(
        run(ingest.notification_reconciliation, posts=posts, notifications=batches),
        [
            ("never", "unannounced", 0, hour(9), None),
            ("stray", "unknown_file", 2, None, hour(10)),
            ("twice", "repeated", 2, hour(9), hour(10)),
        ],
    )
