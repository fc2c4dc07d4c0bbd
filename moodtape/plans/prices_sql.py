"""DuckDB reference SQL defining the expected results of the ``prices`` queries."""

from moodtape.plans.inputs_sql import (
    LATEST_POSTS,
    VALID_TICKS,
    with_sentiment_scores,
    tagged,
)

CANDLES = f"""
    SELECT coin, resolution, date_trunc(resolution, ts) AS period_start,
        first(price_usd ORDER BY ts, object_key) AS open, max(price_usd) AS high,
        min(price_usd) AS low, last(price_usd ORDER BY ts, object_key) AS close,
        count(*) AS tick_count
    FROM {VALID_TICKS}, unnest(['hour', 'day']) resolutions (resolution)
    GROUP BY ALL
"""

FEED_GAPS = f"""
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
        (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missed_polls
    FROM (
        SELECT coin, lag(ts) OVER (PARTITION BY coin ORDER BY ts) AS gap_start, ts AS gap_end
        FROM {VALID_TICKS}
    )
    WHERE gap_seconds > 900
"""

TICK_OUTLIERS = f"""
    SELECT *, price_usd / median_price AS ratio
    FROM (
        SELECT *, median(price_usd) OVER (PARTITION BY coin, ts::DATE) AS median_price
        FROM {VALID_TICKS}
    )
    WHERE price_usd > 2 * median_price OR price_usd < median_price / 2
"""


def _tick_as_of(ts_expr: str) -> str:
    return f"""(
        SELECT last(tick ORDER BY tick.ts, tick.object_key) FROM usable tick
        WHERE tick.coin = post.coin AND tick.ts BETWEEN {ts_expr} - INTERVAL 1 HOUR AND {ts_expr}
    )"""


PRICES_AT_POST_TIME = f"""
    WITH usable AS (FROM {VALID_TICKS})
    SELECT id, coin, created_at, found.ts AS price_ts, found.price_usd AS price_usd
    FROM (
        SELECT id, coin, ts AS created_at, {_tick_as_of("post.ts")} AS found
        FROM {tagged(LATEST_POSTS)} post
        WHERE ts IS NOT NULL
    )
"""

RETURNS_AFTER_POSTS = f"""
    WITH usable AS (FROM {VALID_TICKS})
    SELECT coin, sentiment_label, horizon_hours, count(*) AS post_count, avg(change) AS mean_return,
        median(change) AS median_return, avg((change > 0)::INT) AS up_share
    FROM (
        SELECT *, {_tick_as_of("post.later")}.price_usd / {_tick_as_of("post.ts")}.price_usd - 1 AS change
        FROM (
            SELECT coin, sentiment_label, horizon_hours, ts, ts + to_hours(horizon_hours) AS later
            FROM {with_sentiment_scores(tagged(LATEST_POSTS))}, unnest([1, 6, 24]) horizons (horizon_hours)
        ) post
    )
    WHERE change IS NOT NULL
    GROUP BY ALL
"""
