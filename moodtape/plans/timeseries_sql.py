"""DuckDB reference SQL defining the expected results of the ``timeseries`` queries."""

from moodtape.plans.inputs_sql import (
    HISTORY,
    HOURLY_HISTORY,
    MEAN_SCORE,
    SNAPSHOT_ORDER,
    mood,
    pearson,
)

_HOURLY_RETURNS_CTES = f"""
    hours AS (FROM {HOURLY_HISTORY}),
    changes AS (
        SELECT hours.*, hours.price_usd / earlier.price_usd - 1 AS hourly_return
        FROM hours JOIN hours earlier
            ON earlier.coin_key = hours.coin_key AND earlier.hour + INTERVAL 1 HOUR = hours.hour
        WHERE hours.price_usd > 0 AND earlier.price_usd > 0
    )
"""

RETURNS_AND_VOLATILITY = f"""
    WITH {_HOURLY_RETURNS_CTES}
    SELECT coin_key, hour, price_usd, hourly_return, count(*) OVER last_day::INT AS return_count,
        stddev_samp(hourly_return) OVER last_day AS volatility_24h
    FROM changes
    WINDOW last_day AS (PARTITION BY coin_key ORDER BY hour RANGE INTERVAL 23 HOURS PRECEDING)
"""

GAP_FILLED_HOURS = f"""
    WITH hours AS (FROM {HOURLY_HISTORY}), clock AS (
        SELECT coin_key, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM hours GROUP BY coin_key
    )
    SELECT coin_key, hour, ts IS NOT NULL AS observed,
        last_value(price_usd IGNORE NULLS) OVER so_far AS price_usd,
        last_value(sentiment_score IGNORE NULLS) OVER so_far AS sentiment_score,
        date_diff('hour', max(hour) FILTER (hours.price_usd IS NOT NULL) OVER so_far, hour)::INT
            AS price_age_hours
    FROM clock LEFT JOIN hours USING (coin_key, hour)
    WINDOW so_far AS (PARTITION BY coin_key ORDER BY hour)
"""

LEAD_LAG = f"""
    WITH {_HOURLY_RETURNS_CTES}
    SELECT hours.coin_key, lag_hours::INT AS lag_hours, count(*) AS pair_count,
        CASE WHEN count(*) >= 3 THEN {pearson("hours.sentiment_score", "hourly_return")} END
            AS correlation
    FROM hours, range(-24, 25) lags (lag_hours), changes
    WHERE changes.coin_key = hours.coin_key AND changes.hour = hours.hour + to_hours(lag_hours)
        AND hours.sentiment_score IS NOT NULL
    GROUP BY 1, 2
"""

ROLLING_CORRELATION = f"""
    WITH hours AS (
        FROM {HOURLY_HISTORY} WHERE price_usd IS NOT NULL AND sentiment_score IS NOT NULL
    )
    SELECT coin_key, hours.hour, count(*)::INT AS pair_count,
        {pearson("recent.price_usd", "recent.sentiment_score")} AS correlation
    FROM hours JOIN hours recent USING (coin_key)
    WHERE recent.hour BETWEEN hours.hour - INTERVAL 167 HOURS AND hours.hour
    GROUP BY 1, 2
"""

SENTIMENT_REGIMES = f"""
    WITH moods AS (
        SELECT *, {mood("sentiment_score")} AS mood FROM {HOURLY_HISTORY}
        WHERE sentiment_score IS NOT NULL
    ), starts AS (
        SELECT *,
            lag(mood) OVER by_clock IS DISTINCT FROM mood
                OR lag(hour) OVER by_clock <> hour - INTERVAL 1 HOUR AS is_start
        FROM moods WINDOW by_clock AS (PARTITION BY coin_key ORDER BY hour)
    )
    SELECT coin_key, start_hour, max(hour) AS end_hour, mood, count(*)::INT AS hour_count,
        {MEAN_SCORE} AS mean_score,
        CASE
            WHEN first(price_usd ORDER BY hour) > 0 AND last(price_usd ORDER BY hour) > 0
            THEN last(price_usd ORDER BY hour) / first(price_usd ORDER BY hour) - 1
        END AS price_change
    FROM (
        SELECT *,
            max(hour) FILTER (is_start) OVER (PARTITION BY coin_key ORDER BY hour) AS start_hour
        FROM starts
    )
    GROUP BY coin_key, start_hour, mood
"""

RETURN_REGRESSION = f"""
    WITH {_HOURLY_RETURNS_CTES}
    SELECT coin_key, count(*) AS pair_count,
        CASE
            WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x)
        END AS slope,
        CASE
            WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN min(y)
            ELSE regr_intercept(y, x)
        END AS intercept,
        pow({pearson("x", "y")}, 2) AS r_squared
    FROM (
        SELECT coin_key, hours.sentiment_score AS x, hourly_return AS y
        FROM hours JOIN changes USING (coin_key)
        WHERE changes.hour = hours.hour + INTERVAL 1 HOUR AND x IS NOT NULL
    )
    GROUP BY coin_key
    HAVING count(*) >= 3
"""

SMOOTHED_SCORES = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT coin, current_ts, coin_key, ts, sentiment_score, row_number() OVER in_order AS step,
            pow(0.5, (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) / 3600e6 / 6) AS kept
        FROM {HISTORY}
        WHERE sentiment_score IS NOT NULL
        WINDOW in_order AS (PARTITION BY coin_key ORDER BY {SNAPSHOT_ORDER})
    ), smoothed AS (
        SELECT coin_key, step, sentiment_score AS level FROM steps WHERE step = 1
        UNION ALL
        SELECT steps.coin_key, steps.step, kept * level + (1 - kept) * sentiment_score
        FROM smoothed JOIN steps
            ON steps.coin_key = smoothed.coin_key AND steps.step = smoothed.step + 1
    )
    SELECT coin, current_ts, coin_key, ts, sentiment_score, round(level, 9) AS smoothed_score
    FROM steps JOIN smoothed USING (coin_key, step)
"""

RANK_CORRELATION = f"""
    WITH history AS (FROM {HISTORY}), ranked AS (
        SELECT coin_key,
            (rank() OVER by_price + count(*) OVER by_price) / 2 AS price_rank,
            (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
        FROM history
        WHERE price_usd IS NOT NULL AND sentiment_score IS NOT NULL
        WINDOW by_price AS (PARTITION BY coin_key ORDER BY price_usd),
            by_score AS (PARTITION BY coin_key ORDER BY sentiment_score)
    )
    SELECT coin_key, count(price_rank) AS pair_count,
        {pearson("price_rank", "score_rank")} AS rank_correlation
    FROM (SELECT DISTINCT coin_key FROM history) LEFT JOIN ranked USING (coin_key)
    GROUP BY coin_key
"""

PAIR_CORRELATIONS = f"""
    WITH {_HOURLY_RETURNS_CTES}
    SELECT a.coin_key AS coin_a, b.coin_key AS coin_b, count(*) AS shared_hours,
        {pearson("a.hourly_return", "b.hourly_return")} AS return_correlation,
        {pearson("a.sentiment_score", "b.sentiment_score")} AS sentiment_correlation
    FROM changes a JOIN changes b ON a.hour = b.hour AND a.coin_key < b.coin_key
    GROUP BY 1, 2
    HAVING count(*) >= 12
"""

CORRELATED_COIN_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([coin_a, coin_b]) AS one, unnest([coin_b, coin_a]) AS other
        FROM ({PAIR_CORRELATIONS})
        WHERE round(return_correlation, 9) >= 0.6
    ), reached AS (
        SELECT coin_key, coin_key AS member FROM {HISTORY}
        UNION
        SELECT coin_key, other FROM reached JOIN links ON one = member
    )
    SELECT coin_key, min(member) AS group_key, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE one = coin_key) AS link_count
    FROM reached
    GROUP BY coin_key
"""

MARKET_SENTIMENT = f"""
    WITH {_HOURLY_RETURNS_CTES}
    SELECT hour, count(*) AS coin_count,
        count(*) FILTER (hours.sentiment_score >= 0.2) AS positive_coins,
        count(*) FILTER (hours.sentiment_score <= -0.2) AS negative_coins,
        round(avg(hours.sentiment_score), 9) AS sentiment_score, avg(hourly_return) AS mean_return
    FROM hours LEFT JOIN changes USING (coin_key, hour)
    GROUP BY hour
"""

BACKTEST = f"""
    WITH {_HOURLY_RETURNS_CTES}, positions AS (
        SELECT coin_key, hours.hour, changes.price_usd / hours.price_usd AS factor,
            (hours.sentiment_score >= 0.2) IS TRUE AS held,
            held <> lag(held, 1, false) OVER (PARTITION BY coin_key ORDER BY hours.hour) AS traded
        FROM hours JOIN changes USING (coin_key)
        WHERE changes.hour = hours.hour + INTERVAL 1 HOUR
    ), accounts AS (
        SELECT *, product(if(held, factor, 1) * (1 - traded::INT * 0.001))
            OVER (PARTITION BY coin_key ORDER BY hour) AS worth
        FROM positions
    )
    SELECT coin_key, count(*) AS hour_count, count(*) FILTER (held) AS held_hours,
        count(*) FILTER (traded) AS trade_count, last(worth ORDER BY hour) - 1 AS strategy_return,
        product(factor) - 1 AS holding_return,
        max(1 - worth / greatest(peak, 1)) AS max_drawdown
    FROM (SELECT *, max(worth) OVER (PARTITION BY coin_key ORDER BY hour) AS peak FROM accounts)
    GROUP BY coin_key
"""

PARTIAL_CORRELATION = f"""
    WITH {_HOURLY_RETURNS_CTES}, residuals AS (
        SELECT coin_key, x, y, z, x - regr_slope(x, z) OVER own * z AS rest_of_x,
            y - regr_slope(y, z) OVER own * z AS rest_of_y
        FROM (
            SELECT coin_key, changes.sentiment_score AS x, later.hourly_return AS y,
                changes.hourly_return AS z
            FROM changes JOIN changes later USING (coin_key)
            WHERE later.hour = changes.hour + INTERVAL 1 HOUR AND x IS NOT NULL
        )
        WINDOW own AS (PARTITION BY coin_key)
    )
    SELECT coin_key, count(*) AS hour_count, {pearson("x", "y")} AS correlation,
        CASE
            WHEN correlation IS NOT NULL AND min(z) < max(z) THEN corr(rest_of_x, rest_of_y)
        END AS partial_correlation,
        partial_correlation * sqrt((count(*) - 3) / (1 - pow(partial_correlation, 2))) AS t_value
    FROM residuals
    GROUP BY coin_key
    HAVING count(*) >= 12
"""
