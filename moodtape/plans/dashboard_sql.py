"""DuckDB reference SQL for the queries in ``dashboard``."""

from moodtape.plans.inputs_sql import (
    HISTORY,
    MEAN_SCORE,
    SNAPSHOT_ORDER_DESC,
    SNAPSHOT_ORDER,
    pearson,
)

_MEASURES = "price_usd, price_sample_count, sentiment_label, sentiment_score"
_LABEL_TEXT = "upper(sentiment_label[1]) || lower(sentiment_label[2:])"
_IN_CHOSEN_WEEK = "ts BETWEEN '2025-12-15 06:00:00' AND '2025-12-22 06:00:00'"

NORMALIZED_SNAPSHOTS = f"SELECT * FROM {HISTORY}"


def _figures(history: str) -> str:
    return f"""(
        SELECT coin_key, coin_display, count(*) AS snapshot_count, max(ts) AS latest_ts,
            last(price_usd ORDER BY {SNAPSHOT_ORDER}) AS latest_price,
            last(price_sample_count ORDER BY {SNAPSHOT_ORDER}) AS latest_sample_count,
            {MEAN_SCORE} AS avg_sentiment, {pearson("price_usd", "sentiment_score")} AS correlation
        FROM {history}
        GROUP BY coin_key, coin_display
    )"""


HEADLINE_FIGURES = f"""
    SELECT *, coalesce(format('{{:,.2f}}', latest_price), 'Unavailable') AS price_text,
        coalesce(format('{{:.2f}}', correlation), 'Insufficient data') AS correlation_text
    FROM {_figures(HISTORY)}
"""

UPSERTED_STORE = f"""
    SELECT coin, current_ts, {_MEASURES}, write_id AS last_write_id,
        CASE
            WHEN write_id IS NULL THEN 'kept'
            WHEN bool_or(write_id IS NULL) OVER same_key THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM (FROM snapshots UNION ALL BY NAME FROM snapshot_writes)
    WINDOW same_key AS (PARTITION BY coin, current_ts)
    QUALIFY row_number() OVER (same_key ORDER BY write_id DESC NULLS LAST) = 1
"""

SELECTED_RANGE = f"""
    SELECT row_number() OVER (ORDER BY {SNAPSHOT_ORDER}) AS position, coin, current_ts, ts,
        {_MEASURES}
    FROM {HISTORY}
    WHERE coin_key = 'bitcoin' AND {_IN_CHOSEN_WEEK}
"""

COIN_MENU = f"""
    WITH history AS (FROM {HISTORY})
    SELECT coin_key, coalesce(display_name, made_name) AS coin_display,
        row_number() OVER (ORDER BY pinned_position NULLS LAST, coin_display, coin_key)::INT
            AS menu_position,
        (SELECT min(ts) FROM history) AS range_start, (SELECT max(ts) FROM history) AS range_end
    FROM (SELECT DISTINCT coin_key, coin_display AS made_name FROM history)
    LEFT JOIN coins ON coin = coin_key
"""

MENU_WITH_FIGURES_OF_RANGE = f"""
    SELECT menu.*, coalesce(snapshot_count, 0) AS snapshot_count, latest_ts, latest_price,
        latest_sample_count, avg_sentiment, correlation
    FROM ({COIN_MENU}) menu
    LEFT JOIN {_figures(f"{HISTORY} WHERE {_IN_CHOSEN_WEEK}")} USING (coin_key)
"""

LABEL_DISTRIBUTION = f"""
    SELECT coin_key, sentiment_label, {_LABEL_TEXT} AS label_display, count(*) AS snapshot_count
    FROM {HISTORY}
    WHERE sentiment_label IS NOT NULL
    GROUP BY ALL
"""

HIGHLIGHTS = f"""
    SELECT coin_key, side,
        row_number() OVER (
            PARTITION BY coin_key, side ORDER BY direction * sentiment_score, {SNAPSHOT_ORDER}
        )::INT AS rank,
        ts, sentiment_score, price_usd, strftime(ts, '%Y-%m-%d %H:%M UTC') AS time_text,
        format('{{:.2f}}', sentiment_score) AS score_text,
        coalesce(format('${{:,.2f}}', price_usd), 'n/a') AS price_text,
        coalesce({_LABEL_TEXT}, 'Unknown') AS label_text
    FROM {HISTORY}, (VALUES ('highest', -1), ('lowest', 1)) sides (side, direction)
    WHERE sentiment_score IS NOT NULL
    QUALIFY rank <= 5
"""

CHART_SERIES = f"""
    SELECT coin_key, series,
        row_number() OVER (PARTITION BY coin_key, series ORDER BY {SNAPSHOT_ORDER}) AS position,
        ts, value
    FROM {HISTORY} UNPIVOT (value FOR series IN (price_usd, sentiment_score))
"""

THINNED_SERIES = f"""
    SELECT coin_key, series, time_bucket(INTERVAL 6 HOURS, ts) AS period_start,
        count(*) AS point_count, arg_min(value, position) AS first_value,
        arg_max(value, position) AS last_value,
        min(value) AS min_value, first(ts ORDER BY value, ts) AS min_ts,
        max(value) AS max_value, first(ts ORDER BY value DESC, ts) AS max_ts
    FROM ({CHART_SERIES})
    GROUP BY ALL
"""

RECENT_SNAPSHOTS = f"""
    SELECT coin_key,
        row_number() OVER (PARTITION BY coin_key ORDER BY {SNAPSHOT_ORDER})::INT AS position,
        coin, ts, {_MEASURES}
    FROM (
        FROM {HISTORY}
        QUALIFY row_number() OVER (PARTITION BY coin_key ORDER BY {SNAPSHOT_ORDER_DESC}) <= 500
    )
"""
