"""DuckDB reference SQL defining the expected results of the ``streams`` jobs after full replay."""

from moodtape.plans.dashboard_sql import UPSERTED_STORE
from moodtape.plans.ingest_sql import NOTIFIED_FILES, POST_FILE_RECORDS, TICK_RECORDS
from moodtape.plans.inputs_sql import (
    HISTORY,
    MEAN_SCORE,
    OBSERVATIONS,
    SNAPSHOT_ORDER,
    VALID_TICKS,
    to_utc_timestamp,
    with_coin_mentions,
    mood,
    with_sentiment_scores,
    tagged,
)

SCORED_FILE_RECORDS = f"""
    SELECT object_key, ingest_hour, id, coin, sentiment_label, sentiment_score
    FROM {with_sentiment_scores(with_coin_mentions(f"({POST_FILE_RECORDS})"))}
"""

HOURLY_NOTIFICATION_STATS = f"""
    SELECT ingest_hour, count(*) AS notification_count, count(DISTINCT object_key) AS object_count,
        min({to_utc_timestamp("received_at")}) AS first_received_at,
        max({to_utc_timestamp("received_at")}) AS last_received_at
    FROM ({NOTIFIED_FILES}) JOIN notifications USING (batch_id)
    WHERE ingest_hour IS NOT NULL
    GROUP BY ingest_hour
"""

FIRST_ARRIVALS = f"""
    SELECT id, object_key, arrived_at, subreddit, title, upvotes
    FROM {OBSERVATIONS}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, object_key) = 1
"""

QUOTED_HOURLY_PRICES = f"""
    SELECT coin, date_trunc('hour', polled_at) AS ts_hour, avg(price_usd) AS price_usd,
        count(*) AS price_sample_count,
        last(price_usd ORDER BY polled_at, poll_id) FILTER (price_usd IS NOT NULL) AS last_price
    FROM ({TICK_RECORDS})
    GROUP BY coin, ts_hour
"""

SLIDING_SENTIMENT = f"""
    SELECT coin, window_start, window_start + INTERVAL 1 HOUR AS window_end,
        count(*) AS observation_count, {MEAN_SCORE} AS sentiment_score,
        {mood(MEAN_SCORE)} AS sentiment_label
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, ingest_ts) - to_minutes(back) AS window_start
        FROM {with_sentiment_scores(tagged(OBSERVATIONS))}, range(0, 60, 15) steps (back)
    )
    GROUP BY coin, window_start
"""

JOINED_WINDOWS = f"""
    SELECT coin, window_start, observation_count, sentiment_score,
        coalesce(tick_count, 0) AS tick_count, price_usd
    FROM (
        SELECT coin, time_bucket(INTERVAL 5 MINUTES, ingest_ts) AS window_start,
            count(*) AS observation_count, {MEAN_SCORE} AS sentiment_score
        FROM {with_sentiment_scores(tagged(OBSERVATIONS))}
        GROUP BY ALL
    ) LEFT JOIN (
        SELECT coin, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, count(*) AS tick_count,
            avg(price_usd) AS price_usd
        FROM {VALID_TICKS}
        GROUP BY ALL
    ) USING (coin, window_start)
"""

CORRECTED_METRICS = f"""
    WITH corrected AS ({UPSERTED_STORE}), snapshots AS (FROM corrected)
    SELECT coin_key, count(*) AS snapshot_count, max(ts) AS latest_ts,
        last(price_usd ORDER BY {SNAPSHOT_ORDER}) AS latest_price,
        last(sentiment_label ORDER BY {SNAPSHOT_ORDER}) AS latest_label,
        {MEAN_SCORE} AS avg_sentiment
    FROM {HISTORY}
    GROUP BY coin_key
"""

FLIP_ALERTS = f"""
    SELECT coin, current_ts, coin_key, ts, {mood("sentiment_score")} AS mood, sentiment_score,
        lag(ts) OVER in_order AS previous_ts, lag(sentiment_score) OVER in_order AS previous_score
    FROM {HISTORY}
    WHERE abs(sentiment_score) >= 0.2
    WINDOW in_order AS (PARTITION BY coin_key ORDER BY {SNAPSHOT_ORDER})
    QUALIFY sign(previous_score) <> sign(sentiment_score)
"""
