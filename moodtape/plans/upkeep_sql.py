"""DuckDB reference SQL defining the expected results of the ``upkeep`` queries."""

from moodtape.plans.hourly_sql import FACTS, build_facts_sql
from moodtape.plans.ingest_sql import RECOMPUTE_REQUESTS
from moodtape.plans.inputs_sql import (
    HOURLY_HISTORY,
    LATEST_POSTS,
    MEAN_SCORE,
    OBSERVATIONS,
    TICKS,
    blank,
    to_utc_timestamp,
    mood,
    with_sentiment_scores,
    tagged,
)

CURRENT_POSTS = f"""
    SELECT id, title, text, subreddit, upvotes, num_comments, first_seen, last_seen,
        observation_count
    FROM {LATEST_POSTS} JOIN (
        SELECT id, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
            count(DISTINCT object_key) AS observation_count
        FROM {OBSERVATIONS}
        GROUP BY id
    ) USING (id)
"""

_FEEDS = f"""(
    SELECT 'posts' AS feed, * FROM {OBSERVATIONS}
    UNION ALL BY NAME
    SELECT 'ticks' AS feed, * FROM {TICKS}
)"""

EXPIRY_REPORT = f"""
    SELECT feed, ingest_hour,
        count(*) FILTER (arrived_at + INTERVAL 168 HOURS <= '2026-01-06 12:30:00') AS expired_rows,
        count(*) - expired_rows AS kept_rows, expired_rows = 0 AS complete
    FROM {_FEEDS}
    GROUP BY feed, ingest_hour
"""

_IS_REMOVED = (
    f"(id IN (SELECT id FROM {LATEST_POSTS} WHERE text = '[removed]')) IS TRUE"
)

FACTS_CORRECTED_FOR_REMOVALS = f"""
    SELECT coin, ingest_hour, ts_hour, erased_count, kept_count,
        old.sentiment_score AS old_sentiment_score, new.sentiment_score, new.sentiment_label
    FROM ({FACTS}) old
    JOIN (
        SELECT coin, ingest_hour, count(*) FILTER ({_IS_REMOVED}) AS erased_count,
            count(*) FILTER (NOT {_IS_REMOVED}) AS kept_count
        FROM {tagged(OBSERVATIONS)}
        GROUP BY coin, ingest_hour
    ) USING (coin, ingest_hour)
    LEFT JOIN ({build_facts_sql(f"(FROM {OBSERVATIONS} WHERE NOT {_IS_REMOVED})", TICKS)}) new
        USING (coin, ingest_hour, ts_hour)
"""

RUN_HISTORY = f"""
    WITH runs AS (
        SELECT DISTINCT ingest_hour,
            time_bucket(INTERVAL 5 MINUTES, {to_utc_timestamp("received_at")}) + INTERVAL 5 MINUTES AS run_ts
        FROM ({RECOMPUTE_REQUESTS}) JOIN notifications USING (batch_id)
    ), sentiment AS (
        SELECT coin, ingest_hour, run_ts, count(*) AS observation_count,
            {MEAN_SCORE} AS sentiment_score, {mood(MEAN_SCORE)} AS sentiment_label
        FROM {with_sentiment_scores(tagged(OBSERVATIONS))} JOIN runs USING (ingest_hour)
        WHERE arrived_at < run_ts
        GROUP BY coin, ingest_hour, run_ts
    ), prices AS (
        SELECT coin, ingest_hour, run_ts, date_trunc('hour', ts) AS ts_hour,
            avg(price_usd) FILTER (isfinite(price_usd)) AS price_usd, count(*) AS price_sample_count
        FROM {TICKS} JOIN runs USING (ingest_hour)
        WHERE arrived_at < run_ts AND ts IS NOT NULL
        GROUP BY ALL
    )
    SELECT coin, ingest_hour, run_ts, observation_count, price_usd, price_sample_count,
        sentiment_label, sentiment_score
    FROM sentiment JOIN prices USING (coin, ingest_hour, run_ts)
    QUALIFY row_number() OVER (PARTITION BY coin, ingest_hour, run_ts ORDER BY ts_hour DESC) = 1
"""

HOURLY_SNAPSHOTS = f"SELECT * FROM {HOURLY_HISTORY}"

FEED_QUALITY = f"""
    SELECT feed, ingest_hour, rule, count(*) FILTER (broken) AS failed_rows, count(*) AS total_rows
    FROM (
        SELECT feed, ingest_hour, ts IS NULL AS invalid_time,
            arrived_at >= ingest_hour + INTERVAL 1 HOUR AS late_file,
            row_number() OVER (PARTITION BY feed, object_key) > 1 AS repeated_row,
            CASE feed WHEN 'posts' THEN id IS NULL END AS missing_id,
            CASE feed WHEN 'posts' THEN {blank("text")} END AS blank_text,
            CASE feed WHEN 'posts' THEN (upvotes >= 0) IS NOT TRUE END AS invalid_upvotes,
            CASE feed WHEN 'ticks' THEN coin IS NULL END AS missing_coin,
            CASE feed WHEN 'ticks' THEN (isfinite(price_usd) AND price_usd > 0) IS NOT TRUE END
                AS invalid_price
        FROM {_FEEDS}
    ) UNPIVOT (broken FOR rule IN (
        invalid_time, late_file, repeated_row, missing_id, blank_text, invalid_upvotes,
        missing_coin, invalid_price
    ))
    GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
    SELECT feed, wait_minutes, count(*) FILTER (missed) AS missed_rows, count(*) AS total_rows,
        count(DISTINCT ingest_hour) FILTER (missed) AS incomplete_hours,
        count(DISTINCT ingest_hour) AS total_hours
    FROM (
        SELECT *, arrived_at >= ingest_hour + to_minutes(60 + wait_minutes) AS missed
        FROM {_FEEDS}, unnest([0, 1, 5, 15, 60, 360, 1440, 2880]) waits (wait_minutes)
    )
    GROUP BY feed, wait_minutes
"""

POLL_CAPACITY = f"""
    SELECT subreddit, sum(written)::BIGINT AS post_count, count(*) AS active_intervals,
        count(*) FILTER (written >= 20) AS full_intervals, max(written) AS peak_posts
    FROM (
        SELECT lower(subreddit) AS subreddit, count(*) AS written
        FROM {LATEST_POSTS}
        WHERE ts IS NOT NULL
        GROUP BY lower(subreddit), time_bucket(INTERVAL 5 MINUTES, ts)
    )
    GROUP BY subreddit
"""
