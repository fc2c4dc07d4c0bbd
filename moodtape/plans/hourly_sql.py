"""DuckDB reference SQL defining the expected results of the ``hourly`` queries."""

from moodtape.plans.ingest_sql import (
    POST_FILE_RECORDS,
    POST_RECORDS,
    PRICE_FILE_RECORDS,
    RECOMPUTE_REQUESTS,
    TICK_RECORDS,
)
from moodtape.plans.inputs_sql import (
    LABEL_COUNTS,
    LATEST_POSTS,
    MEAN_SCORE,
    OBSERVATIONS,
    TICKS,
    VALID_TICKS,
    mood,
    number,
    pearson,
    with_sentiment_scores,
    tagged,
    parse_iso_timestamp,
)


def _sentiment_sql(posts: str, count_as: str = "observation_count") -> str:
    return f"""
        SELECT coin, ingest_hour, count(*) AS {count_as}, {LABEL_COUNTS},
            {MEAN_SCORE} AS sentiment_score, {mood(MEAN_SCORE)} AS sentiment_label
        FROM {with_sentiment_scores(tagged(posts))}
        GROUP BY coin, ingest_hour
    """


def _prices_sql(ticks: str) -> str:
    return f"""
        SELECT coin, ingest_hour, date_trunc('hour', {parse_iso_timestamp("timestamp")}) AS ts_hour,
            avg(price_usd) FILTER (isfinite(price_usd)) AS price_usd, count(*) AS price_sample_count
        FROM {ticks}
        WHERE ts_hour IS NOT NULL
        GROUP BY ALL
    """


def build_facts_sql(posts: str, ticks: str) -> str:
    return f"""
        SELECT coin, ingest_hour, ts_hour, price_usd, price_sample_count, sentiment_label,
            sentiment_score
        FROM ({_prices_sql(ticks)}) JOIN ({_sentiment_sql(posts)}) USING (coin, ingest_hour)
    """


HOURLY_SENTIMENT = _sentiment_sql(OBSERVATIONS)

DEDUPLICATED_HOURLY_SENTIMENT = _sentiment_sql(
    f"""(
        SELECT * FROM {OBSERVATIONS} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, ingest_hour ORDER BY ingest_ts DESC, object_key DESC
        ) = 1
    )""",
    count_as="post_count",
)

_CURRENT_SCORES = f"""(
    SELECT coin, ingest_hour, title, text, sentiment_score AS current_score
    FROM {with_sentiment_scores(tagged(OBSERVATIONS))}
)"""

WHOLE_POST_SENTIMENT = f"""
    SELECT *, {mood("sentiment_score")} AS sentiment_label,
        {mood("candidate_score")} AS candidate_label
    FROM (
        SELECT coin, ingest_hour, count(*) AS observation_count,
            count(*) FILTER (current_score <> sentiment_score) AS changed_count,
            round(avg(current_score), 9) AS sentiment_score, {MEAN_SCORE} AS candidate_score
        FROM {with_sentiment_scores(_CURRENT_SCORES, "concat(title, ' ', text)")}
        GROUP BY coin, ingest_hour
    )
"""

HOURLY_PRICES = _prices_sql(TICKS)

FACTS = build_facts_sql(OBSERVATIONS, TICKS)

PARTITIONED_FACTS = f"""
    SELECT *, strftime(ingest_hour, '%Y') AS year, strftime(ingest_hour, '%m') AS month,
        strftime(ingest_hour, '%d') AS day, strftime(ingest_hour, '%H') AS hour
    FROM ({FACTS})
"""

FACTS_OF_NOTIFIED_HOURS = f"""
    SELECT * FROM ({FACTS}) WHERE ingest_hour IN (SELECT ingest_hour FROM ({RECOMPUTE_REQUESTS}))
"""

FACTS_OF_RAW_FILES = build_facts_sql(
    f"(FROM ({POST_FILE_RECORDS}) WHERE starts_with(object_key, 'raw/reddit/cryptocurrency/'))",
    f"(FROM ({PRICE_FILE_RECORDS}) WHERE starts_with(object_key, 'raw/coingecko/'))",
)

EVENT_TIME_FACTS = f"""
    SELECT * FROM (
        SELECT coin, date_trunc('hour', ts) AS ts_hour, count(*) AS post_count,
            {MEAN_SCORE} AS sentiment_score, {mood(MEAN_SCORE)} AS sentiment_label
        FROM {with_sentiment_scores(tagged(LATEST_POSTS))}
        GROUP BY coin, ts_hour
    ) JOIN (
        SELECT coin, date_trunc('hour', ts) AS ts_hour, avg(price_usd) AS price_usd,
            count(*) AS price_sample_count
        FROM {VALID_TICKS}
        GROUP BY coin, ts_hour
    ) USING (coin, ts_hour)
"""

JOIN_COVERAGE = f"""
    SELECT coin, ingest_hour, count(*) - count(ts) AS observation_count, count(ts) AS tick_count,
        CASE
            WHEN tick_count = 0 THEN 'no_price' WHEN observation_count = 0 THEN 'no_posts'
            ELSE 'matched'
        END AS status,
        CASE status WHEN 'matched' THEN count(DISTINCT date_trunc('hour', ts)) ELSE 0 END
            AS fact_rows
    FROM (
        SELECT coin, ingest_hour, ts FROM {TICKS} WHERE coin IS NOT NULL AND ts IS NOT NULL
        UNION ALL
        SELECT coin, ingest_hour, NULL FROM {tagged(OBSERVATIONS)}
    )
    GROUP BY coin, ingest_hour
"""

_LAST_ARRIVALS = f"""(
    SELECT ingest_hour, max(arrived_at) AS last_arrival
    FROM (FROM {OBSERVATIONS} UNION ALL BY NAME FROM {TICKS})
    GROUP BY ingest_hour
)"""

PUBLISHED_STORE = f"""
    WITH puts AS (
        SELECT coin, strftime(last_arrival, '%Y-%m-%dT%H:%M:%S.%f') AS current_ts, price_usd,
            price_sample_count, sentiment_label, sentiment_score, true AS published
        FROM ({FACTS}) JOIN {_LAST_ARRIVALS} USING (ingest_hour)
        QUALIFY row_number() OVER (
            PARTITION BY coin, last_arrival ORDER BY ingest_hour DESC, ts_hour DESC
        ) = 1
    )
    SELECT * FROM puts
    UNION ALL
    SELECT coin, current_ts, {number("price_usd")}, price_sample_count, sentiment_label,
        {number("sentiment_score")}, false
    FROM snapshots ANTI JOIN puts USING (coin, current_ts)
"""

_CUT_OFF = "TIMESTAMP '2026-01-01 00:30:00'"

_FACTS_AT_CUT_OFF = build_facts_sql(
    f"(FROM {OBSERVATIONS} WHERE arrived_at < {_CUT_OFF})",
    f"(FROM {TICKS} WHERE arrived_at < {_CUT_OFF})",
)

RESTATED_FACTS = f"""
    SELECT facts.*, last_arrival >= {_CUT_OFF} AS recomputed,
        old.price_sample_count AS old_price_sample_count, old.sentiment_score AS old_sentiment_score
    FROM ({FACTS}) facts
    JOIN {_LAST_ARRIVALS} USING (ingest_hour)
    LEFT JOIN ({_FACTS_AT_CUT_OFF}) old USING (coin, ingest_hour, ts_hour)
"""

_FACTS_OF_POLLS = build_facts_sql(
    f"(SELECT *, date_trunc('hour', polled_at) AS ingest_hour FROM ({POST_RECORDS}))",
    f"(SELECT *, date_trunc('hour', polled_at) AS ingest_hour FROM ({TICK_RECORDS}))",
)

FIGURES_OF_POLLS = f"""
    SELECT coin, count(*) AS snapshot_count, max(ingest_hour) + INTERVAL 1 HOUR AS latest_ts,
        last(price_usd ORDER BY ingest_hour) AS latest_price,
        last(sentiment_label ORDER BY ingest_hour) AS latest_label,
        {MEAN_SCORE} AS avg_sentiment, {pearson("price_usd", "sentiment_score")} AS correlation
    FROM ({_FACTS_OF_POLLS})
    GROUP BY coin
"""

FACTS_OF_POLLS_WITH_FOLDERS = f"""
    SELECT coin, ingest_hour,
        strftime(ingest_hour, 'raw/reddit/cryptocurrency/%Y/%m/%d/%H') AS input_path,
        'raw/coingecko/' || coin || strftime(ingest_hour, '/%Y/%m/%d/%H') AS price_path,
        price_usd, price_sample_count, sentiment_label, sentiment_score
    FROM ({_FACTS_OF_POLLS})
"""
