"""DuckDB SQL fragments shared by the reference queries.

The SQL favors simplicity over scalability so that it serves as an independent check on the Spark
implementation. Each table is exposed as a view of the same name; timestamps are timezone-naive UTC.
"""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def to_utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d:\d\d)')
            THEN {to_utc_timestamp(f"try_cast({text} AS TIMESTAMPTZ)")}
    END"""


def epoch_to_timestamp(seconds: str) -> str:
    return f"""CASE WHEN {seconds} >= 0 AND {seconds} < 253402300800 THEN make_timestamp(
        floor({seconds})::BIGINT * 1000000
        + round_even(({seconds} - floor({seconds})) * 1000000, 0)::BIGINT
    ) END"""


def format_iso_timestamp(timestamp: str) -> str:
    return (
        f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"
    )


def parse_key_hour(object_key: str) -> str:
    hour_path = rf"regexp_extract({object_key}, '(^|/)(\d{{4}}/\d\d/\d\d/([01]\d|2[0-3]))/[^/]*$', 2)"
    return f"try_strptime({hour_path}, '%Y/%m/%d/%H')"


def number(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE)
    END"""


def blank(text: str) -> str:
    return f"regexp_full_match(coalesce({text}, ''), '[{WHITESPACE_CHARS}]*')"


def mood(score: str) -> str:
    return f"""CASE
        WHEN {score} >= 0.2 THEN 'positive' WHEN {score} <= -0.2 THEN 'negative' ELSE 'neutral'
    END"""


def pearson(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE
        WHEN count(DISTINCT {x}) {non_null} > 1 AND count(DISTINCT {y}) {non_null} > 1 THEN corr({x}, {y})
    END"""


def parse_json_objects(body: str) -> str:
    """Return SQL that parses a JSON object or array of objects into a list, or NULL otherwise."""
    return f"""CASE
        WHEN NOT json_valid({body}) THEN NULL
        WHEN json_type({body}) = 'OBJECT' THEN [{body}::JSON]
        WHEN json_type({body}) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type({body}, '$[*]'))
            THEN json_extract({body}, '$[*]')
    END"""


def with_coin_mentions(relation: str) -> str:
    """Return SQL that adds ``mentioned`` (matching coins by priority) and ``coin`` (top match)."""
    return f"""(
        SELECT * EXCLUDE (tracked, search), mentioned[1] AS coin FROM (
            SELECT *, [
                c.coin FOR c IN tracked
                IF c.coin = lower(subreddit) OR len([
                    a FOR a IN c.aliases IF a <> '' AND contains(search, ' ' || a || ' ')
                ]) > 0
            ] AS mentioned
            FROM (SELECT *, lower(concat(' ', title, ' ', text, ' ')) AS search FROM {relation}),
                (SELECT list(coins ORDER BY priority, coin) AS tracked FROM coins)
        )
    )"""


def tagged(relation: str) -> str:
    return f"(SELECT * FROM {with_coin_mentions(relation)} WHERE coin IS NOT NULL)"


def with_sentiment_scores(relation: str, text: str = "left(text, 512)") -> str:
    """Return SQL that adds lexicon match counts, a sentiment label and a sentiment score."""
    return rf"""(
        SELECT *,
            CASE sign(positive_words - negative_words)
                WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral'
            END AS sentiment_label,
            (positive_words - negative_words) / greatest(positive_words + negative_words, 1)
                AS sentiment_score
        FROM (
            SELECT * EXCLUDE (words, good, bad),
                len([w FOR w IN words IF list_contains(good, w)])::INT AS positive_words,
                len([w FOR w IN words IF list_contains(bad, w)])::INT AS negative_words
            FROM (
                SELECT *, regexp_extract_all(lower(coalesce({text}, '')), '\p{{L}}+') AS words
                FROM {relation}
            ), (
                SELECT list(word) FILTER (weight > 0) AS good, list(word) FILTER (weight < 0) AS bad
                FROM lexicon
            )
        )
    )"""


def _with_ingest_columns(table: str) -> str:
    return f"""(
        SELECT *, date_trunc('hour', ingest_ts) AS ingest_hour, ingest_ts::DATE AS ingest_day
        FROM (
            SELECT * REPLACE ({to_utc_timestamp("ingest_ts")} AS ingest_ts,
                {to_utc_timestamp("arrived_at")} AS arrived_at),
                {parse_iso_timestamp("timestamp")} AS ts
            FROM {table}
        )
    )"""


MEAN_SCORE = "round(avg(sentiment_score), 9)"

LABEL_COUNTS = """
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count
"""

OBSERVATIONS = _with_ingest_columns("posts")

TICKS = _with_ingest_columns("ticks")

LATEST_POSTS = f"""(
    SELECT * FROM {OBSERVATIONS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, object_key DESC) = 1
)"""

EARLIEST_POSTS = f"""(
    SELECT * FROM {OBSERVATIONS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts, object_key) = 1
)"""

VALID_TICKS = f"""(
    SELECT DISTINCT object_key, coin, ts, price_usd FROM {TICKS}
    WHERE coin IS NOT NULL AND ts IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
)"""

HISTORY = rf"""(
    SELECT coin, current_ts, coin_key,
        coalesce(array_to_string([
            CASE
                WHEN i > 1 AND regexp_matches(coin_key[i - 1], '\p{{L}}') THEN coin_key[i]
                ELSE upper(coin_key[i])
            END.replace('_', ' ')
            FOR i IN range(1, length(coin_key) + 1)
        ], ''), '') AS coin_display,
        ts, {number("price_usd")} AS price_usd, price_sample_count, sentiment_label,
        {number("sentiment_score")} AS sentiment_score
    FROM (
        SELECT *, {parse_iso_timestamp("current_ts")} AS ts,
            lower(regexp_replace(coin, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')) AS coin_key
        FROM snapshots
    )
    WHERE ts IS NOT NULL
)"""

SNAPSHOT_ORDER = "ts, coin, current_ts"

SNAPSHOT_ORDER_DESC = "ts DESC, coin DESC, current_ts DESC"

HOURLY_HISTORY = f"""(
    SELECT coin_key, date_trunc('hour', ts) AS hour, ts, price_usd, price_sample_count,
        sentiment_label, sentiment_score, count(*) OVER same_hour AS run_count
    FROM {HISTORY}
    WINDOW same_hour AS (PARTITION BY coin_key, date_trunc('hour', ts))
    QUALIFY row_number() OVER (same_hour ORDER BY {SNAPSHOT_ORDER_DESC}) = 1
)"""
