"""DuckDB reference SQL defining the expected results of the ``ingest`` queries."""

from moodtape.plans.inputs_sql import (
    blank,
    to_utc_timestamp,
    epoch_to_timestamp,
    format_iso_timestamp,
    parse_json_objects,
    parse_key_hour,
    number,
)

POST_RECORDS = f"""
    SELECT 'reddit/cryptocurrency' AS source, {to_utc_timestamp("polled_at")} AS polled_at, id, title,
        selftext AS text, subreddit, {format_iso_timestamp(epoch_to_timestamp("created_utc"))} AS timestamp,
        score AS upvotes, num_comments
    FROM submissions
"""

TICK_RECORDS = f"""
    SELECT poll_id, polled_at, member.key AS coin,
        {number("json_extract(member.value, '$.usd')::VARCHAR")} AS price_usd,
        {format_iso_timestamp("polled_at")} AS timestamp, 'coingecko/' || member.key AS source
    FROM (
        SELECT poll_id, {to_utc_timestamp("polled_at")} AS polled_at,
            unnest(map_entries(CASE
                WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload::JSON::MAP(VARCHAR, JSON)
            END)) AS member
        FROM quote_payloads
    )
    WHERE list_contains(json_keys(member.value), 'usd')
"""

LANDED_RECORDS = f"""
    SELECT source, strftime(polled_at, '%Y/%m/%d/%H') AS hour_path, timestamp, id, title, text,
        subreddit, upvotes, num_comments, coin, price_usd
    FROM (({POST_RECORDS}) UNION ALL BY NAME ({TICK_RECORDS}))
"""

QUOTE_BATCHES = f"""
    SELECT poll_id, strftime(polled_at, 'raw/crypto/coingecko/%Y/%m/%d/%H') AS folder, timestamp,
        count(*)::INT AS tick_count,
        list({{'coin': coin, 'price_usd': price_usd}} ORDER BY coin) AS ticks
    FROM ({TICK_RECORDS})
    GROUP BY ALL
"""

_OBJECTS_WITH_INGEST_HOUR = f"""(
    SELECT object_key, body, {parse_key_hour("object_key")} AS ingest_hour,
        {parse_json_objects("body")} AS records
    FROM raw_objects
    WHERE ingest_hour IS NOT NULL
)"""


def _integer_field_sql(name: str) -> str:
    return f"""CASE
        WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '{name}' AS BIGINT)
    END AS {name}"""


POST_FILE_RECORDS = f"""
    SELECT object_key, array_to_string(string_split(object_key, '/')[2:-6], '/') AS source,
        ingest_hour, record ->> 'id' AS id, record ->> 'title' AS title, record ->> 'text' AS text,
        record ->> 'subreddit' AS subreddit, record ->> 'timestamp' AS timestamp,
        {_integer_field_sql("upvotes")}, {_integer_field_sql("num_comments")}
    FROM (SELECT *, unnest(records) AS record FROM {_OBJECTS_WITH_INGEST_HOUR})
    WHERE starts_with(object_key, 'raw/reddit/')
"""

PRICE_FILE_RECORDS = f"""
    WITH files AS (
        SELECT * FROM {_OBJECTS_WITH_INGEST_HOUR}
        WHERE regexp_matches(object_key, '^raw/(crypto/)?coingecko/')
    )
    SELECT object_key, ingest_hour, record ->> 'coin' AS coin,
        {number("json_extract(record, '$.price_usd')::VARCHAR")} AS price_usd,
        record ->> 'timestamp' AS timestamp, NULL::VARCHAR AS corrupt_record
    FROM (SELECT *, unnest(records) AS record FROM files)
    UNION ALL
    SELECT object_key, ingest_hour, NULL, NULL, NULL, body
    FROM files WHERE records IS NULL AND NOT {blank("body")}
"""

NOTIFIED_FILES = f"""
    WITH messages AS (
        SELECT batch_id, generate_subscripts(records, 1) - 1 AS message_position,
            unnest(records) AS message
        FROM notifications
    ), lists AS (
        SELECT *,
            CASE WHEN json_valid(message.body) THEN json_extract(message.body, '$.Records[*]') END
                AS entries
        FROM messages
    )
    SELECT batch_id, message_position::INT AS message_position,
        record_position::INT AS record_position, message.message_id AS message_id,
        entry ->> '$.s3.bucket.name' AS bucket_name, entry ->> '$.s3.object.key' AS object_key,
        {parse_key_hour("object_key")} AS ingest_hour
    FROM (
        SELECT *, generate_subscripts(entries, 1) - 1 AS record_position, unnest(entries) AS entry
        FROM lists
    )
    WHERE bucket_name <> '' AND object_key <> ''
"""

RECOMPUTE_REQUESTS = f"""
    SELECT batch_id, ingest_hour, strftime(ingest_hour, '%Y/%m/%d/%H') AS job_name,
        'raw/reddit/cryptocurrency/' || job_name AS input_path,
        'processed/reddit/' || job_name AS output_path,
        count(*) AS notification_count,
        first(message_id ORDER BY message_position) AS first_message_id
    FROM ({NOTIFIED_FILES})
    WHERE ingest_hour IS NOT NULL
    GROUP BY batch_id, ingest_hour
"""

NOTIFICATION_ISSUES = f"""
    WITH announced AS (
        SELECT object_key, count(*) AS times, min({to_utc_timestamp("received_at")}) AS first_received_at
        FROM ({NOTIFIED_FILES}) JOIN notifications USING (batch_id)
        GROUP BY object_key
    ), landed AS (SELECT DISTINCT object_key, {to_utc_timestamp("arrived_at")} AS arrived_at FROM posts)
    SELECT object_key,
        CASE
            WHEN arrived_at IS NULL THEN 'unknown_file'
            WHEN times IS NULL THEN 'unannounced'
            WHEN times > 1 THEN 'repeated'
        END AS problem,
        coalesce(times, 0) AS notification_count, arrived_at, first_received_at
    FROM landed FULL JOIN announced USING (object_key)
    WHERE problem IS NOT NULL
"""
