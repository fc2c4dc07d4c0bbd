"""DuckDB reference SQL defining the expected results of the ``posts`` queries."""

from moodtape.plans.inputs_sql import (
    LATEST_POSTS,
    OBSERVATIONS,
    epoch_to_timestamp,
    with_coin_mentions,
    with_sentiment_scores,
)

COIN_TAGS = f"SELECT object_key, id, coin FROM {with_coin_mentions('posts')}"

WORD_LIST_SCORES = f"""
    SELECT object_key, id, positive_words, negative_words, sentiment_label, sentiment_score
    FROM {with_sentiment_scores("posts")}
"""

WORD_WEIGHT_SCORES = r"""
    SELECT object_key,
        CASE sign(z) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
            AS sentiment_label,
        sign(z) / (1 + exp(-abs(z))) AS sentiment_score
    FROM (
        SELECT object_key, coalesce(list_sum([
            weights[lower(w)] FOR w IN regexp_extract_all(left(text, 512), '\p{L}+')
        ]), 0) AS z
        FROM posts, (SELECT map(list(word), list(weight)) AS weights FROM lexicon)
    )
"""

CONFORMED_POSTS = f"""
    SELECT origin, id, subreddit, ts AS created_at, date_trunc('hour', ts) AS ts_hour, upvotes,
        sentiment_label, NULL::DOUBLE AS sentiment_score
    FROM (
        SELECT 'posts' AS origin, id, subreddit, ts, upvotes, NULL::VARCHAR AS sentiment_label
        FROM {OBSERVATIONS}
        UNION ALL
        SELECT 'labeled_posts', id, subreddit, {epoch_to_timestamp("created_utc")}, score, sentiment
        FROM labeled_posts
    )
"""

NEWEST_POSTS = f"""
    SELECT lower(subreddit) AS subreddit,
        row_number() OVER (PARTITION BY lower(subreddit) ORDER BY ts DESC, id)::INT AS rank,
        id, ts AS created_at, title, upvotes
    FROM {LATEST_POSTS}
    WHERE subreddit IS NOT NULL AND ts IS NOT NULL
    QUALIFY rank <= 20
"""

_DISTINCT_OBSERVATIONS = f"(SELECT DISTINCT * FROM {OBSERVATIONS} WHERE id IS NOT NULL)"
_POST_WINDOW = "(PARTITION BY id ORDER BY ingest_ts, object_key)"

POST_VERSIONS = f"""
    WITH edits AS (
        SELECT *,
            row_number() OVER by_post = 1
                OR title IS DISTINCT FROM lag(title) OVER by_post
                OR text IS DISTINCT FROM lag(text) OVER by_post AS edited
        FROM {with_sentiment_scores(_DISTINCT_OBSERVATIONS)}
        WINDOW by_post AS {_POST_WINDOW}
    )
    SELECT id, version, min(ingest_ts) AS valid_from,
        lead(min(ingest_ts)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
        count(*) AS observation_count, coalesce(first(text) = '[removed]', false) AS removed,
        first(sentiment_score) AS sentiment_score
    FROM (SELECT *, sum(edited::INT) OVER {_POST_WINDOW}::INT AS version FROM edits)
    GROUP BY id, version
"""

UPVOTE_GROWTH = f"""
    SELECT id, count(*) AS observation_count,
        first(upvotes ORDER BY ingest_ts, object_key) AS first_upvotes,
        last(upvotes ORDER BY ingest_ts, object_key) AS last_upvotes,
        max(upvotes) AS peak_upvotes, max(jump) AS biggest_jump,
        (last_upvotes - first_upvotes)
            / nullif((epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 3600e6, 0)
            AS upvotes_per_hour
    FROM (
        SELECT *, upvotes - lag(upvotes) OVER {_POST_WINDOW} AS jump
        FROM {_DISTINCT_OBSERVATIONS} WHERE upvotes >= 0
    )
    GROUP BY id
    HAVING count(*) >= 2
"""
