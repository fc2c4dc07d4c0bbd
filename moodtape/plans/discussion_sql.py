"""DuckDB reference SQL defining the expected results of the ``discussion`` queries."""

from moodtape.plans.inputs_sql import (
    EARLIEST_POSTS,
    LABEL_COUNTS,
    LATEST_POSTS,
    MEAN_SCORE,
    OBSERVATIONS,
    WHITESPACE_CHARS,
    epoch_to_timestamp,
    with_coin_mentions,
    with_sentiment_scores,
    tagged,
)

PRESCORED_SENTIMENT = f"""
    SELECT coin, ({epoch_to_timestamp("created_utc")})::DATE AS day, count(*) AS post_count,
        count(*) FILTER (sentiment = 'positive') AS positive_count,
        count(*) FILTER (sentiment = 'negative') AS negative_count,
        NULL::DOUBLE AS sentiment_score, 'neutral' AS sentiment_label
    FROM {tagged("labeled_posts")}
    GROUP BY coin, day
"""

WEIGHTED_SENTIMENT = f"""
    SELECT coin, ingest_day AS day, count(*) AS post_count, sum(weight)::BIGINT AS total_weight,
        round(sum(weight * sentiment_score) / sum(weight), 9) AS weighted_score,
        {MEAN_SCORE} AS plain_score
    FROM (
        SELECT *, 1 + greatest(upvotes, 0) + greatest(num_comments, 0) AS weight
        FROM {with_sentiment_scores(tagged(LATEST_POSTS))}
    )
    GROUP BY coin, day
"""

SENTIMENT_ROLLUP = f"""
    SELECT level,
        CASE WHEN contains(level, 'coin') THEN coin END AS coin,
        CASE WHEN contains(level, 'subreddit') THEN lower(subreddit) END AS subreddit,
        CASE WHEN contains(level, 'day') THEN ingest_day END AS day,
        count(*) AS observation_count, count(DISTINCT id) AS post_count, {LABEL_COUNTS},
        {MEAN_SCORE} AS sentiment_score
    FROM {with_sentiment_scores(tagged(OBSERVATIONS))},
        unnest(['coin_subreddit_day', 'coin_subreddit', 'coin_day', 'coin', 'all']) levels (level)
    GROUP BY 1, 2, 3, 4
"""

SHARE_OF_VOICE = f"""
    SELECT ingest_day AS day, named AS coin, count(*) AS mention_count,
        count(*) FILTER (named = first_named) AS tagged_count,
        count(*) / sum(count(*)) OVER (PARTITION BY ingest_day) AS share
    FROM (
        SELECT ingest_day, coin AS first_named, unnest(mentioned) AS named
        FROM {with_coin_mentions(EARLIEST_POSTS)}
    )
    GROUP BY ingest_day, named
"""

TAG_OVERRIDES = f"""
    SELECT home_coin, coin, count(*) AS post_count, count(*) / any_value(at_home) AS share
    FROM (
        SELECT coin, lower(subreddit) AS home_coin,
            count(*) OVER (PARTITION BY lower(subreddit)) AS at_home
        FROM {with_coin_mentions(LATEST_POSTS)}
    )
    WHERE home_coin IN (SELECT coin FROM coins) AND coin <> home_coin
    GROUP BY home_coin, coin
"""

CO_MENTIONS = f"""
    WITH mentions AS (
        SELECT *, count(*) OVER (PARTITION BY coin) AS posts
        FROM (SELECT id, unnest(mentioned) AS coin FROM {with_coin_mentions(LATEST_POSTS)})
    )
    SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS pair_count, a.posts AS count_a,
        b.posts AS count_b,
        count(*) * (SELECT count(DISTINCT id) FROM mentions) / (a.posts * b.posts) AS lift
    FROM mentions a JOIN mentions b ON a.id = b.id AND a.coin < b.coin
    GROUP BY a.coin, b.coin, a.posts, b.posts
"""

MENTION_SPIKES = f"""
    WITH hours AS (
        SELECT coin, ingest_hour, count(*) AS new_posts, {MEAN_SCORE} AS sentiment_score
        FROM {with_sentiment_scores(tagged(EARLIEST_POSTS))}
        GROUP BY coin, ingest_hour
    ), compared AS (
        SELECT *, (
            SELECT coalesce(sum(new_posts), 0) FROM hours earlier
            WHERE earlier.coin = hours.coin AND earlier.ingest_hour < hours.ingest_hour
                AND earlier.ingest_hour >= hours.ingest_hour - INTERVAL 24 HOURS
        ) AS recent
        FROM hours
    )
    SELECT coin, ingest_hour, new_posts, recent / 24 AS baseline, sentiment_score
    FROM compared
    WHERE new_posts >= 5 AND 24 * new_posts >= 3 * recent
        AND ingest_hour >= (SELECT min(ingest_hour) FROM {OBSERVATIONS}) + INTERVAL 24 HOURS
"""

TOP_POSTS = f"""
    SELECT coin, ts::DATE AS day, sentiment_label,
        row_number() OVER (PARTITION BY coin, day, sentiment_label ORDER BY upvotes DESC, id)::INT
            AS rank,
        id, title, upvotes, sentiment_score
    FROM {with_sentiment_scores(tagged(LATEST_POSTS))}
    WHERE sentiment_label <> 'neutral' AND ts IS NOT NULL AND upvotes >= 0
    QUALIFY rank <= 5
"""

WORD_LIST_CONFUSION = f"""
    WITH kinds (label) AS (VALUES ('positive'), ('negative'), ('neutral'))
    SELECT truth.label AS true_label, guess.label AS predicted_label, count(id) AS post_count,
        count(id) / nullif(sum(count(id)) OVER (PARTITION BY truth.label), 0) AS share_of_true,
        count(id) / nullif(sum(count(id)) OVER (PARTITION BY guess.label), 0) AS share_of_predicted
    FROM kinds truth
    JOIN kinds guess ON true
    LEFT JOIN {with_sentiment_scores("labeled_posts")}
        ON lower(sentiment) = truth.label AND sentiment_label = guess.label
    GROUP BY truth.label, guess.label
"""

TRENDING_TERMS = rf"""
    WITH daily AS (
        SELECT coin, ingest_day AS day, term, count(DISTINCT id) AS post_count
        FROM (
            SELECT *,
                unnest(regexp_extract_all(lower(concat(title, ' ', text)), '\p{{L}}+')) AS term
            FROM {tagged(EARLIEST_POSTS)}
        )
        WHERE length(term) >= 3
        GROUP BY ALL
    ), compared AS (
        SELECT daily.*, coalesce(earlier.post_count, 0) AS previous_count,
            (daily.post_count + 1) / (previous_count + 1) AS growth
        FROM daily LEFT JOIN daily earlier
            ON (earlier.coin, earlier.term, earlier.day + 1) = (daily.coin, daily.term, daily.day)
    )
    SELECT coin, day,
        row_number() OVER (PARTITION BY coin, day ORDER BY growth DESC, post_count DESC, term)::INT
            AS rank,
        term, post_count, previous_count, growth
    FROM compared
    WHERE post_count >= 3
    QUALIFY rank <= 10
"""

CASHTAG_USAGE = rf"""
    SELECT tag, count(DISTINCT id) AS post_count,
        count(DISTINCT id) FILTER (untagged) AS untagged_count,
        (SELECT arg_min(coin, priority) FROM coins WHERE list_contains(aliases, tag)) AS alias_of
    FROM (
        SELECT id, coin IS NULL AS untagged,
            unnest(regexp_extract_all(lower(concat(title, ' ', text)), '\$(\p{{L}}+)', 1)) AS tag
        FROM {with_coin_mentions(LATEST_POSTS)}
    )
    GROUP BY tag
"""

LEXICON_CANDIDATES = r"""
    WITH judged AS (SELECT id, lower(sentiment) AS verdict, text FROM labeled_posts),
    balance AS (
        SELECT avg((verdict = 'positive')::INT) FROM judged
        WHERE verdict IN ('positive', 'negative')
    ),
    usage AS (
        SELECT word, count(DISTINCT id) FILTER (verdict = 'positive') AS p,
            count(DISTINCT id) FILTER (verdict = 'negative') AS n, (FROM balance) AS s
        FROM (SELECT *, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM judged)
        ANTI JOIN lexicon USING (word)
        GROUP BY word
    )
    SELECT word, p AS positive_posts, n AS negative_posts,
        (p / s - n / (1 - s)) / (p / s + n / (1 - s)) AS lean
    FROM usage
    WHERE isfinite(lean) AND abs(lean) >= 0.5
        AND abs(p - (p + n) * s) >= 4 * sqrt((p + n) * s * (1 - s))
"""

FREQUENT_TERMS = rf"""
    SELECT sentiment_label, term, count(*) AS estimated_count,
        sum(count(*)) OVER (PARTITION BY sentiment_label)::BIGINT AS total_terms
    FROM (
        SELECT sentiment_label, unnest(regexp_extract_all(lower(text), '\p{{L}}+')) AS term
        FROM {with_sentiment_scores("posts")}
    )
    GROUP BY sentiment_label, term
    QUALIFY estimated_count * 1000 >= total_terms
"""

SUBREDDIT_INFLUENCE = f"""
    WITH RECURSIVE placed AS (
        SELECT id, lower(subreddit) AS source, lower(text) AS text FROM {LATEST_POSTS}
        WHERE subreddit IS NOT NULL
    ), edges AS (
        SELECT source, target, count(DISTINCT id) AS weight
        FROM (
            SELECT *,
                unnest(regexp_extract_all(text, '(^|[{WHITESPACE_CHARS}])r/([a-z0-9_]+)', 2)) AS target
            FROM placed
        )
        WHERE source <> target
        GROUP BY ALL
    ), nodes AS (
        SELECT node, count(*) OVER () AS n
        FROM (SELECT source AS node FROM placed UNION SELECT target FROM edges)
    ), shares AS MATERIALIZED (
        SELECT a.node AS source, b.node AS target, a.n,
            coalesce(coalesce(weight, 0) / sum(weight) OVER (PARTITION BY a.node), 1 / a.n) AS share
        FROM nodes a
        JOIN nodes b ON true
        LEFT JOIN edges ON edges.source = a.node AND edges.target = b.node
    ), ranks AS (
        SELECT 0 AS step, node, 1 / n AS influence FROM nodes
        UNION ALL
        SELECT step + 1, target, 0.15 / n + 0.85 * sum(influence * share)
        FROM ranks JOIN shares ON node = source
        WHERE step < 20
        GROUP BY step, target, n
    )
    SELECT node AS subreddit,
        (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE target = node) AS inbound_posts,
        influence
    FROM ranks WHERE step = 20
"""

LINK_CAMPAIGNS = f"""
    WITH RECURSIVE uses AS MATERIALIZED (
        SELECT DISTINCT * FROM (
            SELECT id, lower(subreddit) AS subreddit, sentiment_score,
                unnest(regexp_split_to_array(text, '[{WHITESPACE_CHARS}]')) AS link
            FROM {with_sentiment_scores(LATEST_POSTS)}
        )
        WHERE regexp_matches(link, '^https?://')
    ), neighbours AS MATERIALIZED (
        SELECT DISTINCT a.link, b.link AS other FROM uses a JOIN uses b USING (id)
    ), reached AS (
        SELECT link, other FROM neighbours
        UNION
        SELECT reached.link, neighbours.other
        FROM reached JOIN neighbours ON reached.other = neighbours.link
    ), members AS (
        SELECT *, row_number() OVER (PARTITION BY id) = 1 AS is_first
        FROM uses
        JOIN (SELECT link, min(other) AS component FROM reached GROUP BY link) USING (link)
    )
    SELECT min(id) AS group_id, count(DISTINCT id) AS post_count,
        count(DISTINCT link) AS link_count, count(DISTINCT subreddit) AS subreddit_count,
        round(avg(sentiment_score) FILTER (is_first), 9) AS sentiment_score
    FROM members
    GROUP BY component
    HAVING post_count >= 2
"""
