"""DuckDB reference SQL defining the expected results of the ``upvotes`` queries."""

from moodtape.plans.inputs_sql import parse_json_objects, number

_EXPORTED_FIELDS = rf"""(
    WITH files AS (
        SELECT *, bool_or(objects IS NOT NULL) OVER (PARTITION BY dataset) AS is_json
        FROM (SELECT *, {parse_json_objects("body")} AS objects FROM export_files)
    ), cells AS (
        SELECT dataset, file_path, place, [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
        FROM (
            SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM files)
            WHERE NOT is_json
        )
        WHERE line <> '' OR place = 1
    )
    SELECT dataset, file_path, 'json' AS format, objects IS NULL AS corrupt,
        unnest(coalesce(objects, ['{{}}'::JSON])) AS fields
    FROM files WHERE is_json
    UNION ALL
    SELECT dataset, file_path, 'csv', false,
        to_json(
            map(header.cells, [nullif(line.cells[i + 1], '') FOR i IN range(len(header.cells))])
        )
    FROM cells header JOIN cells line USING (dataset, file_path)
    WHERE header.place = 1 AND line.place > 1
)"""

EXPORT_RECORDS = f"""
    SELECT dataset, file_path, format, corrupt, fields ->> 'id' AS id, fields ->> 'title' AS title,
        fields ->> 'subreddit' AS subreddit, fields ->> 'timestamp' AS timestamp,
        {number("(fields ->> 'upvotes')")} AS upvotes, {number("(fields ->> 'ups')")} AS ups,
        {number("(fields ->> 'score')")} AS score,
        {number("(fields ->> 'upvote_ratio')")} AS upvote_ratio
    FROM {_EXPORTED_FIELDS}
"""

_UPVOTE_AGGREGATES = """
    count(*) FILTER (votes >= 0) AS posts_with_valid_upvotes,
    avg(votes) FILTER (votes >= 0) AS average_upvotes,
    max(votes) FILTER (votes >= 0) AS max_upvotes,
    min(votes) FILTER (votes >= 0) AS min_upvotes,
    count(*) FILTER (votes = 0) AS posts_with_0_upvotes,
    count(*) FILTER (votes BETWEEN 1 AND 10) AS posts_with_1_to_10_upvotes,
    count(*) FILTER (votes BETWEEN 11 AND 100) AS posts_with_11_to_100_upvotes,
    count(*) FILTER (votes > 100) AS posts_with_100_plus_upvotes
"""

DATASET_STATS = rf"""
    WITH records AS MATERIALIZED (FROM {_EXPORTED_FIELDS}),
    named AS (
        SELECT dataset, unnest(json_keys(fields)) AS name FROM records
        UNION
        SELECT dataset, trim(unnest(string_split(regexp_extract(body, '^[^\r\n]*'), ',')), '"')
        FROM (
            FROM export_files
            QUALIFY NOT bool_or({parse_json_objects("body")} IS NOT NULL) OVER (PARTITION BY dataset)
        )
    ), chosen AS (
        SELECT dataset,
            [f FOR f IN ['upvotes', 'ups', 'score', 'upvote_ratio'] IF list_contains(names, f)][1]
                AS field
        FROM (SELECT DISTINCT dataset FROM export_files)
        LEFT JOIN (SELECT dataset, list(name) AS names FROM named GROUP BY dataset) USING (dataset)
    )
    SELECT dataset,
        CASE
            WHEN field IS NULL THEN 'no_column' WHEN bool_or(votes >= 0) THEN 'ok'
            ELSE 'no_valid_rows'
        END AS status,
        field AS upvote_column_used, count(file_path) AS total_posts, {_UPVOTE_AGGREGATES}
    FROM (
        SELECT *, {number("(fields ->> field)")} AS votes
        FROM chosen LEFT JOIN records USING (dataset)
    )
    GROUP BY dataset, field
"""

_METRICS = """
    unnest(['average_upvotes', 'total_posts', 'posts_with_valid_upvotes', 'upvote_column_used'])
        AS metric,
    unnest([
        printf('%.2f', average_upvotes), total_posts::VARCHAR, posts_with_valid_upvotes::VARCHAR,
        upvote_column_used
    ]) AS value
"""

DATASET_SUMMARIES = (
    f"SELECT dataset, {_METRICS} FROM ({DATASET_STATS}) WHERE status = 'ok'"
)

UPVOTE_SUMMARY = f"""
    SELECT {_METRICS}
    FROM (
        SELECT 'upvotes' AS upvote_column_used, count(*) AS total_posts, {_UPVOTE_AGGREGATES}
        FROM (SELECT upvotes AS votes FROM posts)
    )
"""

SUBREDDIT_STATS = f"""
    SELECT subreddit, count(*) AS total_posts, {_UPVOTE_AGGREGATES}
    FROM (SELECT lower(subreddit) AS subreddit, upvotes AS votes FROM posts)
    GROUP BY subreddit
"""
