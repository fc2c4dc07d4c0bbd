"""Upvote metrics. The summary, detailed statistics and distribution derive from one aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from moodtape.defaults import VOTE_FIELDS
from moodtape.functions.columns import ColumnLike
from moodtape.functions.numbers import parse_double, score_text
from moodtape.schemas import SchemaError, find_first_column

BUCKETS = [
    "posts_with_0_upvotes",
    "posts_with_1_to_10_upvotes",
    "posts_with_11_to_100_upvotes",
    "posts_with_100_plus_upvotes",
]


def _vote_aggregates(votes: Column) -> list[Column]:
    """Build aggregates over non-negative votes. The buckets assume integers: 0.5 falls in none."""
    valid_votes = when(votes >= 0, votes)
    conditions = [votes == 0, votes.between(1, 10), votes.between(11, 100), votes > 100]
    return [
        count(valid_votes).alias("posts_with_valid_upvotes"),
        avg(valid_votes).alias("average_upvotes"),
        F.max(valid_votes).alias("max_upvotes"),
        F.min(valid_votes).alias("min_upvotes"),
        *(
            count_if(condition).alias(name)
            for name, condition in zip(BUCKETS, conditions)
        ),
    ]


def compute_upvote_metrics(posts: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Compute counts, statistics and buckets per group from the first available vote column."""
    field = find_first_column(posts, VOTE_FIELDS)
    if field is None:
        raise SchemaError(f"posts need one of the columns {', '.join(VOTE_FIELDS)}")
    is_integer = dict(posts.dtypes)[field] in ("int", "bigint")
    votes = col(field) if is_integer else parse_double(posts, field)
    return posts.groupBy(*keys).agg(
        lit(field).alias("upvote_column_used"),
        count("*").alias("total_posts"),
        *_vote_aggregates(votes),
    )


def compute_dataset_metrics(export_rows: DataFrame) -> DataFrame:
    """Compute metrics and ``status`` per dataset from the output of ``exports.parse_all_formats``.

    A dataset's format and vote field are unknown until all its files have been read. Metrics are
    therefore computed for every combination in one pass, and the right one is selected afterwards.
    """
    is_record = col("is_record")
    candidates = [
        when(
            bool_or(array_contains("named_fields", field)),
            struct(
                lit(field).alias("upvote_column_used"), *_vote_aggregates(col(field))
            ),
        )
        for field in VOTE_FIELDS
    ]
    metrics_by_format = export_rows.groupBy("dataset", "format").agg(
        count_if(is_record).alias("total_posts"),
        coalesce(*candidates).alias("votes"),
        bool_or(~col("corrupt")).alias("readable"),
    )
    format_priority = struct("readable", col("format") == "json")
    metrics = (
        metrics_by_format.groupBy("dataset")
        .agg(max_by(struct("total_posts", "votes"), format_priority).alias("reading"))
        .select("dataset", "reading.total_posts", "reading.votes.*")
        .fillna(0, ["posts_with_valid_upvotes", *BUCKETS])
    )
    status = (
        when(col("upvote_column_used").isNull(), "no_column")
        .when(col("posts_with_valid_upvotes") == 0, "no_valid_rows")
        .otherwise("ok")
    )
    return metrics.select(
        "dataset",
        status.alias("status"),
        "upvote_column_used",
        "total_posts",
        *metrics.columns[3:],
    )


def summary(figures: DataFrame, *keys: str) -> DataFrame:
    """The headline figures as ``(metric, value)`` texts."""
    formatted = figures.select(
        *keys,
        score_text("average_upvotes").alias("average_upvotes"),
        col("total_posts").cast("string"),
        col("posts_with_valid_upvotes").cast("string"),
        "upvote_column_used",
    )
    return formatted.unpivot(list(keys), None, "metric", "value")


def detailed_stats(figures: DataFrame, *keys: str) -> DataFrame:
    valid_count = col("posts_with_valid_upvotes").alias("total_posts_with_upvotes")
    return figures.select(
        *keys, "average_upvotes", valid_count, "max_upvotes", "min_upvotes"
    )


def distribution(figures: DataFrame, *keys: str) -> DataFrame:
    return figures.select(*keys, *BUCKETS)
