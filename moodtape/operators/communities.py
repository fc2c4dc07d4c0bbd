"""Graph analysis of subreddits and posts based on subreddit mentions and shared links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    when,
)

from moodtape.functions.columns import once
from moodtape.functions.stats import round_score
from moodtape.functions.text import NOT_SPACE, SPACE, matches
from moodtape.operators.graphs import connected_components, page_rank
from moodtape.operators.joins import join_lookup
from moodtape.operators.observations import latest_observations
from moodtape.operators.scoring import Scorer
from moodtape.workspace import materialize

_SUBREDDIT_NAME = rf"(?:\A|{SPACE})r/([a-z0-9_]+)"
_LINK = rf"(?:\A|{SPACE})(https?://{NOT_SPACE}*)"


def subreddit_influence(posts: DataFrame) -> DataFrame:
    """Compute subreddit PageRank, counting each post that mentions ``r/other`` as an edge to it."""
    latest_posts = latest_observations(posts, "subreddit", "text").dropna(
        subset=["subreddit"]
    )
    mentions = array_distinct(matches(lower("text"), _SUBREDDIT_NAME, 1))
    mention_counts = materialize(
        latest_posts.select(
            lower("subreddit").alias("source"), explode_outer(mentions).alias("target")
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = mention_counts.where(col("source") != col("target"))
    nodes = materialize(
        mention_counts.select(col("source").alias("node"), lit(0).alias("weight"))
        .unionByName(edges.select(col("target").alias("node"), "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("inbound_posts"))
    )
    ranked = nodes.join(page_rank(nodes, edges), "node")
    return ranked.toDF("subreddit", "inbound_posts", "influence")


def link_campaigns(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Find groups of at least two posts that are transitively connected by shared links.

    Graph nodes are links rather than posts: each post adds an edge from each of its links to its
    lexicographically smallest link, the anchor. This limits skew: even a link shared by a third of
    all posts is a single node, and those posts are aggregated before any join.
    """
    latest_posts = latest_observations(posts, "subreddit", "text").where(
        col("text").contains("://")
    )
    with_links = latest_posts.withColumn(
        "links", once(array_distinct(matches("text", _LINK, 1)))
    )
    post_links = (
        scorer(with_links.where(size("links") > 0))
        .withColumn("anchor", array_min("links"))
        .withColumn("link", explode("links"))
    )
    edges = materialize(
        post_links.groupBy("anchor", "link", lower("subreddit").alias("subreddit")).agg(
            F.min("id").alias("first_id"),
            count("*").alias("posts"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )
    components = connected_components(edges.select("anchor", "link")).toDF(
        "link", "component"
    )

    def sum_once_per_post(column: str) -> Column:
        return F.sum(when(col("link") == col("anchor"), col(column)))

    groups = (
        join_lookup(edges, components, ["link"], "left")
        .groupBy(coalesce("component", "link").alias("component"))
        .agg(
            F.min("first_id").alias("group_id"),
            sum_once_per_post("posts").alias("post_count"),
            count_distinct("link").alias("link_count"),
            count_distinct("subreddit").alias("subreddit_count"),
            round_score(
                sum_once_per_post("score_sum") / sum_once_per_post("posts")
            ).alias("sentiment_score"),
        )
    )
    return groups.where(col("post_count") >= 2).drop("component")
