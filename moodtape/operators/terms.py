"""Term and cashtag statistics for posts. Terms are always extracted from untruncated text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    min_by,
    struct,
    try_divide,
    unix_date,
)

from moodtape.functions.text import full_text, matches, words
from moodtape.operators.discussion import ingest_day, with_true_label
from moodtape.operators.observations import first_observations, latest_observations
from moodtape.operators.ordering import top_n_per_key
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger
from moodtape.workspace import materialize


def trending_terms(
    posts: DataFrame, tagger: CoinTagger, top_n: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return the top terms per coin and day, ranked by day-over-day growth in new posts."""
    new_posts = tagger.tagged(first_observations(posts, *TAGGED_COLUMNS, "ingest_ts"))
    terms = array_distinct(words(full_text(), min_length=3))
    daily_counts = (
        new_posts.select("coin", ingest_day(), explode(terms).alias("term"))
        .groupBy("coin", "day", "term")
        .agg(count("*").alias("post_count"))
    )
    prev_day = (
        Window.partitionBy("coin", "term")
        .orderBy(unix_date("day"))
        .rangeBetween(-1, -1)
    )
    previous_count = coalesce(F.sum("post_count").over(prev_day), lit(0))
    candidates = (
        daily_counts.withColumn("previous_count", previous_count)
        .where(col("post_count") >= min_posts)
        .withColumn("growth", (col("post_count") + 1) / (col("previous_count") + 1))
    )
    sort_order = [desc("growth"), desc("post_count"), "term"]
    top_terms = top_n_per_key(candidates, ["coin", "day"], sort_order, top_n)
    return top_terms.select(
        "coin", "day", "rank", "term", "post_count", "previous_count", "growth"
    )


def cashtags(posts: DataFrame, coins: DataFrame) -> DataFrame:
    """Count total and untagged posts per ``$tag``, and add the coin it is an alias of, if any."""
    latest_posts = latest_observations(posts, *TAGGED_COLUMNS).where(
        full_text().contains("$")
    )
    tags = array_distinct(matches(lower(full_text()), r"\$(\p{L}+)", 1))
    tag_counts = (
        CoinTagger(coins)
        .tag(latest_posts)
        .select("coin", explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("post_count"),
            count_if(col("coin").isNull()).alias("untagged_count"),
        )
    )
    alias_lookup = (
        coins.withColumn("tag", explode("aliases"))
        .groupBy("tag")
        .agg(min_by("coin", struct("priority", "coin")).alias("alias_of"))
    )
    return tag_counts.join(alias_lookup, "tag", "left")


def lexicon_candidates(
    labeled: DataFrame,
    lexicon: DataFrame,
    min_polarity: float = 0.5,
    min_z: float = 4.0,
) -> DataFrame:
    """Find words missing from the lexicon that are strongly associated with one sentiment label.

    ``lean`` is a word's polarity. It compares the fractions of positive and negative posts that
    contain the word, so class imbalance does not affect it. It ranges from -1 (only in posts
    labeled negative) to 1. Many rare words look polar by chance, so a word's positive post count
    must also be at least ``min_z`` standard errors from the count expected from the class sizes.
    """
    true_label = col("true_label")
    polar = with_true_label(labeled).where(true_label != "neutral")
    count_exprs = [
        count_if(true_label == name).alias(f"{name}_posts")
        for name in ("positive", "negative")
    ]
    n_positive, n_negative = map(float, polar.agg(*count_exprs).first())
    post_words = polar.select(
        true_label, explode(array_distinct(words("text"))).alias("word")
    )

    # Cross-multiply: both fractions are scaled by the product of the class totals.
    positive = col("positive_posts") * n_negative
    negative = col("negative_posts") * n_positive
    variance = (col("positive_posts") + col("negative_posts")) * (
        n_positive * n_negative
    )
    return (
        post_words.groupBy("word")
        .agg(*count_exprs)
        .withColumn("lean", try_divide(positive - negative, positive + negative))
        .where(
            (F.abs("lean") >= min_polarity)
            & ((positive - negative) ** 2 >= min_z**2 * variance)
        )
        .join(lexicon, "word", "left_anti")
    )


def frequent_terms(posts: DataFrame, scorer: Scorer, k: int = 1000) -> DataFrame:
    """Return the terms with a relative frequency of at least ``1 / k`` within each sentiment label.

    The counts are exact: map-side aggregation leaves little more than the vocabulary to
    shuffle, so an approximate sketch would save nothing.
    """
    counts = materialize(
        scorer(posts)
        .select("sentiment_label", explode(words("text")).alias("term"))
        .groupBy("sentiment_label", "term")
        .agg(count("*").alias("estimated_count"))
    )
    totals = counts.groupBy("sentiment_label").agg(
        F.sum("estimated_count").alias("total_terms")
    )
    # At most ``k`` terms per label can reach the threshold, so join only those to the totals.
    top_terms = top_n_per_key(
        counts, ["sentiment_label"], [desc("estimated_count"), "term"], k
    )
    candidates = top_terms.drop("rank").join(totals, "sentiment_label")
    return candidates.where(col("estimated_count") * k >= col("total_terms"))
