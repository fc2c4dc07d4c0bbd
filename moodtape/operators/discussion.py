"""Aggregations of coin mentions, post volume and sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    timestamp_seconds,
    try_divide,
    when,
)

from moodtape.defaults import SENTIMENT_LABELS
from moodtape.functions.stats import label_counts, mean_score, round_score
from moodtape.functions.times import SECONDS_PER_HOUR, to_utc_date, period_number
from moodtape.operators.hourly import summarize_sentiment
from moodtape.operators.observations import (
    conform_posts,
    first_observations,
    latest_observations,
    with_valid_time,
)
from moodtape.operators.ordering import top_n_per_key
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger
from moodtape.workspace import materialize

ROLLUP_LEVELS = [
    ["coin", "subreddit", "day"],
    ["coin", "subreddit"],
    ["coin", "day"],
    ["coin"],
    [],
]


def ingest_day() -> Column:
    return to_utc_date("ingest_ts").alias("day")


def prescored_sentiment(posts: DataFrame, tagger: CoinTagger) -> DataFrame:
    """Aggregate sentiment per coin and creation date from the posts' existing labels and scores."""
    tagged = tagger.tagged(conform_posts(posts))
    day = to_utc_date("created_at").alias("day")
    return summarize_sentiment(tagged, "coin", day, count_as="post_count")


def weighted_sentiment(
    posts: DataFrame, tagger: CoinTagger, scorer: Scorer
) -> DataFrame:
    """Compute daily sentiment weighted by 1 + upvotes + comments, and the unweighted mean."""
    latest_posts = latest_observations(
        posts, *TAGGED_COLUMNS, "ingest_ts", "upvotes", "num_comments"
    )
    weight = 1 + greatest("upvotes", lit(0)) + greatest("num_comments", lit(0))
    return (
        scorer(tagger.tagged(latest_posts))
        .groupBy("coin", ingest_day())
        .agg(
            F.count("*").alias("post_count"),
            F.sum(weight).alias("total_weight"),
            round_score(F.sum(weight * col("sentiment_score")) / F.sum(weight)).alias(
                "weighted_score"
            ),
            mean_score().alias("plain_score"),
        )
    )


def sentiment_rollup(posts: DataFrame, tagger: CoinTagger, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment by coin, subreddit and day, with subtotals for ``ROLLUP_LEVELS``.

    Observations are pre-aggregated by post, so the grouping sets replicate posts rather than
    individual observations.
    """
    dimensions = ROLLUP_LEVELS[0]
    post_totals = (
        scorer(tagger.tagged(posts))
        .groupBy("coin", lower("subreddit").alias("subreddit"), ingest_day(), "id")
        .agg(
            F.count("*").alias("polls"),
            *label_counts(),
            F.sum("sentiment_score").alias("total")
        )
    )
    level = concat_ws("_", *(when(grouping(name) == 0, name) for name in dimensions))
    rollup = post_totals.groupingSets(ROLLUP_LEVELS, *dimensions).agg(
        when(level == "", "all").otherwise(level).alias("level"),
        F.sum("polls").alias("observation_count"),
        count_distinct("id").alias("post_count"),
        F.sum("positive_count").alias("positive_count"),
        F.sum("negative_count").alias("negative_count"),
        round_score(F.sum("total") / F.sum("polls")).alias("sentiment_score"),
    )
    non_empty = rollup.where(col("observation_count") > 0)
    return non_empty.select(
        "level", *(name for name in rollup.columns if name != "level")
    )


def share_of_voice(posts: DataFrame, tagger: CoinTagger) -> DataFrame:
    """Compute each coin's share of daily mentions. A post counts for every coin it mentions."""
    new_posts = tagger.mentions(first_observations(posts, *TAGGED_COLUMNS, "ingest_ts"))
    counts = (
        new_posts.select(ingest_day(), posexplode("coins").alias("place", "coin"))
        .groupBy("day", "coin")
        .agg(
            F.count("*").alias("mention_count"),
            count_if(col("place") == 0).alias("tagged_count"),
        )
    )
    daily_total = F.sum("mention_count").over(Window.partitionBy("day"))
    return counts.withColumn("share", col("mention_count") / daily_total)


def tag_overrides(posts: DataFrame, coins: DataFrame) -> DataFrame:
    """Count the posts in a coin's own subreddit that are tagged with a higher-priority coin.

    ``share`` is their fraction of the subreddit's posts. Their sentiment is not attributed to
    ``home_coin``.
    """
    tagged = CoinTagger(coins).tagged(latest_observations(posts, *TAGGED_COLUMNS))
    subreddit_total = F.sum("post_count").over(Window.partitionBy("home_coin"))
    return (
        tagged.groupBy(lower("subreddit").alias("home_coin"), "coin")
        .agg(F.count("*").alias("post_count"))
        .join(coins.select(col("coin").alias("home_coin")), "home_coin", "left_semi")
        .withColumn("share", col("post_count") / subreddit_total)
        .where(col("coin") != col("home_coin"))
    )


def co_mentions(posts: DataFrame, tagger: CoinTagger) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of coins mentioned in the same post.

    Posts are pre-aggregated by their set of coins, so each distinct set is exploded only once.
    """
    mentions = tagger.mentions(latest_observations(posts, *TAGGED_COLUMNS))
    coin_sets = materialize(
        mentions.where(size("coins") > 0)
        .groupBy(sort_array("coins").alias("coins"))
        .agg(F.count("*").alias("posts"))
    )
    exploded = coin_sets.select("*", posexplode("coins").alias("place", "coin_a"))
    coin_counts = exploded.groupBy("coin_a").agg(F.sum("posts").alias("count_a"))
    remaining_coins = F.slice("coins", col("place") + 2, size("coins"))
    pair_counts = (
        exploded.withColumn("coin_b", explode(remaining_coins))
        .groupBy("coin_a", "coin_b")
        .agg(F.sum("posts").alias("pair_count"))
    )
    total_posts = coin_sets.agg(F.sum("posts")).scalar()
    lift = (col("pair_count") / col("count_a")) * (total_posts / col("count_b"))
    return (
        pair_counts.join(coin_counts, "coin_a")
        .join(coin_counts.toDF("coin_b", "count_b"), "coin_b")
        .select(
            "coin_a", "coin_b", "pair_count", "count_a", "count_b", lift.alias("lift")
        )
    )


def mention_spikes(
    posts: DataFrame,
    tagger: CoinTagger,
    scorer: Scorer,
    baseline_hours: int = 24,
    min_posts: int = 5,
    factor: float = 3.0,
) -> DataFrame:
    """Find hours when a coin's new post count is at least ``factor`` times its trailing average.

    The first ``baseline_hours`` of the feed have an incomplete baseline and are never flagged.
    """
    hour_number = period_number("ingest_ts", SECONDS_PER_HOUR)
    new_posts = scorer(
        tagger.tagged(first_observations(posts, *TAGGED_COLUMNS, "ingest_ts"))
    )
    hourly_stats = new_posts.groupBy("coin", hour_number.alias("hour_number")).agg(
        F.count("*").alias("new_posts"), mean_score().alias("sentiment_score")
    )
    baseline_window = (
        Window.partitionBy("coin")
        .orderBy("hour_number")
        .rangeBetween(-baseline_hours, -1)
    )
    baseline_total = col("recent")
    count = col("new_posts")
    feed_start = posts.agg(F.min(hour_number)).scalar()
    return (
        hourly_stats.withColumn(
            "recent", coalesce(F.sum(count).over(baseline_window), lit(0))
        )
        .where(
            (count >= min_posts) & (count * baseline_hours >= baseline_total * factor)
        )
        .where(col("hour_number") >= feed_start + baseline_hours)
        .select(
            "coin",
            timestamp_seconds(col("hour_number") * SECONDS_PER_HOUR).alias(
                "ingest_hour"
            ),
            count,
            (baseline_total / baseline_hours).alias("baseline"),
            "sentiment_score",
        )
    )


def top_posts(
    posts: DataFrame, tagger: CoinTagger, scorer: Scorer, count: int = 5
) -> DataFrame:
    """Return the most upvoted positive and negative posts per coin and creation date."""
    latest_posts = latest_observations(posts, *TAGGED_COLUMNS, "timestamp", "upvotes")
    valid_posts = with_valid_time(latest_posts.where(col("upvotes") >= 0), "created_at")
    non_neutral = (
        scorer(tagger.tagged(valid_posts))
        .where(col("sentiment_label").isin("positive", "negative"))
        .withColumn("day", to_utc_date("created_at"))
    )
    keys = ["coin", "day", "sentiment_label"]
    top_rows = top_n_per_key(non_neutral, keys, [desc("upvotes"), "id"], count)
    return top_rows.select(*keys, "rank", "id", "title", "upvotes", "sentiment_score")


def with_true_label(labeled: DataFrame) -> DataFrame:
    """Add the lowercased ground-truth label as ``true_label`` and drop rows where it is invalid."""
    normalized = labeled.withColumn("true_label", lower("sentiment"))
    return normalized.where(col("true_label").isin(SENTIMENT_LABELS))


def confusion_table(predictions: DataFrame) -> DataFrame:
    """Build the confusion matrix, with counts and shares for all nine label pairs.

    On the diagonal, ``share_of_true`` is recall and ``share_of_predicted`` is precision.
    """
    labels = explode(lit(SENTIMENT_LABELS))
    zero_counts = (
        predictions.sparkSession.range(1, numPartitions=1)
        .select(labels.alias("true_label"))
        .select("*", labels.alias("predicted_label"), lit(0).alias("posts"))
    )
    valid_predictions = predictions.where(col("predicted_label").isin(SENTIMENT_LABELS))
    counts = (
        valid_predictions.select("true_label", "predicted_label", lit(1).alias("posts"))
        .unionByName(zero_counts)
        .groupBy("true_label", "predicted_label")
        .agg(F.sum("posts").alias("post_count"))
    )

    def normalize_by(label_column: str) -> Column:
        return try_divide(
            "post_count", F.sum("post_count").over(Window.partitionBy(label_column))
        )

    return counts.withColumns(
        {
            "share_of_true": normalize_by("true_label"),
            "share_of_predicted": normalize_by("predicted_label"),
        }
    )


def evaluate_scorer(labeled: DataFrame, scorer: Scorer) -> DataFrame:
    """Return a scorer's confusion matrix against human-annotated labels."""
    scored = scorer(with_true_label(labeled))
    return confusion_table(
        scored.withColumnRenamed("sentiment_label", "predicted_label")
    )
