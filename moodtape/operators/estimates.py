"""Approximate aggregations using sketches and sampling, for when exact results are too costly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from moodtape.functions.stats import round_score
from moodtape.operators.discussion import ingest_day
from moodtape.operators.joins import join_lookup
from moodtape.operators.ordering import top_n_per_key
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8% and use about 8 kB.
_HLL_PRECISION = 14


def daily_post_sketches(posts: DataFrame, tagger: CoinTagger) -> DataFrame:
    """Compute the observation count and a mergeable HLL sketch of post ids per coin and day."""
    tagged = tagger.tagged(posts.where(col("id").isNotNull()))
    return tagged.groupBy("coin", ingest_day()).agg(
        count("*").alias("observation_count"),
        hll_sketch_agg(xxhash64("id"), _HLL_PRECISION).alias("post_sketch"),
    )


def estimate_distinct_posts(
    sketches: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Estimate each coin's distinct post count over a date range by merging its daily sketches."""
    day = col("day")
    return (
        sketches.where(day.between(start_date or day, end_date or day))
        .groupBy("coin")
        .agg(
            F.sum("observation_count").alias("observation_count"),
            hll_sketch_estimate(hll_union_agg("post_sketch")).alias("distinct_posts"),
        )
    )


def distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts per coin and day, plus a per-coin total with a null ``day``."""
    daily = sketches.withColumn("distinct_posts", hll_sketch_estimate("post_sketch"))
    overall = estimate_distinct_posts(sketches)
    return daily.drop("post_sketch").unionByName(overall, allowMissingColumns=True)


def upvote_quantiles(
    posts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate percentiles of valid upvotes per subreddit by merging per-task summaries."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("upvotes", probabilities, round(1 / rank_error))
    percentile_map = map_from_arrays(lit(list(percentiles)), col("quantiles"))
    return (
        posts.where(col("upvotes") >= 0)
        .groupBy(lower("subreddit").alias("subreddit"))
        .agg(count("*").alias("observation_count"), quantiles.alias("quantiles"))
        .select("*", explode(percentile_map).alias("percentile", "upvotes"))
        .select("subreddit", "percentile", "observation_count", "upvotes")
    )


def draw_sample(
    object_counts: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` rows per group and return the ``drawn`` count per ``object_key``.

    ``object_counts`` has one row per object key, with its row count in ``copies``. Each copy gets
    an exponentially distributed sort key from a seeded hash, and the smallest keys are selected,
    so the sample is independent of partitioning. An object's sort keys are generated in ascending
    order from the spacings between exponential order statistics, so at most ``size`` are needed
    regardless of its number of copies.
    """

    def compute_spacing(index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), "object_key", index), 11)
        return -log((bits + 1) / 2**53) / (col("copies") - index + 1)

    draw_indices = sequence(lit(1), least("copies", lit(size)))
    prefix_indices = sequence(lit(1), "turn")
    sort_key = aggregate(
        prefix_indices, lit(0.0), lambda acc, i: acc + compute_spacing(i)
    )
    candidates = object_counts.withColumn("turn", explode(draw_indices)).withColumn(
        "wait", sort_key
    )
    sample = top_n_per_key(candidates, keys, ["wait", "object_key", "turn"], size)
    return sample.groupBy(*keys, "object_key").agg(count("*").alias("drawn"))


def sampled_sentiment(
    posts: DataFrame, tagger: CoinTagger, scorer: Scorer, size: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate each coin's daily mean score from a sample of ``size`` observations."""
    keys = ["coin", "day"]
    object_counts = materialize(
        tagger.tagged(posts)
        .groupBy("coin", ingest_day(), "object_key")
        .agg(count("*").alias("copies"))
    )
    totals = object_counts.groupBy(*keys).agg(
        F.sum("copies").alias("observation_count")
    )
    sample = draw_sample(object_counts, keys, size, seed).join(totals, keys)
    # Sampling uses only the keys; join back to fetch the text for the few sampled rows.
    sampled_posts = join_lookup(posts, sample, ["object_key"]).dropDuplicates(
        ["object_key"]
    )
    weight = col("drawn")
    return (
        scorer(sampled_posts)
        .groupBy(*keys, "observation_count")
        .agg(
            F.sum(weight).alias("sample_size"),
            round_score(F.sum(weight * col("sentiment_score")) / F.sum(weight)).alias(
                "estimated_score"
            ),
        )
    )
