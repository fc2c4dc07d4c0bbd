"""Queries on the tick feed."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import prices
from moodtape.plans.inputs import Inputs


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly and daily OHLC candles for each coin."""
    return prices.build_candles(Inputs(spark, data_dir).table("ticks"))


def tick_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each coin's price feed."""
    return prices.find_feed_gaps(Inputs(spark, data_dir).table("ticks"))


def price_tick_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier ticks that would distort the hourly average."""
    return prices.find_outliers(Inputs(spark, data_dir).table("ticks"))


def price_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its coin's latest price as of the post's creation time."""
    inputs = Inputs(spark, data_dir)
    return prices.price_at_post_time(
        inputs.table("posts"), inputs.table("ticks"), inputs.tagger()
    )


def returns_after_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns 1, 6 and 24 hours after positive, neutral and negative posts."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.table("posts")
    ticks = inputs.table("ticks")
    return prices.returns_after_posts(posts, ticks, **inputs.rules())
