"""Evaluation of sentiment as a predictor of price movements."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lag,
    lit,
    log,
    sqrt,
    when,
)

from moodtape.functions.numbers import relative_change
from moodtape.functions.stats import mean_score, mood, pearson
from moodtape.operators.timeseries import by_clock, hourly_returns, value_at_hour_offset

TRADING_FEE = 0.001
MIN_TESTED_HOURS = 12

# An unexplained variance fraction below this threshold is only floating-point error.
_EPSILON = 1e-9


def _hours_with_next_return(history: DataFrame) -> DataFrame:
    """Return hourly rows with ``next_price`` and ``next_return``, where the latter is not null."""
    hourly = hourly_returns(history).withColumn(
        "next_price", value_at_hour_offset("price_usd", 1)
    )
    hourly = hourly.withColumn(
        "next_return", relative_change("price_usd", "next_price")
    )
    return hourly.where(col("next_return").isNotNull())


def market_sentiment(history: DataFrame) -> DataFrame:
    """Aggregate sentiment and returns per hour, weighting coins equally regardless of run count."""
    by_hour = hourly_returns(history).groupBy("hour")
    return by_hour.agg(
        count("*").alias("coin_count"),
        count_if(mood() == "positive").alias("positive_coins"),
        count_if(mood() == "negative").alias("negative_coins"),
        mean_score().alias("sentiment_score"),
        avg("hourly_return").alias("mean_return"),
    )


def backtest(history: DataFrame, fee: float = TRADING_FEE) -> DataFrame:
    """Backtest holding each coin only in the hour after positive sentiment against buy-and-hold.

    Each trade costs ``fee`` as a fraction of the position. Both strategies skip hours without a
    return. ``max_drawdown`` is the sentiment strategy's largest relative peak-to-trough loss.
    """
    cumulative = by_clock().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held, traded = col("held"), col("traded")
    log_return = log("next_price") - log("price_usd")
    pnl = when(held, log_return).otherwise(0.0) + when(
        traded, math.log1p(-fee)
    ).otherwise(0.0)
    return (
        _hours_with_next_return(history)
        .withColumn("held", mood() == "positive")
        .withColumn("traded", held != lag(held, 1, False).over(by_clock()))
        .withColumn("equity", F.sum(pnl).over(cumulative))
        .withColumn("peak", greatest(F.max("equity").over(cumulative), lit(0.0)))
        .groupBy("coin_key")
        .agg(
            count("*").alias("hour_count"),
            count_if(held).alias("held_hours"),
            count_if(traded).alias("trade_count"),
            expm1(F.sum(pnl)).alias("strategy_return"),
            expm1(F.sum(log_return)).alias("holding_return"),
            (1 - exp(F.min(col("equity") - col("peak")))).alias("max_drawdown"),
        )
    )


def incremental_signal(
    history: DataFrame, min_hours: int = MIN_TESTED_HOURS
) -> DataFrame:
    """Correlate each coin's hourly score with the next return, controlling for the current return.

    Posts react to the price, so sentiment can appear predictive through momentum alone. The partial
    correlation removes the current return from both variables. ``t_value`` is a Granger causality
    test with one lag: an absolute value above about 2 is statistically significant.
    """
    hourly = _hours_with_next_return(history).dropna(
        subset=["sentiment_score", "hourly_return"]
    )
    correlations = hourly.groupBy("coin_key").agg(
        count("*").alias("hour_count"),
        pearson("sentiment_score", "next_return").alias("correlation"),
        pearson("sentiment_score", "hourly_return").alias("echo"),
        pearson("hourly_return", "next_return").alias("momentum"),
    )
    # Correlation subscripts: x is the score, y the next return and z the current return.
    r_xz = col("echo")
    r_yz = col("momentum")
    partial = col("partial_correlation")
    residual_var_product = (1 - r_xz * r_xz) * (1 - r_yz * r_yz)
    unexplained = 1 - partial * partial
    partial_expr = (col("correlation") - r_xz * r_yz) / sqrt(residual_var_product)
    t_value = partial * sqrt((col("hour_count") - 3) / unexplained)
    return (
        correlations.where(col("hour_count") >= min_hours)
        .withColumn(
            "partial_correlation", when(residual_var_product > _EPSILON, partial_expr)
        )
        .withColumn("t_value", when(unexplained > _EPSILON, t_value))
        .drop("echo", "momentum")
    )
