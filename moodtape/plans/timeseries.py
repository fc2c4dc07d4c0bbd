"""Time series queries on sentiment and prices in the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import correlations, signals, timeseries
from moodtape.plans.inputs import Inputs


def hourly_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly returns and trailing 24-hour volatility."""
    return timeseries.volatility(Inputs(spark, data_dir).history())


def filled_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each coin's hourly price and sentiment series."""
    return timeseries.forward_fill_hours(Inputs(spark, data_dir).history())


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation of sentiment and returns at lags from -24 to 24 hours."""
    return timeseries.lead_lag(Inputs(spark, data_dir).history())


def rolling_price_sentiment_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of price and sentiment over a trailing one-week window."""
    return timeseries.rolling_correlation(Inputs(spark, data_dir).history())


def sentiment_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's runs of positive, neutral or negative hours, with their price change."""
    return timeseries.regimes(Inputs(spark, data_dir).history())


def sentiment_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each coin's next-hour return on the current hour's sentiment."""
    return timeseries.return_regression(Inputs(spark, data_dir).history())


def smoothed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each coin's sentiment scores with a six-hour half-life."""
    return timeseries.smoothed_scores(Inputs(spark, data_dir).history())


def price_sentiment_rank_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's Spearman correlation of price and sentiment, robust to outliers."""
    return correlations.rank_correlation(Inputs(spark, data_dir).history())


def coin_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly return and sentiment correlations for each pair of coins."""
    return correlations.pair_correlations(Inputs(spark, data_dir).history())


def co_moving_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into connected components of the return correlation graph."""
    return correlations.find_correlated_groups(Inputs(spark, data_dir).history())


def market_mood_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of positive and negative coins, mean sentiment and mean return."""
    return signals.market_sentiment(Inputs(spark, data_dir).history())


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each coin only after hours with positive sentiment, net of fees."""
    return signals.backtest(Inputs(spark, data_dir).history())


def sentiment_beyond_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sentiment predicts each coin's next return, controlling for its last return."""
    return signals.incremental_signal(Inputs(spark, data_dir).history())
