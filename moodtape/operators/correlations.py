"""Per-coin and pairwise correlations over the snapshot history."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regr_count,
    sequence,
)

from moodtape.functions.stats import pearson, round_score
from moodtape.operators.graphs import connected_components
from moodtape.operators.joins import join_lookup
from moodtape.operators.ordering import value_ranks
from moodtape.operators.timeseries import hourly_returns
from moodtape.workspace import materialize

MIN_SHARED_HOURS = 12
COINS_PER_TILE = 48

_PAIR_SCHEMA = (
    "coin_a string, coin_b string, shared_hours long, "
    "return_correlation double, sentiment_correlation double"
)


def rank_correlation(history: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of price and score per coin, averaging tied ranks."""
    measures = ["price_usd", "sentiment_score"]
    df = history.select("coin_key", *measures)
    unpivoted = df.dropna().unpivot("coin_key", measures, "measure", "value")
    average_rank = col("last_rank") - (col("copies") - 1) / 2
    ranks = value_ranks(unpivoted, ["coin_key", "measure"], "value")
    for name in measures:
        measure_ranks = ranks.where(col("measure") == name).select(
            "coin_key", col("value").alias(name), average_rank.alias(f"{name}_rank")
        )
        df = join_lookup(df, measure_ranks, ["coin_key", name], "left")
    return df.groupBy("coin_key").agg(
        regr_count(*measures).alias("pair_count"),
        pearson("price_usd_rank", "sentiment_score_rank").alias("rank_correlation"),
    )


def pair_correlations(
    history: DataFrame,
    min_shared_hours: int = MIN_SHARED_HOURS,
    coins_per_tile: int = COINS_PER_TILE,
) -> DataFrame:
    """Compute hourly return and score correlations for each coin pair over their shared hours.

    A self-join on hour would produce one row per coin pair per hour. To avoid that, the
    correlation matrix is partitioned into tiles. Each task receives the hourly series for one tile
    (a few dozen coins), correlates them with NumPy, and returns one row per pair.
    """
    returns = hourly_returns(history).where(col("hourly_return").isNotNull())
    series = materialize(
        returns.select("coin_key", "hour_number", "hourly_return", "sentiment_score")
    )
    coin_count = series.agg(approx_count_distinct("coin_key")).first()[0]
    # n bands produce about n^2 / 2 tiles, so this gives roughly one tile per core.
    bands_for_parallelism = math.isqrt(
        2 * history.sparkSession.sparkContext.defaultParallelism
    )
    num_bands = max(
        1,
        math.ceil(coin_count / coins_per_tile),
        min(bands_for_parallelism, coin_count),
    )

    def correlate(x: np.ndarray, ys: np.ndarray) -> np.ndarray:
        """Return the Pearson correlation of ``x`` with each row of ``ys`` over shared hours."""
        mask = ~np.isnan(x) & ~np.isnan(ys)
        hour_counts = np.maximum(mask.sum(axis=1, keepdims=True), 1)

        def demean(values: np.ndarray) -> np.ndarray:
            # Subtract the minimum first so that a constant series becomes exactly zero.
            minimum = np.where(mask, values, np.inf).min(axis=1, keepdims=True)
            shifted = np.where(mask, values - minimum, 0.0)
            return np.where(
                mask, shifted - shifted.sum(axis=1, keepdims=True) / hour_counts, 0.0
            )

        dx, dy = demean(x), demean(ys)
        denom = np.sqrt((dx * dx).sum(axis=1)) * np.sqrt((dy * dy).sum(axis=1))
        return np.clip(
            (dx * dy).sum(axis=1) / np.where(denom > 0, denom, np.nan), -1, 1
        )

    def correlate_tile(tile_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = pdf.pivot(
            index=["coin_key", "band"], columns="hour_number"
        ).sort_index()
        coins, bands = (
            pivoted.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        tile_returns = pivoted["hourly_return"].to_numpy(float)
        tile_scores = pivoted["sentiment_score"].to_numpy(float)
        has_return = (~np.isnan(tile_returns)).astype(float)
        shared_hours = (has_return @ has_return.T).astype(np.int64)
        in_tile = (bands[:, None] != bands) | (tile_key[0] == tile_key[1])
        pair_mask = np.triu(in_tile & (shared_hours >= min_shared_hours), 1)
        records = [
            (coins[i], *fields)
            for i, row_mask in enumerate(pair_mask)
            for fields in zip(
                coins[row_mask],
                shared_hours[i, row_mask],
                correlate(tile_returns[i], tile_returns[row_mask]),
                correlate(tile_scores[i], tile_scores[row_mask]),
            )
        ]
        return pd.DataFrame(records)

    return (
        series.withColumn("band", pmod(F.hash("coin_key"), num_bands))
        .withColumn("other_band", explode(sequence(lit(0), lit(num_bands - 1))))
        .groupBy(least("band", "other_band"), greatest("band", "other_band"))
        .applyInPandas(correlate_tile, _PAIR_SCHEMA)
    )


def find_correlated_groups(
    history: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group all coins into connected components, linking pairs with highly correlated returns."""
    correlated = pair_correlations(history).where(
        round_score("return_correlation") >= min_correlation
    )
    edges = materialize(correlated.select("coin_a", "coin_b"))
    endpoints = edges.select(explode(array("coin_a", "coin_b")).alias("coin_key"))
    degrees = endpoints.groupBy("coin_key").agg(count("*").alias("link_count"))
    components = connected_components(edges).toDF("coin_key", "group_key")
    group_sizes = components.groupBy("group_key").agg(count("*").alias("group_size"))
    connected_coins = components.join(group_sizes, "group_key").join(
        degrees, "coin_key"
    )
    coins = (
        history.select("coin_key").distinct().join(connected_coins, "coin_key", "left")
    )
    return coins.select(
        "coin_key",
        coalesce("group_key", "coin_key").alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("link_count", lit(0)).alias("link_count"),
    )
