"""Aggregate expressions for scores and prices."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from moodtape.defaults import SENTIMENT_THRESHOLD, SCORE_DECIMALS
from moodtape.functions.columns import ColumnLike, to_column


def round_score(score: ColumnLike) -> Column:
    return F.round(score, SCORE_DECIMALS)


def mean_score(score: ColumnLike = "sentiment_score") -> Column:
    return round_score(avg(score))


def mood(
    score: ColumnLike = "sentiment_score", threshold: float = SENTIMENT_THRESHOLD
) -> Column:
    """Return the sentiment label for a mean score. A null score is neutral."""
    score = to_column(score)
    return (
        when(score >= threshold, "positive")
        .when(score <= -threshold, "negative")
        .otherwise("neutral")
    )


def label_counts() -> list[Column]:
    """Return the ``positive_count`` and ``negative_count`` aggregates for labelled rows."""
    return [
        count_if(col("sentiment_label") == label).alias(f"{label}_count")
        for label in ("positive", "negative")
    ]


def clamp(value: Column, low: ColumnLike, high: ColumnLike) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    low, high = to_column(low), to_column(high)
    return when(value < low, low).when(value > high, high).otherwise(value)


def mean_price(price: ColumnLike) -> Column:
    """Return the mean price, clamped to the observed range so a constant price stays exact."""
    return clamp(avg(price), F.min(price), F.max(price))


class Moments(NamedTuple):
    """Summary statistics for Pearson correlation over rows where ``x`` and ``y`` are both non-null.

    Min and max are used to detect constant columns: merging partial moments leaves a constant
    column with a tiny variance, and the built-in ``corr`` fails on an exact zero in ANSI mode.
    """

    pairs: Column
    mean_x: Column
    mean_y: Column
    variance_x: Column
    variance_y: Column
    covariance: Column
    min_x: Column
    min_y: Column
    max_x: Column
    max_y: Column

    @classmethod
    def of(
        cls, x: ColumnLike, y: ColumnLike, over: WindowSpec | None = None
    ) -> "Moments":
        """Compute the moments over a group, or over a window if ``over`` is given."""
        x, y = to_column(x), to_column(y)
        x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
        second_moments = [var_pop(x), var_pop(y), covar_pop(x, y)]
        aggs = [
            count(x),
            avg(x),
            avg(y),
            *second_moments,
            F.min(x),
            F.min(y),
            F.max(x),
            F.max(y),
        ]
        return cls(*(agg if over is None else agg.over(over) for agg in aggs))

    @classmethod
    def unpacked(cls, struct_col: str) -> "Moments":
        return cls(*(col(f"{struct_col}.{name}") for name in cls._fields))

    def packed(self) -> Column:
        return struct(*(value.alias(name) for name, value in self._asdict().items()))

    def merged(self, other: "Moments") -> "Moments":
        """Combine these moments with those of another, possibly empty, set of rows."""
        pairs = self.pairs + other.pairs
        weight = other.pairs / pairs
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y

        def weighted_mean(left: Column, right: Column) -> Column:
            return coalesce(left + weight * (right - left), left)

        return Moments(
            pairs,
            weighted_mean(self.mean_x, other.mean_x),
            weighted_mean(self.mean_y, other.mean_y),
            weighted_mean(self.variance_x, other.variance_x + (1 - weight) * dx * dx),
            weighted_mean(self.variance_y, other.variance_y + (1 - weight) * dy * dy),
            weighted_mean(self.covariance, other.covariance + (1 - weight) * dx * dy),
            least(self.min_x, other.min_x),
            least(self.min_y, other.min_y),
            greatest(self.max_x, other.max_x),
            greatest(self.max_y, other.max_y),
        )

    def correlation(self) -> Column:
        corr = try_divide(
            self.covariance, sqrt(self.variance_x) * sqrt(self.variance_y)
        )
        both_vary = (self.min_x < self.max_x) & (self.min_y < self.max_y)
        return when(both_vary, clamp(corr, lit(-1.0), lit(1.0)))


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    return Moments.of(x, y).correlation()
