"""Incremental means, stored as partial aggregates that can be merged in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from moodtape.functions.stats import clamp

MERGE_AGGREGATES = {
    "row_count": F.sum,
    "value_count": F.sum,
    "value_sum": F.sum,
    "lowest": F.min,
    "highest": F.max,
}


def partial_aggregates(value_col: str) -> list[Column]:
    """Return one batch's partial aggregates; ``MERGE_AGGREGATES`` merges them across batches."""
    return [
        count("*").alias("row_count"),
        count(value_col).alias("value_count"),
        F.sum(value_col).alias("value_sum"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    ]


def mean_from_aggregates() -> Column:
    """Return the mean of the non-null values, or null. Clamping keeps it exact for constant input."""
    return clamp(try_divide("value_sum", "value_count"), "lowest", "highest")
