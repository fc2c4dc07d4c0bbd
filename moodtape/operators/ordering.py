"""Skew-resistant window calculations that avoid sending all rows of a hot key to one task.

A window partitioned by coin or post sends a third of the table to a single task when one key is
hot. This module splits each key's rows into ordered *blocks*, such as five-minute intervals.
The window runs within each block, and a second, small window over one or two rows per block
propagates the result across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnLike
from moodtape.functions.times import SECONDS_PER_MINUTE
from moodtape.operators.joins import TimeBlocks, find_hot_keys
from moodtape.workspace import materialize

BLOCK_SECONDS = 5 * SECONDS_PER_MINUTE

# A key with more rows than this is treated as a hot key.
ROWS_PER_WINDOW = 50_000

_TOP_N_SALT_BUCKETS = 256


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Ordering:
    """A total order of each key's rows, with a ``block`` that is non-decreasing in that order.

    Without a block, each key is one window partition. Use that only for keys known to be small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None

    @classmethod
    def by_time(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Create an ordering with time blocks on ``order[0]``, sized to the density of ``df``."""
        return cls(keys, order, TimeBlocks(df, keys, order[0], BLOCK_SECONDS).start)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. For small keys, this step and all windows share a single shuffle."""
        return (df.repartition(*self.keys) if self.block is None else df).distinct()

    def position(self, df: DataFrame, output_col: str = "position") -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running_total(df, lit(1), output_col).drop("key_total")

    def running_total(
        self, df: DataFrame, amount: ColumnLike, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``amount``, and its total for the key as ``key_total``."""
        if self.block is None:
            cumulative_df = df.withColumn(
                output_col, F.sum(amount).over(_cumulative_window(self._along_key()))
            )
            key_window = Window.partitionBy(*self.keys)
            return cumulative_df.withColumn("key_total", F.sum(amount).over(key_window))
        df = self._in_blocks(df)
        block_totals = df.groupBy("_block").agg(F.sum(amount).alias("_amount"))
        offsets = block_totals.select(
            "_block",
            (
                F.sum("_amount").over(_cumulative_window(self._across()))
                - col("_amount")
            ).alias("_offset"),
            F.sum("_amount").over(self._all_blocks()).alias("key_total"),
        )
        partial_df = df.withColumn(
            output_col, F.sum(amount).over(_cumulative_window(self._within()))
        )
        return _apply_block_offsets(partial_df, offsets, output_col)

    def previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the preceding row's ``columns`` as struct ``previous``, null for a key's first row."""
        previous_row = lag(struct(*columns))
        if self.block is None:
            return df.withColumn("previous", previous_row.over(self._along_key()))
        partial_df = self._in_blocks(df).withColumns(
            {
                "previous": previous_row.over(self._within()),
                "_opens": lag(lit(False), 1, True).over(self._within()),
                "_closes": lead(lit(False), 1, True).over(self._within()),
            }
        )
        boundary_df = partial_df.where(col("_opens") | col("_closes")).withColumn(
            "previous", previous_row.over(self._along_key())
        )
        combined_df = partial_df.where(~col("_opens")).unionByName(
            boundary_df.where("_opens")
        )
        return combined_df.drop("_block", "_opens", "_closes")

    def run_number(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Number each key's runs of consecutive equal values from 1, using null-safe equality."""
        value_struct = struct(value_col)

        def number_runs(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            starts_run = ~value_struct.eqNullSafe(lag(value_struct).over(window))
            flagged_df = input_df.withColumn(output_col, starts_run.cast("long"))
            return flagged_df.withColumn(
                output_col, F.sum(output_col).over(_cumulative_window(window))
            )

        if self.block is None:
            return number_runs(df, self._along_key())
        partial_df = number_runs(self._in_blocks(df), self._within())
        block_stats = partial_df.groupBy("_block").agg(
            F.max(output_col).alias("_runs"),
            min_by(value_struct, output_col).alias("_first"),
            max_by(value_struct, output_col).alias("_last"),
        )
        continues_run = col("_first").eqNullSafe(lag("_last").over(self._across()))
        run_counts = block_stats.withColumn(
            "_new", col("_runs") - continues_run.cast("long")
        )
        offset = F.sum("_new").over(_cumulative_window(self._across())) - col("_runs")
        return _apply_block_offsets(
            partial_df, run_counts.select("_block", offset.alias("_offset")), output_col
        )

    def _along_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes joins on them null-safe.
        return df.withColumn("_block", struct(*self.keys, self.block.alias("_number")))

    def _within(self) -> WindowSpec:
        return Window.partitionBy("_block").orderBy(*self.order)

    def _all_blocks(self) -> WindowSpec:
        return Window.partitionBy(*(f"_block.{key}" for key in self.keys))

    def _across(self) -> WindowSpec:
        return self._all_blocks().orderBy("_block._number")


def apply_ordered_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to rows with a non-null key, assuming that most keys have few rows.

    Blocks cost two extra shuffles, so only hot keys are split into them; all other keys use a
    plain window. The first column of ``order`` must be a timestamp.
    """
    keyed_df = df.where(col(key).isNotNull())
    hot_keys = [
        row[key] for row in find_hot_keys(keyed_df, [key], ROWS_PER_WINDOW).collect()
    ]
    is_hot = col(key).isin(hot_keys)
    result = transform(keyed_df.where(~is_hot), Ordering([key], order, block=None))
    if hot_keys:
        hot_df = keyed_df.where(is_hot)
        result = result.unionByName(
            transform(hot_df, Ordering.by_time(hot_df, [key], order))
        )
    return result


def _apply_block_offsets(
    partial_df: DataFrame, offsets: DataFrame, output_col: str
) -> DataFrame:
    adjusted_df = partial_df.join(offsets, "_block").withColumn(
        output_col, col(output_col) + col("_offset")
    )
    return adjusted_df.drop("_block", "_offset")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], count: int
) -> DataFrame:
    """Return each key's first ``count`` rows in a total order, with a 1-based ``rank``.

    Up to its window group limit threshold, Spark applies the limit map-side, so only the remaining
    rows are shuffled. For a larger count, the limit is first applied within salt buckets.
    """
    if count <= 0:
        raise ValueError(f"the number of rows to keep must be positive, not {count}")

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt_cols).orderBy(*order)
        ranked_df = candidates.withColumn("rank", row_number().over(window))
        return ranked_df.where(col("rank") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(df, pmod(xxhash64(*df.columns), _TOP_N_SALT_BUCKETS))
    return rank_and_limit(df)


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with the value's rank range within the key.

    Ranks run from ``last_rank - copies + 1`` to ``last_rank``, out of ``key_total``. Values have no
    natural blocks, so range partitions are used instead. Their boundaries come from sampling, so
    the partition IDs are materialized before anything depends on them.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    partitioned_df = counts.repartitionByRange(*keys, value_col).withColumn(
        "_range", spark_partition_id()
    )
    ordering = Ordering(keys, [value_col], col("_range"))
    return ordering.running_total(
        materialize(partitioned_df), "copies", "last_rank"
    ).drop("_range")


def median_of_ranks(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of one key's ``value_ranks`` rows."""
    midpoint = col("key_total") / 2
    lower = F.min(when(col("last_rank") >= midpoint, col(value_col)))
    upper = F.min(when(col("last_rank") > midpoint, col(value_col)))
    return lower / 2 + upper / 2
