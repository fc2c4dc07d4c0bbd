"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from moodtape import files, workspace
from moodtape.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_number,
    seconds_between,
)
from moodtape.sources.layout import get_broadcast_threshold, fits_one_task

ROWS_PER_SALT = 1_000_000

# A time block is split into narrower blocks when any key in it exceeds this row count.
ROWS_PER_BLOCK = 200_000

_MAX_HOT_KEYS = 10_000
_PARTS_PER_BLOCK = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, along with their ``count``.

    The result is limited to the 10,000 largest keys so that it always fits in memory. Any other
    key holds under 1/10,000 of the rows and needs no skew handling.
    """
    counts = df.groupBy(*keys).count().where(col("count") > threshold)
    return counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)


class TimeBlocks:
    """Adaptive time blocks, split wherever a key has too many rows, down to a single timestamp.

    ``start`` is the start time of a row's block. Each level of splitting costs one counting pass.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], time_col: str, seconds: int):
        micros = unix_micros(time_col)
        width = seconds * MICROS_PER_SECOND
        offset = pmod(micros, lit(width))
        timestamped_df = df.where(micros.isNotNull())
        start = micros - offset
        is_hot = lit(True)
        self.are_split = False
        while width > 1 and not fits_one_task(df):
            bucketed_df = timestamped_df.where(is_hot).withColumn(
                "_start", micros - offset
            )
            hot_blocks = (
                find_hot_keys(bucketed_df, [*keys, "_start"], ROWS_PER_BLOCK)
                .select("_start")
                .collect()
            )
            if not hot_blocks:
                break
            is_hot &= (micros - offset).isin(
                {block_start for (block_start,) in hot_blocks}
            )
            width = math.ceil(width / _PARTS_PER_BLOCK)
            offset %= width
            start = when(is_hot, micros - offset).otherwise(start)
            self.are_split = True
        self.start = timestamp_micros(start)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a derived lookup table with one row per key.

    The lookup is materialized first, so its size is known before the large side is scanned. It is
    broadcast if it fits within the session's broadcast threshold; otherwise, hot keys are salted.
    If ``df`` itself fits within that threshold, a plain join is used.
    """
    if fits_one_task(df):
        return df.join(lookup_df, list(keys), how)
    spark = df.sparkSession
    folder = workspace.create_temp_folder(spark, "lookup")
    lookup_df = workspace.store(lookup_df, folder, "rows")
    if files.get_size_bytes(spark, folder) <= get_broadcast_threshold(spark):
        return df.join(broadcast(lookup_df), list(keys), how)
    return SaltedRows(df, keys).join(lookup_df, how)


class SaltedRows:
    """The large side of a shuffle join, with each hot key salted in proportion to its row count.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = list(keys)
        self._hot_keys = None if fits_one_task(df) else self._salts_of_hot_keys()

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join the rows to a lookup table with one row per key."""
        if self._hot_keys is None:
            return self._rows.join(lookup_df, self._keys, how)
        num_salts = coalesce("_salts", lit(1))
        atomic_cols = [
            f.name for f in self._rows.schema if isinstance(f.dataType, AtomicType)
        ]
        salted_df = self._salted(
            self._rows, pmod(xxhash64(*self._keys, *atomic_cols), num_salts)
        )
        replicated_lookup = self._salted(
            lookup_df, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _salts_of_hot_keys(self) -> DataFrame | None:
        hot_keys = find_hot_keys(self._rows, self._keys, ROWS_PER_SALT)
        num_salts = ceil(col("count") / ROWS_PER_SALT).alias("_salts")
        salt_counts = workspace.materialize(hot_keys.select(*self._keys, num_salts))
        return None if salt_counts.isEmpty() else broadcast(salt_counts)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(self._hot_keys, self._keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    *,
    probe_time: str,
    event_order: Sequence[str],
    max_age_seconds: int,
    block_seconds: int = 15 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Join each probe to its key's latest event at or before the probe time, as struct ``event``.

    ``event_order`` is the event time column followed by tie-breakers. ``event`` is null if no event
    is within ``max_age_seconds``. Both sides are unioned and sorted per key and time block, and
    each block's last event is carried forward to the later blocks in which it can still match. This
    keeps the work linear and spreads a hot key over many tasks. Skewed blocks are split further.
    """
    event_time = event_order[0]
    value_cols = [name for name in events.columns if name not in (key, *event_order)]
    deduplicated_events = (
        events.groupBy(key, col(event_time).alias("_time"))
        .agg(F.max(struct(*event_order, *value_cols)).alias("event"))
        .dropna(subset=[key, "_time"])
        .withColumn("_block", period_number("_time", block_seconds))
    )
    max_block = col("_block") + max(1, math.ceil(max_age_seconds / block_seconds))
    next_block = lead("_block").over(Window.partitionBy(key).orderBy("_block"))
    carried_events = (
        deduplicated_events.groupBy(key, "_block")
        .agg(F.max("event").alias("event"), F.max("_time").alias("_time"))
        .withColumn("_until", least(max_block, next_block))
        .withColumn("_block", explode(sequence(col("_block") + 1, "_until")))
        .drop("_until")
    )
    bucketed_probes = probes.select(
        key,
        col(probe_time).alias("_time"),
        period_number(probe_time, block_seconds).alias("_block"),
        struct(*probes.columns).alias("_probe"),
    )
    timeline = deduplicated_events.unionByName(carried_events).unionByName(
        bucketed_probes, allowMissingColumns=True
    )
    subblock_cols = []
    subblocks = TimeBlocks(timeline, [key], "_time", block_seconds)
    if subblocks.are_split:
        timeline = _with_carried_forward_events(
            timeline.withColumn("_part", subblocks.start), key
        )
        subblock_cols = ["_part"]
    is_probe = col("_probe").isNotNull()
    cumulative_window = (
        Window.partitionBy(key, "_block", *subblock_cols)
        .orderBy("_time", is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recent = seconds_between(col("event")[event_time], "_time") <= max_age_seconds
    return (
        timeline.withColumn(
            "event", last("event", ignorenulls=True).over(cumulative_window)
        )
        .where(is_probe)
        .select("_probe.*", when(is_recent, col("event")).alias("event"))
    )


def _with_carried_forward_events(df: DataFrame, key: str) -> DataFrame:
    """Seed each sub-block (``_part``) with the latest event from earlier sub-blocks of its block."""
    block_window = Window.partitionBy(key, "_block").orderBy("_part")
    previous_event = F.max("event").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_events = df.groupBy(key, "_block", "_part").agg(F.max("event").alias("event"))
    return df.unionByName(
        last_events.withColumn("event", previous_event), allowMissingColumns=True
    )
