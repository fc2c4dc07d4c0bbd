"""Tick feed analytics and as-of price lookups for posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    floor,
    lag,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from moodtape.defaults import POLL_SECONDS
from moodtape.functions.numbers import finite_or_null, relative_change
from moodtape.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    truncate_to_hour,
    period_number,
    period_start,
    seconds_between,
)
from moodtape.operators.joins import join_as_of, join_lookup
from moodtape.operators.observations import latest_observations, with_valid_time
from moodtape.operators.ordering import median_of_ranks, value_ranks
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that have a coin, a valid timestamp ``ts`` and a finite positive price."""
    priced_df = ticks.where(col("coin").isNotNull() & (col("price_usd") > 0))
    valid_df = with_valid_time(
        priced_df.where(finite_or_null("price_usd").isNotNull()), "ts"
    )
    return valid_df.select("object_key", "coin", "ts", "price_usd")


def deduplicate_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Apply ``filter_valid_ticks`` and drop duplicates from files that landed more than once."""
    return filter_valid_ticks(ticks).distinct()


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build hourly and daily OHLC candles. Daily candles are rolled up from the hourly ones."""
    tick = struct("ts", "object_key", "price_usd")
    hourly_df = (
        deduplicate_valid_ticks(ticks)
        .groupBy("coin", truncate_to_hour("ts").alias("hour"))
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.max("price_usd").alias("high"),
            F.min("price_usd").alias("low"),
            count("*").alias("tick_count"),
        )
    )
    periods = create_map(
        lit("hour"), col("hour"), lit("day"), period_start("hour", SECONDS_PER_DAY)
    )
    return (
        hourly_df.select("*", explode(periods).alias("resolution", "period_start"))
        .groupBy("coin", "resolution", "period_start")
        .agg(
            F.min("first")["price_usd"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last")["price_usd"].alias("close"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def find_feed_gaps(
    ticks: DataFrame,
    threshold_seconds: int = 15 * SECONDS_PER_MINUTE,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each coin's feed.

    A gap longer than the threshold cannot fit inside a period of that length, so only the first
    and last tick of each period are needed, regardless of the polling frequency.
    """
    periods = (
        filter_valid_ticks(ticks)
        .groupBy("coin", period_number("ts", threshold_seconds).alias("period"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_tick"))
    )
    previous_tick_ts = lag("last_tick").over(
        Window.partitionBy("coin").orderBy("period")
    )
    return (
        periods.select("coin", previous_tick_ts.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(col("gap_seconds") > threshold_seconds)
        .withColumn("missed_polls", floor(col("gap_seconds") / poll_seconds) - 1)
    )


def find_outliers(ticks: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find ticks more than ``factor`` times above or below their coin's exact daily median."""
    keys = ["coin", "day"]
    deduplicated_df = deduplicate_valid_ticks(ticks).withColumn(
        "day", period_number("ts", SECONDS_PER_DAY)
    )
    medians = (
        value_ranks(deduplicated_df, keys, "price_usd")
        .groupBy(*keys)
        .agg(median_of_ranks("price_usd").alias("median_price"))
    )
    # Deduplicate after the outlier filter, which leaves few rows to shuffle.
    candidates = filter_valid_ticks(ticks).withColumn(
        "day", period_number("ts", SECONDS_PER_DAY)
    )
    price = col("price_usd")
    median = col("median_price")
    return (
        join_lookup(candidates, medians, keys)
        .where((price > median * factor) | (price < median / factor))
        .select(
            "object_key", "coin", "ts", price, median, (price / median).alias("ratio")
        )
        .distinct()
    )


def with_last_price(
    df: DataFrame,
    ticks: DataFrame,
    time_col: str,
    max_age_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add the coin's ``price_ts`` and ``price_usd`` as of ``time_col``, null if stale or missing."""
    joined_df = join_as_of(
        df,
        filter_valid_ticks(ticks),
        "coin",
        probe_time=time_col,
        event_order=["ts", "object_key"],
        max_age_seconds=max_age_seconds,
    )
    return joined_df.select(
        *df.columns, col("event.ts").alias("price_ts"), "event.price_usd"
    )


def _tag_timestamped_posts(posts: DataFrame, tagger: CoinTagger) -> DataFrame:
    deduplicated_df = latest_observations(posts, *TAGGED_COLUMNS, "timestamp")
    return tagger.tagged(with_valid_time(deduplicated_df, "created_at"))


def price_at_post_time(
    posts: DataFrame, ticks: DataFrame, tagger: CoinTagger
) -> DataFrame:
    """Return each tagged post with its coin's price as of the post's creation time."""
    tagged_posts = _tag_timestamped_posts(posts, tagger).select(
        "id", "coin", "created_at"
    )
    return with_last_price(tagged_posts, ticks, "created_at")


def returns_after_posts(
    posts: DataFrame,
    ticks: DataFrame,
    tagger: CoinTagger,
    scorer: Scorer,
    horizons: Sequence[int] = (1, 6, 24),
) -> DataFrame:
    """Summarize forward returns after posts by coin, sentiment label and horizon in hours."""
    offsets = explode(lit(sorted({0, *horizons})))
    post_horizons = scorer(_tag_timestamped_posts(posts, tagger)).withColumn(
        "hours", offsets
    )
    probe_micros = unix_micros("created_at") + col("hours").cast("long") * (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    probes = post_horizons.select(
        "id",
        "coin",
        "sentiment_label",
        "hours",
        timestamp_micros(probe_micros).alias("moment"),
    )

    def get_price_after(hours: int):
        return F.max(when(col("hours") == hours, col("price_usd")))

    changes = map_from_arrays(
        lit(list(horizons)),
        array(
            *(
                relative_change(get_price_after(0), get_price_after(hours))
                for hours in horizons
            )
        ),
    )
    returns = (
        with_last_price(probes, ticks, "moment")
        .groupBy("id", "coin", "sentiment_label")
        .agg(changes.alias("changes"))
        .select(
            "coin",
            "sentiment_label",
            explode("changes").alias("horizon_hours", "change"),
        )
        .where(col("change").isNotNull())
    )
    keys = ["coin", "sentiment_label", "horizon_hours"]
    frequency = col("copies")
    change = col("change")
    return (
        value_ranks(returns, keys, "change")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("post_count"),
            (F.sum(frequency * change) / F.sum(frequency)).alias("mean_return"),
            median_of_ranks("change").alias("median_return"),
            (F.sum(frequency * (change > 0).cast("long")) / F.sum(frequency)).alias(
                "up_share"
            ),
        )
    )
