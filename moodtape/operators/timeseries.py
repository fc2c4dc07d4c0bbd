"""Time-series analyses of the snapshot history.

Most start from ``hourly_history``, an aggregate with at most one row per coin and clock hour. That
limits each coin to 8,784 rows a year, so windows partitioned only by coin are safe.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    first,
    floor,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
)

from moodtape import schemas
from moodtape.functions.numbers import relative_change
from moodtape.functions.stats import Moments, mean_score, mood, pearson, round_score
from moodtape.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_hour,
    period_number,
    seconds_between,
)
from moodtape.operators.dashboard import SNAPSHOT_ORDER, last_snapshot
from moodtape.operators.joins import TimeBlocks
from moodtape.operators.ordering import BLOCK_SECONDS

# Long gaps are filled in chunks of this many hours to limit the array size per row.
_FILL_HOURS = 1024

# Over this many half-lives, growth still fits in a double and decay falls below its precision.
_HALF_LIVES_PER_EPOCH = 256


def hourly_history(history: DataFrame) -> DataFrame:
    """Return the latest snapshot per coin and hour, so that reruns do not overweight an hour."""
    hourly = history.groupBy("coin_key", truncate_to_hour("ts").alias("hour")).agg(
        last_snapshot("ts", *schemas.MEASURES.names).alias("last"),
        count("*").alias("run_count"),
    )
    return hourly.select("coin_key", "hour", "last.*", "run_count")


def with_hour_number(history: DataFrame) -> DataFrame:
    """Return ``hourly_history`` with ``hour_number``, the sort key of ``by_clock`` windows."""
    return hourly_history(history).withColumn(
        "hour_number", period_number("hour", SECONDS_PER_HOUR)
    )


def by_clock() -> WindowSpec:
    """Return a per-coin window ordered by hour. Its range frames count clock hours, not rows."""
    return Window.partitionBy("coin_key").orderBy("hour_number")


def value_at_hour_offset(column: str, offset_hours: int) -> Column:
    """Return the value ``offset_hours`` later (earlier if negative), or null for a missing hour."""
    return first(column).over(by_clock().rangeBetween(offset_hours, offset_hours))


def hourly_returns(history: DataFrame) -> DataFrame:
    """Add ``hourly_return`` (hour-over-hour price change, or null) to ``with_hour_number``."""
    hourly_return = relative_change(value_at_hour_offset("price_usd", -1), "price_usd")
    return with_hour_number(history).withColumn("hourly_return", hourly_return)


def volatility(history: DataFrame) -> DataFrame:
    """Compute hourly returns and their rolling 24-hour standard deviation."""
    window_24h = by_clock().rangeBetween(-23, 0)
    returns = hourly_returns(history).where(col("hourly_return").isNotNull())
    return returns.select(
        "coin_key",
        "hour",
        "price_usd",
        "hourly_return",
        count("*").over(window_24h).cast("int").alias("return_count"),
        stddev_samp("hourly_return").over(window_24h).alias("volatility_24h"),
    )


def forward_fill_hours(history: DataFrame) -> DataFrame:
    """Return every hour from each coin's first to its last, forward-filling price and score."""
    cumulative = by_clock().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def forward_fill(column: Column | str) -> Column:
        return last(column, ignorenulls=True).over(cumulative)

    hour_num = col("hour_number")
    intervals = with_hour_number(history).select(
        "coin_key",
        hour_num,
        coalesce(lead(hour_num).over(by_clock()) - 1, hour_num).alias("until"),
        forward_fill("price_usd").alias("price_usd"),
        forward_fill("sentiment_score").alias("sentiment_score"),
        forward_fill(when(col("price_usd").isNotNull(), hour_num)).alias("priced_in"),
    )
    chunk_end = least(col("piece") + (_FILL_HOURS - 1), col("until"))
    return (
        intervals.withColumn(
            "piece", explode(sequence(hour_num, "until", lit(_FILL_HOURS)))
        )
        .withColumn("filled", explode(sequence("piece", chunk_end)))
        .select(
            "coin_key",
            timestamp_seconds(col("filled") * SECONDS_PER_HOUR).alias("hour"),
            (col("filled") == hour_num).alias("observed"),
            "price_usd",
            "sentiment_score",
            (col("filled") - col("priced_in")).cast("int").alias("price_age_hours"),
        )
    )


def lead_lag(history: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Cross-correlate each coin's scores and returns. A positive lag means the score leads."""
    return_entry = struct(
        col("hour_number").alias("at"), col("hourly_return").alias("change")
    )
    window_returns = collect_list(
        when(col("hourly_return").isNotNull(), return_entry)
    ).over(by_clock().rangeBetween(-max_lag_hours, max_lag_hours))
    pairs = (
        hourly_returns(history)
        .withColumn("nearby", window_returns)
        .where(col("sentiment_score").isNotNull())
        .select("coin_key", "hour_number", "sentiment_score", inline("nearby"))
    )
    lag = (col("at") - col("hour_number")).cast("int")
    return pairs.groupBy("coin_key", lag.alias("lag_hours")).agg(
        count("*").alias("pair_count"),
        when(count("*") >= 3, pearson("sentiment_score", "change")).alias(
            "correlation"
        ),
    )


def rolling_correlation(history: DataFrame, window_hours: int = 168) -> DataFrame:
    """Correlate price level and score over a trailing window of ``window_hours`` clock hours.

    Spark recomputes a sliding frame for every row. To avoid that, time is split into window-sized
    periods. Each window is then a suffix of one period plus a prefix of the next, and both can use
    expanding frames. Every row is duplicated one window length later to supply the suffix.
    """
    valid_hours = with_hour_number(history).dropna(
        subset=["price_usd", "sentiment_score"]
    )
    rows = (
        valid_hours.withColumn("shift", explode(lit([0, window_hours])))
        .withColumn("place", col("hour_number") + col("shift"))
        .withColumn("period", floor(col("place") / window_hours))
    )
    period = Window.partitionBy("coin_key", "period")
    is_original = col("shift") == 0

    def get_moments(condition: Column, frame: WindowSpec) -> Moments:
        return Moments.of(
            when(condition, col("price_usd")), "sentiment_score", over=frame
        )

    prefix = get_moments(is_original, period.orderBy("place"))
    suffix = get_moments(
        ~is_original,
        period.orderBy(desc("place")).rangeBetween(Window.unboundedPreceding, -1),
    )
    moments = rows.withColumns(
        {"start": prefix.packed(), "end": suffix.packed()}
    ).where(is_original)
    combined = Moments.unpacked("start").merged(Moments.unpacked("end"))
    return moments.select(
        "coin_key",
        "hour",
        combined.pairs.cast("int").alias("pair_count"),
        combined.correlation().alias("correlation"),
    )


def regimes(history: DataFrame) -> DataFrame:
    """Group each coin's consecutive hours of equal ``mood`` into regimes, with price changes."""
    scored = (
        with_hour_number(history)
        .dropna(subset=["sentiment_score"])
        .withColumn("mood", mood())
    )
    # Gaps and islands: the hour number minus the row number is constant within a regime.
    mood_window = Window.partitionBy("coin_key", "mood").orderBy("hour_number")
    island_id = col("hour_number") - row_number().over(mood_window)
    price_change = relative_change(
        min_by("price_usd", "hour"), max_by("price_usd", "hour")
    )
    islands = (
        scored.withColumn("stretch", island_id)
        .groupBy("coin_key", "mood", "stretch")
        .agg(
            F.min("hour").alias("start_hour"),
            F.max("hour").alias("end_hour"),
            count("*").cast("int").alias("hour_count"),
            mean_score().alias("mean_score"),
            price_change.alias("price_change"),
        )
    )
    return islands.select(
        "coin_key",
        "start_hour",
        "end_hour",
        "mood",
        "hour_count",
        "mean_score",
        "price_change",
    )


def return_regression(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the next hour's return on the current score, per coin."""
    x = col("sentiment_score")
    y = col("next_return")
    pairs = (
        hourly_returns(history)
        .withColumn("next_return", value_at_hour_offset("hourly_return", 1))
        .where(x.isNotNull() & y.isNotNull())
    )
    x_varies = F.min(x) < F.max(x)
    y_is_constant = F.min(y) == F.max(y)
    slope = when(y_is_constant, 0.0).otherwise(try_divide(covar_pop(x, y), var_pop(x)))
    intercept = when(y_is_constant, F.min(y)).otherwise(avg(y) - slope * avg(x))
    regressions = pairs.groupBy("coin_key").agg(
        count("*").alias("pair_count"),
        when(x_varies, slope).alias("slope"),
        when(x_varies, intercept).alias("intercept"),
        F.pow(pearson(x, y), 2).alias("r_squared"),
    )
    return regressions.where(col("pair_count") >= 3)


def smoothed_scores(
    history: DataFrame, half_life_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute an exponential moving average (EMA) of each coin's irregularly spaced scores.

    The recurrence is linear, so it needs no sequential pass over a coin's full history. Each short
    time block is first smoothed independently. A correction for the earlier blocks is then computed
    from one row per block, and decays across the block at the same rate as any score.
    """

    def decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life_seconds)

    score = col("sentiment_score")
    block_window = Window.partitionBy("coin_key", "block").orderBy(*SNAPSHOT_ORDER)
    block_cumulative = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    alpha = 1 - coalesce(decay(F.lag("ts").over(block_window), "ts"), lit(0.0))
    scored = history.where(score.isNotNull()).select("coin_key", *SNAPSHOT_ORDER, score)
    time_blocks = TimeBlocks(
        scored, ["coin_key"], "ts", min(BLOCK_SECONDS, half_life_seconds)
    )
    local_ema = (
        scored.withColumn("block", time_blocks.start)
        # The join below implies this filter. Applying it here lets both sides reuse one shuffle.
        .where(col("block").isNotNull())
        .withColumn("grown", alpha * score / decay("block", "ts"))
        .withColumn(
            "alone", F.sum("grown").over(block_cumulative) * decay("block", "ts")
        )
    )

    # ``added`` is a block's contribution to the EMA at its last row. The decayed sum is rebased
    # to the start of each epoch (``era``), since scaling from one fixed origin would overflow.
    epoch_seconds = _HALF_LIVES_PER_EPOCH * half_life_seconds
    coin_window = Window.partitionBy("coin_key").orderBy("block")
    epoch_window = Window.partitionBy("coin_key", "era").orderBy("block")
    prev_epoch = Window.partitionBy("coin_key").orderBy("era").rangeBetween(-1, -1)
    epoch_decay = decay(timestamp_seconds(col("era") * epoch_seconds), "closed")
    initial_bias = col("opening_score") * decay("closed_before", "closed")
    scaled_total = F.sum("grown").over(epoch_window) + coalesce(
        F.sum("grown").over(prev_epoch) * 0.5**_HALF_LIVES_PER_EPOCH, lit(0.0)
    )
    block_corrections = (
        local_ema.groupBy("coin_key", "block")
        .agg(
            min_by(score, struct(*SNAPSHOT_ORDER)).alias("opening_score"),
            max_by("alone", struct(*SNAPSHOT_ORDER)).alias("alone"),
            F.max("ts").alias("closed"),
        )
        .withColumn("closed_before", F.lag("closed").over(coin_window))
        .withColumn("era", period_number("closed", epoch_seconds))
        .withColumn("added", col("alone") - coalesce(initial_bias, lit(0.0)))
        .withColumn("grown", col("added") / epoch_decay)
        .withColumn("index", scaled_total * epoch_decay)
        .withColumn(
            "correction", F.lag("index").over(coin_window) - col("opening_score")
        )
        .select("coin_key", "block", "closed_before", "correction")
    )
    decayed_correction = coalesce(
        col("correction") * decay("closed_before", "ts"), lit(0.0)
    )
    return local_ema.join(block_corrections, ["coin_key", "block"]).select(
        "coin",
        "current_ts",
        "coin_key",
        "ts",
        score,
        round_score(col("alone") + decayed_correction).alias("smoothed_score"),
    )
