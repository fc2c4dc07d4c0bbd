"""Dashboard metrics and panel data, computed for all coins at once.

A *history* is the output of ``normalize_snapshots``. *Snapshot order* sorts it by timestamp, with
ties broken by the stored key.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    explode,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    struct,
    substring,
    translate,
)

from moodtape import schemas
from moodtape.defaults import FALLBACK_RANGE_DAYS, HIGHLIGHT_COUNT, PREVIEW_ROWS
from moodtape.functions.columns import once
from moodtape.functions.hours import to_utc
from moodtape.functions.numbers import (
    parse_double,
    money_text,
    parse_number,
    score_text,
)
from moodtape.functions.stats import mean_score, pearson
from moodtape.functions.text import capitalized, strip, title_cased
from moodtape.functions.times import (
    SECONDS_PER_HOUR,
    parse_timestamp,
    format_utc_datetime,
    period_start,
)
from moodtape.operators.ordering import Ordering, top_n_per_key

SNAPSHOT_ORDER = ["ts", "coin", "current_ts"]

# Columns that every snapshot store must have.
REQUIRED_COLUMNS = [
    "coin",
    "current_ts",
    "price_usd",
    "sentiment_label",
    "sentiment_score",
]


def display_name() -> Column:
    """Derive a display name from ``coin_key``, e.g. ``shiba_inu`` becomes ``Shiba Inu``."""
    return title_cased(translate("coin_key", "_", " "))


def last_snapshot(*columns: str) -> Column:
    """Aggregate a group to a struct of ``columns`` from its latest row, including null values."""
    return max_by(struct(*columns), struct(*SNAPSHOT_ORDER))


def normalize_snapshots(store: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse stored snapshots, drop invalid timestamps, and add a normalized coin key and name.

    Numbers may be stored as strings. ``ts`` is parsed from ``timestamp`` if that column exists,
    otherwise from ``current_ts``. Extra columns are dropped unless listed in ``keep``.
    """
    schemas.require_columns(store, REQUIRED_COLUMNS, "the snapshot store")
    time_column = schemas.find_first_column(store, ["timestamp", "current_ts"])
    sample_count_dtype = dict(store.dtypes).get("price_sample_count")
    sample_count = col("price_sample_count") if sample_count_dtype else lit(None)
    if sample_count_dtype == "string":
        sample_count = parse_number(sample_count)
    return (
        store.withColumn("ts", once(parse_timestamp(store, time_column)))
        .where(col("ts").isNotNull())
        .withColumn("coin_key", lower(strip("coin")))
        .select(
            "coin",
            "current_ts",
            "coin_key",
            display_name().alias("coin_display"),
            "ts",
            parse_double(store, "price_usd").alias("price_usd"),
            sample_count.try_cast("long").alias("price_sample_count"),
            "sentiment_label",
            parse_double(store, "sentiment_score").alias("sentiment_score"),
            *keep,
        )
    )


def filter_history_between(
    store: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the history in an inclusive range. Reversed bounds are swapped; None is unbounded.

    A predicate on the parsed timestamp cannot be pushed down to the file scan. However, a valid
    timestamp string starts with a date within one day of its UTC date, so a slightly wider
    predicate on the raw string skips most files.
    """
    if start and end:
        start, end = sorted([to_utc(start), to_utc(end)])
    raw_ts = col("current_ts")
    pushdown_filter = lit(True)
    range_filter = lit(True)
    if start:
        pushdown_filter &= raw_ts >= _format_date(start, days_later=-1)
        range_filter &= col("ts") >= to_utc(start)
    if end:
        pushdown_filter &= raw_ts <= f"{_format_date(end, days_later=1)}~"
        range_filter &= col("ts") <= to_utc(end)
    if (
        "timestamp" not in store.columns
        and dict(store.dtypes).get("current_ts") == "string"
    ):
        store = store.where(pushdown_filter)
    return normalize_snapshots(store).where(range_filter)


def _format_date(timestamp: datetime, days_later: int) -> str:
    ordinal = to_utc(timestamp).toordinal() + days_later
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()


def select_range(
    store: DataFrame,
    coin_key: str,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return one coin's snapshots in a range, numbered in order. ``limit`` keeps the latest N."""
    snapshots = filter_history_between(store, start, end).where(
        col("coin_key") == coin_key
    )
    if limit is not None:
        snapshots = get_latest_snapshots(snapshots, limit)
    numbered = Ordering.by_time(snapshots, ["coin_key"], SNAPSHOT_ORDER).position(
        snapshots
    )
    return numbered.select(
        "position", "coin", "current_ts", "ts", *schemas.MEASURES.names
    )


def get_latest_snapshots(history: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` snapshots per coin, with ``rank`` 1 for the most recent."""
    return top_n_per_key(
        history, ["coin_key"], [desc(name) for name in SNAPSHOT_ORDER], count
    )


def coin_time_ranges(history: DataFrame) -> DataFrame:
    """Return the min and max ``ts`` per coin, the only rows the menu and time bounds need."""
    bounds = history.groupBy("coin_key").agg(
        array(F.min("ts"), F.max("ts")).alias("ends")
    )
    return bounds.select("coin_key", explode("ends").alias("ts"))


def time_bounds(history: DataFrame, now: datetime) -> DataFrame:
    """Return the history's time range, or the last ``FALLBACK_RANGE_DAYS`` days if it is empty."""
    fallback_start = to_utc(now) - timedelta(days=FALLBACK_RANGE_DAYS)
    return history.agg(
        coalesce(F.min("ts"), lit(fallback_start)).alias("range_start"),
        coalesce(F.max("ts"), lit(to_utc(now))).alias("range_end"),
    )


def coin_menu(history: DataFrame, coins: DataFrame) -> DataFrame:
    """List the coins that have snapshots, with pinned coins first and the rest sorted by name."""
    bounds = history.groupBy("coin_key").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    coin_lookup = coins.select(
        col("coin").alias("coin_key"), "display_name", "pinned_position"
    )
    entries = bounds.join(coin_lookup, "coin_key", "left").withColumn(
        "coin_display", coalesce("display_name", display_name())
    )
    # An unpartitioned window is safe here because there is only one row per coin.
    menu_window = Window.orderBy(
        asc_nulls_last("pinned_position"), "coin_display", "coin_key"
    )
    full_window = menu_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.select(
        "coin_key",
        "coin_display",
        row_number().over(menu_window).alias("menu_position"),
        F.min("first").over(full_window).alias("range_start"),
        F.max("last").over(full_window).alias("range_end"),
    )


def compute_coin_metrics(history: DataFrame, key: str = "coin_key") -> DataFrame:
    """Compute each coin's latest snapshot, mean score and price-sentiment correlation."""
    metrics = history.groupBy(key).agg(
        F.count("*").alias("snapshot_count"),
        last_snapshot("ts", "price_usd", "price_sample_count", "sentiment_label").alias(
            "latest"
        ),
        mean_score().alias("avg_sentiment"),
        pearson("price_usd", "sentiment_score").alias("correlation"),
    )
    return metrics.select(
        key,
        "snapshot_count",
        col("latest.ts").alias("latest_ts"),
        col("latest.price_usd").alias("latest_price"),
        col("latest.price_sample_count").alias("latest_sample_count"),
        col("latest.sentiment_label").alias("latest_label"),
        "avg_sentiment",
        "correlation",
    )


def headline(history: DataFrame) -> DataFrame:
    """Return ``compute_coin_metrics`` with display names and text for the dashboard header."""
    metrics = compute_coin_metrics(history).drop("latest_label")
    return metrics.select(
        "coin_key",
        display_name().alias("coin_display"),
        *metrics.columns[1:],
        coalesce(money_text("latest_price"), lit("Unavailable")).alias("price_text"),
        coalesce(score_text("correlation"), lit("Insufficient data")).alias(
            "correlation_text"
        ),
    )


def join_menu_metrics(menu: DataFrame, headlines: DataFrame) -> DataFrame:
    """Left-join ``headline`` metrics to the menu. Unmatched coins get a snapshot count of 0."""
    metrics = headlines.drop("coin_display", "price_text", "correlation_text")
    return menu.join(metrics, "coin_key", "left").fillna(0, ["snapshot_count"])


def label_distribution(history: DataFrame) -> DataFrame:
    """Count snapshots per coin and sentiment label, without normalizing the stored labels."""
    labeled = history.where(col("sentiment_label").isNotNull())
    return labeled.groupBy("coin_key", "sentiment_label").agg(
        capitalized("sentiment_label").alias("label_display"),
        F.count("*").alias("snapshot_count"),
    )


def format_report_columns() -> list[Column]:
    """Format a snapshot's timestamp, score, price and label for reports."""
    price = concat(lit("$"), money_text("price_usd"))
    return [
        concat(substring(format_utc_datetime("ts"), 1, 16), lit(" UTC")).alias(
            "time_text"
        ),
        coalesce(score_text("sentiment_score"), lit("n/a")).alias("score_text"),
        coalesce(price, lit("n/a")).alias("price_text"),
        coalesce(capitalized("sentiment_label"), lit("Unknown")).alias("label_text"),
    ]


def highlights(history: DataFrame, count: int = HIGHLIGHT_COUNT) -> DataFrame:
    """Return each coin's highest and lowest scores of any sign. Ties go to the earlier row."""
    score = col("sentiment_score")
    sort_keys = create_map(lit("highest"), -score, lit("lowest"), score)
    candidates = history.where(score.isNotNull()).select(
        "*", explode(sort_keys).alias("side", "merit")
    )
    top_rows = top_n_per_key(
        candidates, ["coin_key", "side"], ["merit", *SNAPSHOT_ORDER], count
    )
    return top_rows.select(
        "coin_key", "side", "rank", "ts", score, "price_usd", *format_report_columns()
    )


def _chart_points(history: DataFrame) -> DataFrame:
    values = create_map(
        lit("price_usd"),
        col("price_usd"),
        lit("sentiment_score"),
        col("sentiment_score"),
    )
    points = history.select(
        "coin_key", *SNAPSHOT_ORDER, explode(values).alias("series", "value")
    )
    return points.where(col("value").isNotNull())


def chart_series(history: DataFrame) -> DataFrame:
    """Return each coin's price and score as numbered points, dropping nulls per series."""
    points = _chart_points(history)
    numbered = Ordering.by_time(
        points, ["coin_key", "series"], SNAPSHOT_ORDER
    ).position(points)
    return numbered.select("coin_key", "series", "position", "ts", "value")


def downsample_series(
    history: DataFrame, period_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Downsample each series to the first, last, min and max point per period for line charts."""
    value = col("value")
    sort_key = struct(*SNAPSHOT_ORDER)
    return (
        _chart_points(history)
        .groupBy(
            "coin_key",
            "series",
            period_start("ts", period_seconds).alias("period_start"),
        )
        .agg(
            F.count("*").alias("point_count"),
            min_by(value, sort_key).alias("first_value"),
            max_by(value, sort_key).alias("last_value"),
            F.min(value).alias("min_value"),
            min_by("ts", struct(value, "ts")).alias("min_ts"),
            F.max(value).alias("max_value"),
            min_by("ts", struct(-value, "ts")).alias("max_ts"),
        )
    )


def recent_rows(history: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest ``count`` snapshots per coin, numbered in chronological order."""
    oldest_first = Window.partitionBy("coin_key").orderBy(desc("rank"))
    return get_latest_snapshots(history, count).select(
        "coin_key",
        row_number().over(oldest_first).alias("position"),
        "coin",
        "ts",
        *schemas.MEASURES.names,
    )
