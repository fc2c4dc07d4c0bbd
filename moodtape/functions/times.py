"""Expressions for parsing, truncating and formatting UTC timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import NumericType, TimestampType

from moodtape.functions.columns import ColumnLike, to_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_START_OF_YEAR_10000 = 253_402_300_800
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: ColumnLike) -> Column:
    """Parse a full ISO datetime, assuming UTC if it has no offset. Invalid input returns null."""
    text = to_column(text)
    with_zone = when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return coalesce(
        with_zone.try_cast("timestamp"), _parse_large_offset_timestamp(text)
    )


def _parse_large_offset_timestamp(text: Column) -> Column:
    """Parse timestamps with offsets from 18:00 to 23:59. Spark's cast only supports up to 18:00."""
    local_datetime = regexp_extract(
        text, rf"({_DATETIME_PATTERN})[+-](1[89]|2[0-3]):[0-5]\d\z", 1
    )
    unadjusted_ts = concat(local_datetime, lit("Z")).try_cast("timestamp")
    return unadjusted_ts - substring(text, -6, 6).try_cast("interval hour to minute")


def from_epoch(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, rounded to microseconds; null outside 1970 to 9999."""
    seconds = to_column(seconds).try_cast("double")
    whole_seconds = floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("long")
    return when(
        (seconds >= 0) & (seconds < _START_OF_YEAR_10000), timestamp_micros(micros)
    )


def parse_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a column of timestamps, epoch seconds or ISO strings to a timestamp column."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return col(col_name)
    if isinstance(data_type, NumericType):
        return from_epoch(col_name)
    return parse_time(col(col_name).cast("string"))


def period_number(ts: ColumnLike, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: ColumnLike, seconds: int) -> Column:
    return timestamp_seconds(period_number(ts, seconds) * seconds)


def truncate_to_hour(ts: ColumnLike) -> Column:
    return period_start(ts, SECONDS_PER_HOUR)


def to_utc_date(ts: ColumnLike) -> Column:
    return date_from_unix_date(period_number(ts, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_utc_datetime(ts: ColumnLike) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    utc_ntz = timestamp_add("SECOND", unix_seconds(ts), expr(_EPOCH_NTZ_SQL))
    return utc_ntz.cast("string")


def _format_fractional_seconds(ts: ColumnLike) -> Column:
    return concat(
        lit("."), lpad(pmod(unix_micros(ts), MICROS_PER_SECOND).cast("string"), 6, "0")
    )


def format_iso_timestamp(ts: ColumnLike) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS+00:00`` for the feeds, with microseconds only if nonzero."""
    fraction = replace(_format_fractional_seconds(ts), lit(".000000"))
    return concat(translate(format_utc_datetime(ts), " ", "T"), fraction, lit("+00:00"))


def format_snapshot_timestamp(ts: ColumnLike) -> Column:
    """The snapshot store's time format: ``YYYY-MM-DDTHH:MM:SS.ffffff``, without an offset."""
    return concat(
        translate(format_utc_datetime(ts), " ", "T"), _format_fractional_seconds(ts)
    )
