"""Helpers for lists of UTC hours, the jobs' unit of work. List size is bounded by the time range."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from moodtape.functions.times import SECONDS_PER_HOUR, period_number

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ONE_HOUR = timedelta(hours=1)

PLAIN_PATH_FORMAT = "{0.year:04}/{0.month:02}/{0.day:02}/{0.hour:02}"
PARTITION_PATH_FORMAT = (
    "year={0.year:04}/month={0.month:02}/day={0.day:02}/hour={0.hour:02}"
)

_MAX_PUSHDOWN_RANGES = 24


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def _number(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // ONE_HOUR


def hour_range(
    start_time: datetime, end_time: datetime | None = None
) -> list[datetime]:
    """Return the hours from ``start_time`` to ``end_time`` inclusive, truncating both to the hour."""
    start = _number(start_time)
    end = _number(end_time or start_time)
    if end < start:
        raise ValueError(
            f"the last hour, {end_time}, is before the first, {start_time}"
        )
    return [EPOCH + epoch_hour * ONE_HOUR for epoch_hour in range(start, end + 1)]


def collect_distinct_hours(
    df: DataFrame, time_col: str = "ingest_hour"
) -> list[datetime]:
    """Collect the distinct hours in ``time_col`` as a sorted list."""
    hours_df = (
        df.select(period_number(time_col, SECONDS_PER_HOUR).alias("number"))
        .dropna()
        .distinct()
    )
    return sorted(EPOCH + row.number * ONE_HOUR for row in hours_df.collect())


def in_hours(time_col: str, hours: Iterable[datetime]) -> Column:
    """Build a filter for the given hours, using ranges to allow Parquet predicate pushdown."""
    epoch_hours = {_number(hour) for hour in hours}
    starts = sorted(hour for hour in epoch_hours if hour - 1 not in epoch_hours)
    ends = sorted(hour + 1 for hour in epoch_hours if hour + 1 not in epoch_hours)

    def in_range(start: int, end: int) -> Column:
        return (col(time_col) >= EPOCH + start * ONE_HOUR) & (
            col(time_col) < EPOCH + end * ONE_HOUR
        )

    if len(starts) > _MAX_PUSHDOWN_RANGES:
        return in_range(starts[0], ends[-1]) & period_number(
            time_col, SECONDS_PER_HOUR
        ).isin(sorted(epoch_hours))
    return reduce(or_, map(in_range, starts, ends), lit(False))


def build_hours_glob(hours: Iterable[datetime], path_format: str) -> str:
    """Build a glob for the hourly directories, collapsing each complete day to its day directory."""
    distinct_hours = {EPOCH + _number(hour) * ONE_HOUR for hour in hours}
    hours_per_day = Counter(hour.date() for hour in distinct_hours)
    paths = {
        (
            path_format.format(hour).rsplit("/", 1)[0]
            if hours_per_day[hour.date()] == 24
            else path_format.format(hour)
        )
        for hour in distinct_hours
    }
    return "{" + ",".join(sorted(paths) or ["no-hours"]) + "}"
