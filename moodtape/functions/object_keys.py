"""Helpers for landing zone object keys: ``raw/<source>/YYYY/MM/DD/HH/<file>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
)

from moodtape import schemas
from moodtape.defaults import RAW_PREFIX
from moodtape.functions.columns import ColumnLike, to_column
from moodtape.functions.times import format_utc_datetime

_HOUR_AND_FILE_PATTERN = r"(?!0000)(\d{4})/(\d\d)/(\d\d)/(\d\d)/[^/]*\z"


def hour_path(time_col: ColumnLike) -> Column:
    """Format the UTC hour of ``time_col`` as ``YYYY/MM/DD/HH``."""
    return translate(substring(format_utc_datetime(time_col), 1, 13), "- ", "//")


def hour_partition_columns(time_col: ColumnLike) -> dict[str, Column]:
    """Return zero-padded ``year``, ``month``, ``day`` and ``hour`` partition columns."""
    parts = split(hour_path(time_col), "/")
    return {
        name: parts[index] for index, name in enumerate(schemas.HOUR_PARTITIONS.names)
    }


def parse_key_hour(key: ColumnLike) -> Column:
    """Parse the hour from a key's last four directories; return null if it is invalid."""
    suffix = substring_index(key, "/", -5)
    # A non-matching suffix leaves the capture groups empty, so the cast returns null.
    iso_timestamp = regexp_replace(
        suffix, rf"(?s)\A(?:{_HOUR_AND_FILE_PATTERN}|.*)", "$1-$2-$3T$4:00:00Z"
    )
    return iso_timestamp.try_cast("timestamp")


def parse_key_source(key: ColumnLike) -> Column:
    """Extract the source path between the raw prefix and the hour, or null for a non-matching key."""
    source = regexp_extract(
        key, rf"(?s)\A{RAW_PREFIX}/(.+)/{_HOUR_AND_FILE_PATTERN}", 1
    )
    return nullif(source, lit(""))


def has_source_prefix(key: ColumnLike, source: str) -> Column:
    """Check whether a key is under the source's prefix, at any depth."""
    return to_column(key).startswith(f"{RAW_PREFIX}/{source}/")
