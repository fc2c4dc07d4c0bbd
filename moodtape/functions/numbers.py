"""Number parsing and formatting. NaN and infinities are treated as missing values, like null."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number, lit, replace, when
from pyspark.sql.types import NumericType

from moodtape.functions.columns import ColumnLike, to_column

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def finite_or_null(value: ColumnLike) -> Column:
    """Return the value if it is finite, else null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, to_column(value))


def parse_number(text: ColumnLike) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for any other text."""
    text = to_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_double(df: DataFrame, col_name: str) -> Column:
    """Convert a numeric or string column to a finite double, or null."""
    if isinstance(df.schema[col_name].dataType, NumericType):
        return finite_or_null(col(col_name).cast("double"))
    return parse_number(col(col_name).cast("string"))


def relative_change(before: ColumnLike, after: ColumnLike) -> Column:
    """Return ``after / before - 1`` if both prices are positive, else null."""
    before = to_column(before)
    after = to_column(after)
    return when((before > 0) & (after > 0), after / before - 1)


def money_text(value: ColumnLike) -> Column:
    """Format with two decimals and thousands separators, rounding the exact double half to even."""
    return format_number(value, 2)


def score_text(value: ColumnLike) -> Column:
    """Format with two decimals like ``money_text``, but without thousands separators."""
    return replace(money_text(value), lit(","))
