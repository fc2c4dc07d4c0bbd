"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DataType

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def null(data_type: DataType | str) -> Column:
    return lit(None).cast(data_type)


def once(expression: ColumnLike) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter that uses it. A
    generator prevents this while still allowing predicate pushdown on the other columns.
    """
    return explode(array(expression))
