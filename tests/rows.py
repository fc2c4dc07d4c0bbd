"""Test helpers for building small DataFrames and comparing results."""

import itertools
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from moodtape import schemas

WEIGHTS = {"good": 1.0, "great": 2.0, "bad": -1.0, "naïve": -0.5, "flat": 0.0}
LEXICON = [{"word": word, "weight": weight} for word, weight in WEIGHTS.items()]

_file_numbers = itertools.count()


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2025-11-25 if only a time is given."""
    iso_text = text if "-" in text else f"2025-11-25 {text}"
    return datetime.fromisoformat(iso_text).replace(tzinfo=timezone.utc)


def _with_ingest_metadata(source: str, time: str, fields: dict) -> dict:
    ingest_ts = at(time)
    return {
        "object_key": f"raw/{source}/{ingest_ts:%Y/%m/%d/%H}/{next(_file_numbers):06}.json.gz",
        "ingest_ts": ingest_ts,
        "arrived_at": ingest_ts + timedelta(seconds=2),
        "timestamp": ingest_ts.isoformat(),
        **fields,
    }


def post(time: str, id: str | None = "p", text: str | None = "", **fields) -> dict:
    defaults = {
        "id": id,
        "text": text,
        "title": "thread",
        "subreddit": "Bitcoin",
        "upvotes": 1,
    }
    return _with_ingest_metadata("reddit/cryptocurrency", time, defaults | fields)


def tick(
    time: str, price: float | None, coin: str | None = "bitcoin", **fields
) -> dict:
    return _with_ingest_metadata(
        f"coingecko/{coin}", time, {"coin": coin, "price_usd": price, **fields}
    )


def snapshot(
    time: str, price=None, score=None, coin: str = "bitcoin", **fields
) -> dict:
    metrics = {"price_usd": price, "sentiment_score": score}
    serialized = {
        name: None if value is None else str(value) for name, value in metrics.items()
    }
    current_ts = at(time).replace(tzinfo=None).isoformat()
    return {"coin": coin, "current_ts": current_ts, **serialized, **fields}


def arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    spark_schema = schemas.TABLES.get(schema) or DataType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(spark_schema, rows), spark_schema)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    values = [repr(value) if isinstance(value, tuple) else value for value in row]
    rounded = [
        float(f"{value:.6g}") if isinstance(value, float) else value for value in values
    ]
    return tuple((value is not None, value) for value in rounded)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting DataFrame columns."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, tuple) and isinstance(expected, tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, (float, int)):
        # Means rounded to nine decimal places may differ by one in the last digit.
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1.01e-9)
    return found == expected


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    actual = result if isinstance(result, list) else collect_sorted_rows(result)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"the first pairs of found and expected rows that differ: {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, not {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _kinds(result: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in result.schema]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _kinds(actual) == _kinds(expected)
    assert_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
