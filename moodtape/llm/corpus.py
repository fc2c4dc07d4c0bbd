"""Corpus table schemas and helpers shared by all corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from moodtape import workspace
from moodtape.functions.columns import ColumnLike
from moodtape.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def whole_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def extract_words(text: ColumnLike) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: ColumnLike) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*extra_columns: ColumnLike) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return struct(
        document_id(), xxhash64(*extra_columns, whole_text()).alias("content")
    ).alias("key")


def row_as_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda computed: func(computed))[0]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and delete its shuffle files to free disk."""
    with freeing_shuffles(df.sparkSession):
        return workspace.materialize(df)
