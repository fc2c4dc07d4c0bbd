"""Matching each row's words against a lookup table."""

import json
import zlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    sha2,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from moodtape.functions.columns import once
from moodtape.operators.joins import join_lookup

MAX_INLINE_ENTRIES = 10_000

_WORDS_PER_BUCKET = 4


class WordLookup:
    """A lookup table of ``(word, entry)`` rows. A word may have several entries.

    A table of up to ``inline_entries`` rows is inlined into the query plan, so a lookup is a hash
    probe with no shuffle. Larger tables fall back to a join, which gives the same result.
    """

    def __init__(self, entries: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        self._entries = entries
        self._kind = ArrayType(entries.schema["entry"].dataType)
        head = entries.select(to_json(struct("word", "entry"))).take(inline_entries + 1)
        can_inline = len(head) <= inline_entries
        self._inline = (
            self._as_expression([json.loads(r[0]) for r in head])
            if can_inline
            else None
        )

    def attach(self, df: DataFrame, words: Column, output_column: str) -> DataFrame:
        """Add ``output_column``: an unordered array of entries for each occurrence in ``words``."""
        df = df.withColumn("_words", words)
        if self._inline is None:
            df, matches = self._joined(df), col("_found")
        else:
            matches = self._inline
        return df.withColumn(output_column, coalesce(matches, array())).drop(
            "_words", "_found"
        )

    def _as_expression(self, entries: list[dict]) -> Column:
        by_word = defaultdict(list)
        for item in entries:
            by_word[item["word"]].append(item["entry"])
        # Spark map lookups are linear scans, so hash the words into many small buckets.
        buckets = [{} for _ in range(len(by_word) // _WORDS_PER_BUCKET + 1)]
        for word, word_entries in by_word.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = word_entries
        bucket_type = MapType(StringType(), self._kind)
        hash_table = from_json(lit(json.dumps(buckets)), ArrayType(bucket_type))

        def get_entries(word: Column) -> Column:
            return hash_table[(crc32(word) % len(buckets)).cast("int")][word]

        # Use a single SQL string, since building the list from Python costs one JVM call per word.
        in_list = ", ".join(map(_sql_string_literal, by_word)) or "NULL"
        known_words = expr(f"filter(_words, word -> word IN ({in_list}))")
        return flatten(transform(known_words, get_entries))

    def _joined(self, df: DataFrame) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "a dictionary this large is joined: look words up in foreachBatch"
            )
        df = df.withColumn("_digest", sha2(to_json("_words"), 256))
        occurrences = (
            df.select("_digest", "_words")
            .dropDuplicates(["_digest"])
            .select("_digest", explode("_words").alias("word"))
        )
        by_word = self._entries.groupBy("word").agg(
            collect_list("entry").alias("entries")
        )
        by_digest = (
            join_lookup(occurrences, by_word, ["word"])
            .groupBy("_digest")
            .agg(flatten(collect_list("entries")).alias("_found"))
        )
        return join_lookup(df, by_digest, ["_digest"], "left").drop("_digest")


def remove_words(
    df: DataFrame, words: Column, stopwords: DataFrame, output_column: str
) -> DataFrame:
    """Add the array ``output_column``: ``words`` excluding any ``word`` listed in ``stopwords``."""
    lookup = WordLookup(stopwords.select("word", col("word").alias("entry")))
    matched = lookup.attach(
        df.withColumn(output_column, words), col(output_column), "_unwanted"
    )
    filtered_words = F.filter(
        output_column, lambda word: ~array_contains("_unwanted", word)
    )
    matched = matched.withColumn("_unwanted", once(array_distinct("_unwanted")))
    return matched.withColumn(output_column, filtered_words).drop("_unwanted")


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping anything that could be parsed as syntax."""
    escaped = (
        c if c.isalnum() or not c.isascii() else f"\\u{ord(c):04x}" for c in text
    )
    return f"'{''.join(escaped)}'"
