"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from moodtape.functions.columns import once
from moodtape.llm.corpus import (
    WORD_PATTERN,
    row_key,
    materialize,
    bind_once,
    row_as_struct,
    whole_text,
    word_count,
    extract_words,
)
from moodtape.operators.joins import join_lookup
from moodtape.sources.layout import repartition_if_small

# The characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, boilerplate detection and minimum remaining content.

    A line is boilerplate for a host when it appears in more than ``max_line_documents`` of the
    host's distinct documents and in more than ``max_line_share`` of them. The first threshold
    protects small hosts, and the second protects popular quotations on large hosts.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_percent_left: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return quality metrics and a filter decision for each row of ``docs``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line of the text;
    - ``n_repeat_words``: words covered by n-grams that occur more than once in the text;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: the text passes the base checks and has enough words after boilerplate removal;
    - ``removed_lines`` (zero-based indices) and ``n_words_left``.

    Boilerplate detection lowercases lines and collapses each run of whitespace and digits to one
    space. Exact duplicates count as one document, so copying a text does not make it boilerplate.

    Null text is treated as empty and fails. Null hosts are grouped as one host. Duplicate rows and
    null ids are evaluated like any others. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    return _compute_quality_results(docs, rules, host).drop("row", "text")


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns and without boilerplate."""
    passed_docs = (
        _compute_quality_results(docs, rules, host)
        .where("kept")
        .withColumn("lines", once(_split_lines("text")))
    )
    retained_indices = array_except(_index_range(size("lines")), "removed_lines")
    text = array_join(transform(retained_indices, lambda i: col("lines")[i]), "\n")
    return passed_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _compute_quality_results(
    docs: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    df = repartition_if_small(docs)
    boilerplate = _find_boilerplate(df, rules, host)
    metrics = _with_quality_metrics(
        df.select(row_as_struct(), row_key(host), whole_text()), rules.repeat_window
    )

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    n_words_left = n_words - coalesce("n_removed_words", lit(0))
    too_few_left = (n_words_left < rules.min_words) | (
        100 * n_words_left < rules.min_percent_left * n_words
    )
    return metrics.join(boilerplate, "key", "left").select(
        "key.doc_id",
        *metrics.drop("key").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_left).alias("kept"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_words_left.alias("n_words_left"),
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    """Return the boilerplate line indices and word count for each ``key`` that has boilerplate.

    Only hashes are shuffled, not text. Both counts are partially aggregated before the shuffle,
    and lines frequent enough to cause skew are salted in the join.
    """
    host_hash = xxhash64(host).alias("host")
    exploded = docs.select(
        row_key(host), host_hash, posexplode(_split_lines(whole_text()))
    )
    normalised = trim(regexp_replace(lower("col"), r"[\s\d]{2,}|[\x09-\x0D\d]", " "))
    lines = materialize(
        exploded.where(_has_word(col("col"))).select(
            "key",
            "host",
            xxhash64(normalised).alias("line"),
            col("pos").alias("place"),
            word_count("col").alias("n_words"),
        )
    )
    doc_count = count_distinct("key.content")
    candidates = materialize(
        lines.groupBy("host", "line")
        .agg(doc_count.alias("with_line"))
        .where(col("with_line") > rules.max_line_documents)
    )
    frequent_lines = (
        join_lookup(
            candidates, lines.groupBy("host").agg(doc_count.alias("on_host")), ["host"]
        )
        .where(col("with_line") > rules.max_line_share * col("on_host"))
        .select("host", "line")
    )
    boilerplate = join_lookup(lines, frequent_lines, ["host", "line"]).select(
        "key", "place", "n_words"
    )
    return (
        boilerplate.distinct()
        .groupBy("key")
        .agg(
            sort_array(collect_list("place")).alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )


def _with_quality_metrics(df: DataFrame, ngram_size: int) -> DataFrame:
    words, lines = col("words"), col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(SYMBOLS)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, ngram_size),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    return (
        df.withColumn("words", extract_words("text"))
        .withColumn("lines", F.filter(_split_lines("text"), _has_word))
        .select(*df.columns, once(metrics_struct).alias("figures"))
        .select(*df.columns, "figures.*")
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Short-circuits to 0 when all n-gram hashes are distinct. Otherwise, sorts the n-grams
    themselves so that duplicates are adjacent.
    """
    ngram_count = size(words) - (ngram_size - 1)

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        return transform(
            _index_range(ngram_count),
            lambda i: func(F.slice(words, i + 1, ngram_size), i),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(lit(ngram_size), start - get(starts, i - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = map_ngrams(lambda ngram, _: xxhash64(ngram))
    ngrams = map_ngrams(
        lambda ngram, i: struct(concat_ws(" ", ngram).alias("words"), i.alias("start"))
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)
