"""Sentiment scoring for posts.

A *scorer* is any function that adds ``sentiment_label`` and ``sentiment_score``, from -1 to 1, to
a DataFrame of posts. Every job takes one, so lexicon and model scorers are interchangeable.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    pandas_udf,
    size,
    try_divide,
    when,
)

from moodtape.defaults import MAX_SCORED_CHARS
from moodtape.functions.columns import once
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.text import is_blank, truncate_text, words
from moodtape.operators.word_lookup import MAX_INLINE_ENTRIES, WordLookup
from moodtape.tasks import share_package

Scorer = Callable[[DataFrame], DataFrame]
Classifier = Callable[[list[str]], Iterable[tuple[str, float]]]


def lexicon_scorer(
    lexicon: DataFrame,
    text_column: str = "text",
    max_chars: int | None = MAX_SCORED_CHARS,
    inline_entries: int = MAX_INLINE_ENTRIES,
) -> Scorer:
    """Build a scorer that counts positive and negative words from a ``(word, weight)`` lexicon.

    The score is ``(positive - negative) / (positive + negative)``, or 0 if no words match. Its sign
    determines the label. The two counts are added as ``positive_words`` and ``negative_words``.
    """
    polar = lexicon.where(col("word").isNotNull() & (finite_or_null("weight") != 0))
    lookup = WordLookup(
        polar.select("word", (col("weight") > 0).alias("entry")), inline_entries
    )

    def score_posts(posts: DataFrame) -> DataFrame:
        positive = col("positive_words")
        negative = col("negative_words")
        label = when(positive > negative, "positive").when(
            positive < negative, "negative"
        )
        polarity = try_divide(positive - negative, positive + negative)
        count_columns = {
            "positive_words": size(array_remove("_signs", False)),
            "negative_words": size(array_remove("_signs", True)),
        }
        score_columns = {
            "sentiment_label": label.otherwise("neutral"),
            "sentiment_score": coalesce(polarity, lit(0.0)),
        }
        return (
            lookup.attach(posts, words(truncate_text(text_column, max_chars)), "_signs")
            .withColumn("_signs", once("_signs"))
            .withColumns(count_columns)
            .withColumns(score_columns)
            .drop("_signs")
        )

    return score_posts


def to_score_columns(label: Column, confidence: Column) -> dict[str, Column]:
    """Convert a prediction to score columns. A null label is neutral; unknown labels score 0."""
    label = coalesce(lower(label), lit("neutral"))
    score = when(label == "positive", confidence).when(label == "negative", -confidence)
    return {"sentiment_label": label, "sentiment_score": score.otherwise(0.0)}


def model_scorer(
    load_model: Callable[[], Classifier],
    text_column: str = "text",
    max_chars: int | None = MAX_SCORED_CHARS,
    batch_size: int = 256,
) -> Scorer:
    """Build a scorer from a classifier that maps a list of texts to ``(label, confidence)`` pairs.

    ``load_model`` runs once per task. Blank texts are skipped, and texts are deduplicated within
    each Arrow batch before inference, since polling returns the same posts repeatedly.
    """

    @pandas_udf("label string, confidence double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            unique_texts = texts.dropna().drop_duplicates().tolist()
            results = {None: (None, 0.0)}
            for start in range(0, len(unique_texts), batch_size):
                model_batch = unique_texts[start : start + batch_size]
                results.update(zip(model_batch, model(model_batch), strict=True))
            yield pd.DataFrame(
                [results[text] for text in texts], columns=["label", "confidence"]
            )

    def score_posts(posts: DataFrame) -> DataFrame:
        share_package(posts.sparkSession)
        model_input = when(
            ~is_blank(text_column), truncate_text(text_column, max_chars)
        )
        predictions = posts.withColumn("_answer", once(classify(model_input)))
        score_columns = to_score_columns(
            col("_answer.label"), col("_answer.confidence")
        )
        return predictions.withColumns(score_columns).drop("_answer")

    return score_posts
