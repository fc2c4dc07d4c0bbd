"""A small classifier for ``model_scorer``: logistic regression with predefined word weights."""

import math
from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from moodtape import files, tasks, workspace
from moodtape.functions.numbers import finite_or_null
from moodtape.operators.scoring import Classifier


def word_weight_classifier(lexicon: DataFrame) -> Callable[[], Classifier]:
    """Return a loader for a model that sums a text's word weights from a ``(word, weight)`` table.

    The sign of the sum determines the label, and the sigmoid of its magnitude is the confidence.
    The table is written to shared storage so that each task can read it.
    """
    spark = lexicon.sparkSession
    model_dir = files.qualify_path(spark, workspace.create_temp_folder(spark, "model"))
    valid_weights = lexicon.select(
        "word", finite_or_null("weight").alias("weight")
    ).dropna()
    workspace.store(valid_weights, model_dir, "weights")

    def load_classifier() -> Classifier:
        filesystem, path = tasks.resolve_arrow_path(f"{model_dir}/weights")
        weights = dict(
            zip(*pq.read_table(path, filesystem=filesystem).to_pydict().values())
        )
        translation_table: dict[int, str] = {}

        def classify_text(text: str) -> tuple[str, float]:
            words = text.translate(translation_table).lower().split()
            total = math.fsum(weights[word] for word in words if word in weights)
            label = "POSITIVE" if total > 0 else "NEGATIVE" if total < 0 else "NEUTRAL"
            return label, 1 / (1 + math.exp(-abs(total)))

        def classify_batch(texts: list[str]) -> list[tuple[str, float]]:
            translation_table.update(
                {ord(c): c if c.isalpha() else " " for c in set("".join(texts))}
            )
            return [classify_text(text) for text in texts]

        return classify_batch

    return load_classifier
