"""A sentiment model trained on human-labeled posts. Unlike a lexicon, it can learn slang."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lower, when

from moodtape.defaults import MAX_SCORED_CHARS
from moodtape.functions.hours import to_utc
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.text import SPACE, is_blank, truncate_text, matches
from moodtape.models.text_classifier import TextClassifier
from moodtape.operators.discussion import confusion_table, with_true_label
from moodtape.operators.scoring import Scorer, to_score_columns
from moodtape.workspace import run_concurrently, store

# Match a word with any negation directly before it, so "not good" and "good" are distinct tokens.
_TOKEN = rf"(?:(?:not|no|never){SPACE})?\p{{L}}+"


def _tokens(max_chars: int | None) -> Column:
    return matches(lower(truncate_text("text", max_chars)), _TOKEN)


def _filter_trainable_posts(labeled: DataFrame) -> DataFrame:
    return with_true_label(labeled).where(~is_blank("text"))


def train_sentiment_model(
    labeled: DataFrame, model_path: str, max_chars: int | None = MAX_SCORED_CHARS
) -> TextClassifier:
    """Train on posts with non-blank text and one of the three labels, and save the model."""
    model = TextClassifier.train(
        _filter_trainable_posts(labeled), _tokens(max_chars), "true_label"
    )
    model.save(model_path)
    return model


def learned_scorer(
    model: TextClassifier, max_chars: int | None = MAX_SCORED_CHARS
) -> Scorer:
    """Build a scorer that returns the model's confidence signed by label, or 0 for blank text."""

    def score(posts: DataFrame) -> DataFrame:
        predictions = model.predict(posts, _tokens(max_chars), "_label")
        score_cols = to_score_columns(
            when(~is_blank("text"), col("_label")), col("confidence")
        )
        return predictions.withColumns(score_cols).drop("_label", "confidence")

    return score


def train_and_test(
    labeled: DataFrame,
    cut_off: datetime,
    output_root: str,
    max_chars: int | None = MAX_SCORED_CHARS,
) -> DataFrame:
    """Train on the posts created before the cut-off, and predict the later ones.

    Writes ``model``, ``predictions``, ``accuracy`` and ``confusion`` to a new output root.
    """
    is_train = finite_or_null("created_utc") < to_utc(cut_off).timestamp()
    model = train_sentiment_model(
        labeled.where(is_train), f"{output_root}/model", max_chars
    )
    if model.is_trained:
        # Reload the saved model to evaluate exactly what downstream jobs will use.
        model = TextClassifier.load(f"{output_root}/model")
    test_df = _filter_trainable_posts(labeled.where(~is_train))
    scored = model.predict(test_df, _tokens(max_chars), "predicted_label")
    predictions = store(
        scored.select("id", "true_label", "predicted_label", "confidence"),
        output_root,
        "predictions",
    )
    is_correct = col("predicted_label") == col("true_label")
    accuracy = predictions.agg(
        count("*").alias("test_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
    run_concurrently(
        labeled.sparkSession,
        lambda: store(accuracy, output_root, "accuracy"),
        lambda: store(confusion_table(predictions), output_root, "confusion"),
    )
    return predictions
