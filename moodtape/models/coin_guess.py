"""Predict a coin for untagged posts from the vocabulary of tagged posts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, count

from moodtape.functions.hours import to_utc
from moodtape.functions.text import full_text, words
from moodtape.models.text_classifier import TextClassifier
from moodtape.operators.observations import latest_observations
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger, coin_words
from moodtape.operators.word_lookup import remove_words
from moodtape.workspace import materialize, store


def suggest_coins(
    posts: DataFrame, coins: DataFrame, cut_off: datetime, output_root: str
) -> DataFrame:
    """Train on tagged posts ingested before the cut-off, and predict a coin for all other posts.

    The features exclude the subreddit and all words in coin names and aliases, so accuracy on the
    later tagged posts estimates accuracy on the untagged ones. Writes ``model``, ``predictions``
    and ``accuracy`` to a new output root.
    """
    tagged = CoinTagger(coins).tag(
        latest_observations(posts, *TAGGED_COLUMNS, "ingest_ts")
    )
    is_example = col("coin").isNotNull() & (col("ingest_ts") < to_utc(cut_off))
    distinct_words = array_distinct(words(full_text()))
    tokenized = remove_words(tagged, distinct_words, coin_words(coins), "clues")
    rule_coin = col("coin").alias("rule_coin")
    masked = materialize(
        tokenized.select("id", rule_coin, "clues", is_example.alias("is_example"))
    )
    tokens = col("clues")
    model = TextClassifier.train(
        masked.where("is_example"), tokens, "rule_coin", kind="complement"
    )
    model.save(f"{output_root}/model")
    scored = model.predict(masked.where(~col("is_example")), tokens, "predicted_coin")
    predictions = store(scored.drop("clues", "is_example"), output_root, "predictions")
    is_correct = col("predicted_coin") == col("rule_coin")
    accuracy = predictions.agg(
        count("rule_coin").alias("test_rows"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
    store(accuracy, output_root, "accuracy")
    return predictions
