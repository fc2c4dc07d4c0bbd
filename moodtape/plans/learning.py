"""Queries that train and save a model on earlier rows, then apply it to later rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from moodtape.functions.stats import mean_score, mood
from moodtape.functions.text import is_blank
from moodtape.models import sentiment, topics
from moodtape.models.coin_guess import suggest_coins
from moodtape.models.price_direction import predict_direction
from moodtape.models.upvote_forecast import forecast_upvotes
from moodtape.operators.observations import with_ingest_hour
from moodtape.plans.inputs import Inputs
from moodtape.workspace import create_temp_folder


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Train a sentiment model on hand-labelled posts and evaluate it on later posts."""
    labeled_posts = Inputs(spark, data_dir).spread("labeled_posts")
    return sentiment.train_and_test(
        labeled_posts, cut_off, create_temp_folder(spark, "sentiment-model")
    )


def learned_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by coin and hour using a model trained on all labelled posts."""
    inputs = Inputs(spark, data_dir)
    model_path = f"{create_temp_folder(spark, 'sentiment-model')}/model"
    model = sentiment.train_sentiment_model(inputs.spread("labeled_posts"), model_path)
    tagged = inputs.tagger().tagged(with_ingest_hour(inputs.spread("posts")))
    scored = tagged.transform(sentiment.learned_scorer(model))
    hourly_stats = scored.groupBy("coin", "ingest_hour").agg(
        count("*").alias("observation_count"),
        count_if(is_blank("text")).alias("blank_count"),
        mean_score().alias("sentiment_score"),
    )
    return hourly_stats.withColumn("sentiment_label", mood())


def predict_price_direction(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 12, 20)
) -> DataFrame:
    """Predict from sentiment and returns whether a coin's price will rise in the next hour."""
    history = Inputs(spark, data_dir).history()
    return predict_direction(
        history, cut_off, create_temp_folder(spark, "direction-model")
    )


def predict_post_upvotes(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 12, 31, 12)
) -> DataFrame:
    """Predict a post's upvote count at its last poll from its first observation."""
    posts = Inputs(spark, data_dir).table("posts")
    return forecast_upvotes(posts, cut_off, create_temp_folder(spark, "upvote-model"))


def infer_coin_for_untagged(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 12, 31, 12)
) -> DataFrame:
    """Infer a coin for posts that alias matching leaves untagged, using each coin's vocabulary."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "coin-model")
    return suggest_coins(
        inputs.table("posts"), inputs.table("coins"), cut_off, output_dir
    )


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post topics with their top terms, volume and sentiment per coin and day."""
    inputs = Inputs(spark, data_dir)
    model_path = f"{create_temp_folder(spark, 'topic-model')}/model"
    posts = inputs.table("posts")
    coins = inputs.table("coins")
    lexicon = inputs.table("lexicon")
    return topics.discussion_topics(posts, coins, lexicon, model_path)
