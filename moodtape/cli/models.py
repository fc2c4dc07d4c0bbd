"""Commands that train, save and evaluate models using a time-based train/test split."""

from argparse import Namespace

from pyspark.sql import SparkSession

from moodtape import workspace
from moodtape.cli.arguments import (
    COINS,
    POSTS,
    STORE,
    argument,
    load_coins,
    command,
    time_argument,
)
from moodtape.models.coin_guess import suggest_coins
from moodtape.models.price_direction import predict_direction
from moodtape.models.sentiment import train_and_test
from moodtape.models.topics import TOPIC_COUNT, discussion_topics
from moodtape.models.upvote_forecast import forecast_upvotes
from moodtape.operators.dashboard import normalize_snapshots
from moodtape.sources.snapshots import read_snapshots

MODEL_ROOT = argument("output_root", "a new folder for the model and its results")
CUTOFF = time_argument(
    "cut_off", "train on what is before this time, and test on the rest"
)


@command(
    argument("labeled_posts", "table of posts with a reader's verdict"),
    MODEL_ROOT,
    CUTOFF,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment model that other commands can use for scoring."""
    train_and_test(
        spark.read.parquet(args.labeled_posts), args.cut_off, args.output_root
    )
    spark.read.parquet(f"{args.output_root}/accuracy").show()


@command(STORE, MODEL_ROOT, CUTOFF)
def _predict_direction(spark: SparkSession, args: Namespace) -> None:
    """Train a model to predict whether a coin's price will rise in the next hour."""
    history_df = normalize_snapshots(read_snapshots(spark, args.store))
    predict_direction(history_df, args.cut_off, args.output_root)
    spark.read.parquet(f"{args.output_root}/accuracy").show()


@command(POSTS, MODEL_ROOT, CUTOFF)
def _predict_upvotes(spark: SparkSession, args: Namespace) -> None:
    """Train a model to predict a post's final upvote count from its first observation."""
    forecast_upvotes(spark.read.parquet(args.posts), args.cut_off, args.output_root)
    spark.read.parquet(f"{args.output_root}/errors").show()


@command(POSTS, MODEL_ROOT, CUTOFF, COINS)
def _suggest_coins(spark: SparkSession, args: Namespace) -> None:
    """Train a text classifier and suggest a coin for posts that do not mention one."""
    posts_df = spark.read.parquet(args.posts)
    coins_df = load_coins(spark, args)
    suggest_coins(posts_df, coins_df, args.cut_off, args.output_root)
    spark.read.parquet(f"{args.output_root}/accuracy").show()


@command(
    POSTS,
    argument("lexicon", "table of word weights"),
    MODEL_ROOT,
    COINS,
    argument("--count", "number of themes", type=int, default=TOPIC_COUNT),
)
def _topics(spark: SparkSession, args: Namespace) -> None:
    """Fit a topic model and report each topic's post volume and sentiment per coin and day."""
    posts_df = spark.read.parquet(args.posts)
    lexicon_df = spark.read.parquet(args.lexicon)
    model_path = f"{args.output_root}/model"
    topics_df = discussion_topics(
        posts_df, load_coins(spark, args), lexicon_df, model_path, args.count
    )
    stored_df = workspace.store(topics_df, args.output_root, "topics")
    stored_df.groupBy("topic", "top_words").sum("post_count").orderBy("topic").show(
        truncate=False
    )
