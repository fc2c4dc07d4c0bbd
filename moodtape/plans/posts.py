"""Post-level queries: coin tagging, sentiment scoring and change history across polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodtape.models.word_weights import word_weight_classifier
from moodtape.operators import observations
from moodtape.operators.scoring import model_scorer
from moodtape.plans.inputs import Inputs

_SENTIMENT_COLUMNS = ["sentiment_label", "sentiment_score"]


def tag_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each observation with one coin, matching by subreddit and aliases in priority order."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.tagger().tag(inputs.spread("posts")).select("object_key", "id", "coin")
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's sentiment label and signed score using the lexicon."""
    inputs = Inputs(spark, data_dir)
    scored = inputs.spread("posts").transform(inputs.scorer())
    return scored.select(
        "object_key", "id", "positive_words", "negative_words", *_SENTIMENT_COLUMNS
    )


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each observation with a Python classifier built from the lexicon weights."""
    inputs = Inputs(spark, data_dir)
    scorer = model_scorer(word_weight_classifier(inputs.table("lexicon")))
    return scorer(inputs.spread("posts")).select("object_key", *_SENTIMENT_COLUMNS)


def conform_post_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live and archived posts after conforming their timestamp, vote and label columns."""
    inputs = Inputs(spark, data_dir)
    common_columns = [
        "id",
        "subreddit",
        "created_at",
        "ts_hour",
        "upvotes",
        *_SENTIMENT_COLUMNS,
    ]

    def read_conformed(table_name: str) -> DataFrame:
        posts = observations.conform_posts(inputs.as_stored(table_name))
        return posts.select(lit(table_name).alias("origin"), *common_columns)

    return read_conformed("posts").unionByName(read_conformed("labeled_posts"))


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent posts in each subreddit."""
    return observations.get_latest_posts(Inputs(spark, data_dir).table("posts"))


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's version history, showing edits, removals and sentiment score changes."""
    inputs = Inputs(spark, data_dir)
    return observations.edit_history(inputs.spread("posts"), inputs.scorer())


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's upvote growth rate across polls."""
    return observations.engagement_growth(Inputs(spark, data_dir).table("posts"))
