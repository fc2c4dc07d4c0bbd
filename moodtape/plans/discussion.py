"""Discussion analytics queries: post volume, terms, communities and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.jobs.summaries import write_post_sketches
from moodtape.operators import communities, discussion, estimates, terms
from moodtape.plans.inputs import Inputs
from moodtape.workspace import create_temp_folder


def prescored_sentiment_by_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by coin and day from labeled posts, without rescoring them."""
    inputs = Inputs(spark, data_dir)
    return discussion.prescored_sentiment(
        inputs.as_stored("labeled_posts"), inputs.tagger()
    )


def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment weighted by upvotes and comments, plus the unweighted mean."""
    inputs = Inputs(spark, data_dir)
    return discussion.weighted_sentiment(inputs.table("posts"), **inputs.rules())


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by coin, subreddit and day, with subtotals for drill-down."""
    inputs = Inputs(spark, data_dir)
    return discussion.sentiment_rollup(inputs.spread("posts"), **inputs.rules())


def coin_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily share of voice, counting every coin that a post mentions."""
    inputs = Inputs(spark, data_dir)
    return discussion.share_of_voice(inputs.table("posts"), inputs.tagger())


def subreddit_tag_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts in each coin's subreddit that are tagged with a higher-priority coin."""
    inputs = Inputs(spark, data_dir)
    return discussion.tag_overrides(inputs.table("posts"), inputs.table("coins"))


def coin_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of coins mentioned in the same post."""
    inputs = Inputs(spark, data_dir)
    return discussion.co_mentions(inputs.table("posts"), inputs.tagger())


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a coin's new post count spikes above its trailing baseline."""
    inputs = Inputs(spark, data_dir)
    return discussion.mention_spikes(inputs.table("posts"), **inputs.rules())


def top_posts_per_coin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most upvoted positive and negative posts per coin and day."""
    inputs = Inputs(spark, data_dir)
    return discussion.top_posts(inputs.table("posts"), **inputs.rules())


def evaluate_lexicon_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, precision and recall of the lexicon against human labels."""
    inputs = Inputs(spark, data_dir)
    return discussion.evaluate_scorer(inputs.spread("labeled_posts"), inputs.scorer())


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with the highest day-over-day growth for each coin."""
    inputs = Inputs(spark, data_dir)
    return terms.trending_terms(inputs.table("posts"), inputs.tagger())


def missed_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and untagged posts per cashtag to find gaps in the alias list."""
    inputs = Inputs(spark, data_dir)
    return terms.cashtags(inputs.table("posts"), inputs.table("coins"))


def missing_lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lexicon additions: missing words that correlate with human sentiment labels."""
    inputs = Inputs(spark, data_dir)
    return terms.lexicon_candidates(
        inputs.spread("labeled_posts"), inputs.table("lexicon")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in positive, neutral and negative posts."""
    inputs = Inputs(spark, data_dir)
    return terms.frequent_terms(inputs.spread("posts"), inputs.scorer())


def subreddit_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over subreddit mentions to help choose which subreddits to poll."""
    return communities.subreddit_influence(Inputs(spark, data_dir).table("posts"))


def link_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts connected by shared links to find campaigns that may skew sentiment."""
    inputs = Inputs(spark, data_dir)
    return communities.link_campaigns(inputs.table("posts"), inputs.scorer())


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct post count per coin from persisted daily sketches."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "summaries")
    sketches = write_post_sketches(inputs.spread("posts"), inputs.tagger(), output_dir)
    return estimates.distinct_posts(sketches)


def sampled_sentiment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily sentiment per coin from a sample, avoiding the cost of scoring every post."""
    inputs = Inputs(spark, data_dir)
    return estimates.sampled_sentiment(inputs.spread("posts"), **inputs.rules())
