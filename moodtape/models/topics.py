"""Finding the themes of the discussion with latent Dirichlet allocation."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    regexp_replace,
    struct,
    transform,
    when,
)

from moodtape.functions.columns import null
from moodtape.functions.stats import mean_score
from moodtape.functions.text import NOT_SPACE, full_text, words
from moodtape.models.batched_lda import fit_in_batches
from moodtape.models.features import build_bucket_vectorizer, bucket_of
from moodtape.operators.discussion import ingest_day
from moodtape.operators.observations import latest_observations
from moodtape.operators.scoring import lexicon_scorer
from moodtape.operators.tagging import TAGGED_COLUMNS, CoinTagger, coin_words
from moodtape.operators.word_lookup import remove_words
from moodtape.workspace import materialize

# More than there are likely to be: a spare topic stays nearly empty, while too few merge themes.
TOPIC_COUNT = 20

# A word in more than this share of the posts is filler rather than a theme.
_MAX_DOC_FREQUENCY = 0.1
_TRAINING_PASSES = 20

# Beyond this many posts, learning from them one by one takes too long.
MAX_POSTS_ONE_BY_ONE = 50_000


def discussion_topics(
    posts: DataFrame,
    coins: DataFrame,
    lexicon: DataFrame,
    model_path: str,
    topic_count: int = TOPIC_COUNT,
    top_words: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Each theme's top words, with its number of posts and their sentiment per coin and day.

    Every post counts once, for its strongest theme, and untagged posts have a null coin. Links,
    coin names and sentiment words are hidden from the model, so a theme is neither a coin nor a
    mood. Posts with no telling word have a null topic.
    """
    current = latest_observations(posts, *TAGGED_COLUMNS, "ingest_ts")
    scored = lexicon_scorer(lexicon)(CoinTagger(coins).tag(current))
    hidden = coin_words(coins).union(lexicon.select("word"))
    prose = regexp_replace(full_text(), f"https?://{NOT_SPACE}*", "")
    worded = remove_words(scored, words(prose, min_length=3), hidden, "words")
    telling = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    documents = materialize(
        telling.transform(worded).select(
            "coin", ingest_day(), "sentiment_score", "terms"
        )
    )
    themed = _with_topics(documents, model_path, topic_count, top_words, seed)
    return themed.groupBy("topic", "top_words", "coin", "day").agg(
        count("*").alias("post_count"), mean_score().alias("sentiment_score")
    )


def _with_topics(
    documents: DataFrame, model_path: str, topic_count: int, top_words: int, seed: int
) -> DataFrame:
    post_count = documents.count()
    hashed = documents.withColumn("terms", transform("terms", bucket_of))
    most_posts = max(_MAX_DOC_FREQUENCY * post_count, post_count / topic_count, 2)
    counter = (
        build_bucket_vectorizer("terms", "features").setMaxDF(most_posts).fit(hashed)
    )
    buckets = counter.vocabulary
    if not buckets:
        return documents.withColumns(
            {"topic": null("int"), "top_words": null("string")}
        )

    vectors = counter.transform(hashed).drop("terms")
    # Every pass learns from every post, so its estimate need hardly be damped by the earlier ones.
    whole_passes = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "learningDecay": 0.01,
    }
    lda = LDA(k=topic_count, maxIter=_TRAINING_PASSES, seed=seed, **whole_passes)
    model = (
        fit_in_batches(lda, vectors)
        if post_count > MAX_POSTS_ONE_BY_ONE
        else lda.fit(vectors)
    )
    PipelineModel([counter, model]).save(model_path)

    described = sorted(model.describeTopics(top_words).collect())
    leading = [[buckets[index] for index in topic.termIndices] for topic in described]
    word_of = _most_frequent_word_per_bucket(
        documents, {bucket for own in leading for bucket in own}
    )
    names = [" ".join(word_of[bucket] for bucket in own) for own in leading]
    strongest = array_max("mix")
    topic = when(strongest > 0, array_position("mix", strongest) - 1).cast("int")
    return (
        model.transform(vectors)
        .withColumn("mix", vector_to_array(col("topicDistribution")))
        .withColumn("topic", topic)
        .withColumn("top_words", get(lit(names), "topic"))
    )


def _most_frequent_word_per_bucket(
    documents: DataFrame, buckets: set[str]
) -> dict[str, str]:
    """The word that stands for each of some buckets."""
    uses = documents.select(explode("terms").alias("word"))
    wanted = uses.withColumn("bucket", bucket_of(col("word"))).where(
        col("bucket").isin(buckets)
    )
    counts = wanted.groupBy("bucket", "word").count()
    return dict(
        counts.groupBy("bucket").agg(max_by("word", struct("count", "word"))).collect()
    )
