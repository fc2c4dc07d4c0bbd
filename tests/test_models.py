"""Tests for the ML models. Predictions are evaluated on held-out data."""

import math
import random
import statistics

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count,
    lit,
    sequence,
    signum,
    transform,
    when,
)

from moodtape.models import batched_lda, sentiment, topics
from moodtape.models.coin_guess import suggest_coins
from moodtape.models.price_direction import predict_direction
from moodtape.models.text_classifier import TextClassifier
from moodtape.models.upvote_forecast import forecast_upvotes
from moodtape.operators.dashboard import normalize_snapshots
from moodtape.plans import hourly, learning
from moodtape.plans.inputs import Inputs
from moodtape.plans.inputs_sql import (
    EARLIEST_POSTS,
    HOURLY_HISTORY,
    LATEST_POSTS,
    OBSERVATIONS,
    blank,
    with_coin_mentions,
    tagged,
)
from moodtape.sources.tables import default_coins
from tests.rows import (
    LEXICON,
    assert_rows,
    at,
    post,
    collect_sorted_rows,
    run_sql,
    snapshot,
    table,
)

# Reference SQL for the leading columns of each query, which do not depend on its model.
EXPECTED_ROWS_SQL = {
    learning.train_sentiment_classifier: f"""
        SELECT id, lower(sentiment) AS verdict FROM labeled_posts
        WHERE verdict IN ('positive', 'negative', 'neutral') AND NOT {blank("text")}
            AND isfinite(created_utc) AND created_utc >= epoch(TIMESTAMP '2025-12-01')
    """,
    learning.learned_hourly_sentiment: f"""
        SELECT coin, ingest_hour, count(*), count(*) FILTER ({blank("text")})
        FROM {tagged(OBSERVATIONS)} GROUP BY ALL
    """,
    learning.predict_price_direction: f"""
        SELECT coin_key, a.hour, b.price_usd > a.price_usd
        FROM {HOURLY_HISTORY} a JOIN {HOURLY_HISTORY} b USING (coin_key)
        WHERE b.hour = a.hour + INTERVAL 1 HOUR AND a.hour >= '2025-12-20'
            AND a.sentiment_score IS NOT NULL AND a.price_usd > 0 AND b.price_usd > 0
            AND a.price_usd <> b.price_usd
    """,
    learning.predict_post_upvotes: f"""
        SELECT id, a.upvotes, b.upvotes FROM {EARLIEST_POSTS} a JOIN {LATEST_POSTS} b USING (id)
        WHERE a.ingest_ts >= '2025-12-31 12:00:00' AND a.ingest_ts <> b.ingest_ts
            AND a.upvotes >= 0 AND b.upvotes >= 0
    """,
    learning.infer_coin_for_untagged: f"""
        SELECT id, coin FROM {with_coin_mentions(LATEST_POSTS)}
        WHERE coin IS NULL OR ingest_ts >= '2025-12-31 12:00:00'
    """,
}

PRE_EPOCH_TIMESTAMP = at("1960-01-01 00:00")


@pytest.fixture(scope="module")
def data(spark, data_root) -> Inputs:
    return Inputs(spark, f"{data_root}/sf0.01")


def read_first_row(spark, path):
    return spark.read.parquet(str(path)).first()


@pytest.mark.parametrize("query", EXPECTED_ROWS_SQL, ids=lambda query: query.__name__)
def test_every_eligible_edge_case_row_gets_a_prediction(
    spark, awkward_dir, empty_dir, query
):
    expected = run_sql(EXPECTED_ROWS_SQL[query], awkward_dir)
    actual = collect_sorted_rows(query(spark, awkward_dir))
    num_reference_cols = expected.num_columns
    assert (
        [row[:num_reference_cols] for row in actual]
        == collect_sorted_rows(expected)
        != []
    )
    predicted = [value for row in actual for value in row[num_reference_cols:]]
    assert all(isinstance(value, str) or math.isfinite(value) for value in predicted)
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.72), ("sf0.1", 0.8)])
def test_sentiment_model_meets_minimum_holdout_accuracy(
    spark, data_root, tmp_path, scale, least
):
    labeled = Inputs(spark, f"{data_root}/{scale}").table("labeled_posts")
    rows = sentiment.train_and_test(
        labeled, at("2025-12-01 00:00"), str(tmp_path)
    ).collect()
    accuracy = statistics.mean(row.true_label == row.predicted_label for row in rows)
    assert accuracy >= least
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)
    assert read_first_row(spark, tmp_path / "accuracy") == pytest.approx(
        (len(rows), accuracy)
    )
    confusion_matrix = spark.read.parquet(f"{tmp_path}/confusion")
    assert confusion_matrix.agg(count("*"), F.sum("post_count")).first() == (
        9,
        len(rows),
    )


def test_saved_model_scores_new_posts_and_handles_negation(spark, tmp_path):
    labels = {
        "good": "positive",
        "not good": "NEGATIVE",
        "a chart": "neutral",
        "so": "unsure",
    }
    labeled = table(spark, "text string, sentiment string", list(labels.items()) * 20)
    sentiment.train_sentiment_model(labeled, f"{tmp_path}/model")
    scorer = sentiment.learned_scorer(TextClassifier.load(f"{tmp_path}/model"))
    cases = [
        ("So GOOD!", 1.0),
        ("Not good", -1.0),
        ("chart", 0.0),
        (" ", 0.0),
        (None, 0.0),
    ]
    scored = scorer(table(spark, "text string", cases))
    assert_rows(scored.select("text", signum("sentiment_score")), cases)


def test_model_sentiment_correlates_with_lexicon_sentiment(spark, data):
    def collect_scores(query) -> list[float]:
        rows = collect_sorted_rows(
            query(spark, data.data_dir), "coin", "ingest_hour", "sentiment_score"
        )
        return [score for *_, score in rows]

    model_scores = collect_scores(learning.learned_hourly_sentiment)
    lexicon_scores = collect_scores(hourly.sentiment_by_coin_hour)
    assert statistics.correlation(model_scores, lexicon_scores) >= 0.6


def test_price_direction_beats_baseline_without_lookahead_bias(spark, data, tmp_path):
    cutoff = at("2025-12-20 00:00")
    horizon = at("2025-12-21 00:00")

    def predict_probabilities(history, run_name):
        predictions = predict_direction(history, cutoff, f"{tmp_path}/{run_name}")
        before_horizon = predictions.where(col("hour") < horizon)
        return collect_sorted_rows(before_horizon, "coin_key", "hour", "up_probability")

    original = predict_probabilities(data.history(), "plain")
    report = read_first_row(spark, tmp_path / "plain" / "accuracy")
    assert report.accuracy >= 0.6 > report.baseline_accuracy
    assert (tmp_path / "plain" / "model").exists()

    is_future = col("ts") >= horizon
    perturbed_columns = {
        name: when(is_future, col(name) * factor).otherwise(col(name))
        for name, factor in [("sentiment_score", -1), ("price_usd", 1.7)]
    }
    perturbed = predict_probabilities(
        data.history().withColumns(perturbed_columns), "changed"
    )
    original_keys = {row[:2] for row in original}
    assert_rows([row for row in perturbed if row[:2] in original_keys], original)


def test_upvote_forecast_beats_no_change_baseline(spark, data, tmp_path):
    rows = forecast_upvotes(
        data.table("posts"), at("2025-12-31 12:00"), str(tmp_path)
    ).collect()

    def compute_rmsle(pred_col: str) -> float:
        residuals = (
            math.log1p(row[pred_col]) - math.log1p(row.final_upvotes) for row in rows
        )
        return math.sqrt(statistics.mean(residual**2 for residual in residuals))

    errors = compute_rmsle("predicted_upvotes"), compute_rmsle("first_upvotes")
    assert errors[0] <= 0.6 * errors[1]
    assert read_first_row(spark, tmp_path / "errors") == pytest.approx(
        (len(rows), *errors)
    )


def test_coin_classifier_is_accurate_without_coin_name_features(spark, data, tmp_path):
    inputs = data.table("posts"), data.table("coins"), at("2025-12-31 12:00")
    rows = suggest_coins(*inputs, str(tmp_path)).dropna().collect()
    accuracy = statistics.mean(row.rule_coin == row.predicted_coin for row in rows)
    assert accuracy >= 0.6
    assert read_first_row(spark, tmp_path / "accuracy") == pytest.approx(
        (len(rows), accuracy)
    )
    model = TextClassifier.load(f"{tmp_path}/model")
    assert model.knows("the") and not any(map(model.knows, ["bitcoin", "btc", "doge"]))


def test_large_vocabulary_retains_rarest_term(spark):
    common = transform(sequence(lit(1), lit(150_000)), lambda n: concat(lit("w"), n))
    labels = table(spark, "label string", [("a",), ("b",)])
    examples = labels.withColumn(
        "words", array_append(common, concat(lit("only "), "label"))
    )
    model = TextClassifier.train(examples, col("words"), "label")
    predictions = model.predict(examples, F.slice("words", -1, 1), "guess")
    assert collect_sorted_rows(predictions, "label", "guess") == [
        ("a", "a"),
        ("b", "b"),
    ]


def test_models_fall_back_to_defaults_without_training_data(
    spark, awkward_dir, tmp_path
):
    data = Inputs(spark, awkward_dir)
    posts = data.table("posts")
    labeled = data.table("labeled_posts")
    sentiments = sentiment.train_and_test(labeled, PRE_EPOCH_TIMESTAMP, f"{tmp_path}/a")
    assert set(collect_sorted_rows(sentiments, "predicted_label", "confidence")) == {
        (None, None)
    }
    coins = suggest_coins(
        posts, data.table("coins"), PRE_EPOCH_TIMESTAMP, f"{tmp_path}/b"
    )
    assert set(collect_sorted_rows(coins, "predicted_coin", "confidence")) == {
        (None, None)
    }
    directions = predict_direction(data.history(), PRE_EPOCH_TIMESTAMP, f"{tmp_path}/c")
    assert set(collect_sorted_rows(directions, "up_probability", "predicted_up")) == {
        (0.5, True)
    }
    votes = forecast_upvotes(posts, PRE_EPOCH_TIMESTAMP, f"{tmp_path}/d")
    assert set(
        collect_sorted_rows(votes, col("predicted_upvotes") - col("first_upvotes"))
    ) == {(0.0,)}


@pytest.mark.parametrize("step", [1, -1])
def test_models_train_on_single_example(spark, tmp_path, step):
    snapshots = [snapshot(f"{10 + n}:00", 50 + step * n, 0.1) for n in range(3)]
    history = normalize_snapshots(table(spark, "snapshots", snapshots))
    directions = predict_direction(history, at("11:00"), f"{tmp_path}/a")
    assert collect_sorted_rows(directions, "up_probability") == [(float(step > 0),)]

    observations = [
        ("10:00", "a", 1),
        ("10:30", "a", 1 + step),
        ("11:00", "b", 4),
        ("12:00", "b", 9),
    ]
    posts = table(
        spark, "posts", [post(time, id, upvotes=n) for time, id, n in observations]
    )
    votes = forecast_upvotes(posts, at("11:00"), f"{tmp_path}/b")
    assert_rows(votes.select("predicted_upvotes"), [(1 + step,)])
    coins = suggest_coins(posts, default_coins(spark), at("11:00"), f"{tmp_path}/c")
    assert collect_sorted_rows(coins) == [("b", "bitcoin", "bitcoin", 1.0)]


def test_lda_recovers_synthetic_topics(spark, tmp_path):
    topic_words = {
        "Bitcoin": ["miner", "rig", "halving", "hashrate"],
        "ethereum": ["gas", "rollup", "bridge", "fee"],
        "dogecoin": ["meme", "sticker", "mascot", "contest"],
    }
    rng = random.Random(6)

    def generate_text(words: list[str]) -> str:
        return " ".join(["the good", *rng.sample(words, 3) * 2])

    rows = [
        post("21:00", f"{name}{n}", generate_text(words), subreddit=name)
        for name, words in topic_words.items()
        for n in range(60)
    ]
    posts = table(spark, "posts", rows)
    lexicon = table(spark, "lexicon", LEXICON)
    actual = topics.discussion_topics(
        posts,
        default_coins(spark),
        lexicon,
        f"{tmp_path}/model",
        topic_count=3,
        top_words=4,
    ).collect()
    assert {
        (row.coin, frozenset(row.top_words.split()), row.post_count) for row in actual
    } == {(name.lower(), frozenset(words), 60) for name, words in topic_words.items()}
    assert PipelineModel.load(f"{tmp_path}/model").stages[1].getSubsamplingRate() == 1


def test_large_corpus_uses_batched_lda_on_all_posts(spark, tmp_path, monkeypatch):
    # Synthetic posts.
    topic_words = {"Bitcoin": "miner rig halving", "ethereum": "gas rollup fee"}
    rows = [
        post("21:00", f"{name}{n}", words, subreddit=name)
        for name, words in topic_words.items()
        for n in range(60)
    ]
    max_iters, original_fit = [], LDA.fit

    def spy_fit(lda, vectors):
        max_iters.append(lda.getMaxIter())
        return original_fit(lda, vectors)

    monkeypatch.setattr(LDA, "fit", spy_fit)
    monkeypatch.setattr(topics, "MAX_POSTS_ONE_BY_ONE", 100)
    posts = table(spark, "posts", rows)
    lexicon = table(spark, "lexicon", LEXICON)
    actual = topics.discussion_topics(
        posts,
        default_coins(spark),
        lexicon,
        f"{tmp_path}/model",
        topic_count=2,
        top_words=3,
    ).collect()
    assert sum(max_iters) == 0
    assert {
        (row.coin, frozenset(row.top_words.split()), row.post_count) for row in actual
    } == {
        (name.lower(), frozenset(words.split()), 60)
        for name, words in topic_words.items()
    }
    saved_model = PipelineModel.load(f"{tmp_path}/model").stages[1]
    assert saved_model.getMaxIter() == 20
    assert saved_model.topicsMatrix().toArray().sum(1) == pytest.approx(
        [60 + 1] * 6, rel=1e-4
    )


def test_batched_lda_topic_distributions_match_spark(spark):
    rng = random.Random(0)
    counts = [
        {word: rng.randint(1, 4) for word in rng.sample(range(30), 6)}
        for _ in range(40)
    ]
    vectors = spark.createDataFrame(
        [(SparseVector(30, doc),) for doc in counts], ["features"]
    )
    lda = LDA(k=3, maxIter=3, seed=0, docConcentration=[1.0], learningOffset=1.0)
    model = batched_lda.fit_in_batches(lda, vectors)
    rows = model.transform(vectors).collect()
    topics_matrix = model.topicsMatrix().toArray()
    log_weights = batched_lda._digamma(topics_matrix) - batched_lda._digamma(
        topics_matrix.sum(0)
    )
    for vector, expected in rows:
        weights = batched_lda._weights(log_weights)[None, vector.indices]
        prior = model.estimatedDocConcentration().toArray()
        (doc_topics,) = batched_lda._infer_document_topics(
            weights, vector.values[None], prior
        )
        assert doc_topics / doc_topics.sum() == pytest.approx(
            expected.toArray(), abs=2e-3
        )


def test_lda_separates_topics_in_sample_posts(spark, data_root):
    expected_topics = [
        {"joke", "meme", "parade", "song"},
        {"passcode", "vault", "signer", "backup"},
        {"delegation", "staking", "validator", "epoch"},
        {"fee", "gas", "mempool", "batch"},
        {"contract", "upgrade", "fork", "testnet"},
        {"chart", "candle", "leverage", "resistance"},
        {"hashrate", "rig", "halving", "miner"},
        {"court", "hearing", "ruling", "tax", "audit"},
    ]
    actual = learning.discussion_topics(spark, f"{data_root}/sf0.1").dropna(
        subset=["topic"]
    )
    top_word_sets = [
        set(words.split()) for (words,) in set(collect_sorted_rows(actual, "top_words"))
    ]
    matches = [
        [topic for topic in expected_topics if topic & words] for words in top_word_sets
    ]
    assert all([topic] in matches for topic in expected_topics)


def test_each_post_is_counted_under_one_topic(spark, awkward_dir, empty_dir):
    totals = (
        learning.discussion_topics(spark, awkward_dir)
        .groupBy("coin", "day")
        .sum("post_count")
    )
    sql = f"SELECT coin, ingest_day, count(*) FROM {with_coin_mentions(LATEST_POSTS)} GROUP BY ALL"
    assert collect_sorted_rows(totals) == collect_sorted_rows(run_sql(sql, awkward_dir))
    assert learning.discussion_topics(spark, empty_dir).isEmpty()
