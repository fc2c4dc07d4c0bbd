"""Latent Dirichlet allocation for many short documents.

Implements the variational Bayes algorithm of Hoffman, Blei and Bach (2010), like Spark's ``LDA``.
Spark processes one document at a time, which is mostly overhead for short posts. Here, tasks infer
topics for whole batches and the results are aggregated by word. Each iteration scans the data once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, unwrap_udt

from moodtape import files, workspace
from moodtape.tasks import map_batches

# A document has converged when the mean absolute change in its topic counts is at most this value.
_TOLERANCE = 1e-3
# Lower bound that keeps the product of two weights in the normal float32 range.
_MIN_WEIGHT = 1e-18
# Sentinel row, stored alongside the word counts, for the summed log topic proportions.
_LOG_PROPORTIONS_ROW = -1


def fit_in_batches(lda: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit sparse word counts with the same initialization and learning rates as ``lda.fit``."""
    # With zero iterations, fit only initializes random topics for the vocabulary size.
    initial_model = lda.copy({lda.maxIter: 0}).fit(documents.limit(1))
    topics = initial_model.topicsMatrix().toArray()
    prior = initial_model.estimatedDocConcentration().toArray()
    has_topic_concentration = lda.isDefined("topicConcentration")
    smoothing = (
        lda.getTopicConcentration() if has_topic_concentration else 1 / lda.getK()
    )

    vectors = unwrap_udt(col(lda.getFeaturesCol()))
    corpus = documents.select(
        vectors["indices"].alias("words"), vectors["values"].alias("counts")
    )
    spark = documents.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, corpus.rdd.getNumPartitions()
    )
    with workspace.cached(
        corpus.where(size("words") > 0).repartition(num_partitions)
    ) as df:
        row_count = df.count()
        for iteration in range(1, lda.getMaxIter() + 1):
            counts, log_theta_sum = _expected_counts(df, topics, prior)
            learning_rate = (
                lda.getLearningOffset() + iteration
            ) ** -lda.getLearningDecay()
            topics = (1 - learning_rate) * topics + learning_rate * (counts + smoothing)
            updated_prior = prior + learning_rate * _newton_step(
                prior, log_theta_sum / row_count
            )
            if lda.getOptimizeDocConcentration() and (updated_prior > 0).all():
                prior = updated_prior
    return _build_lda_model(
        spark,
        initial_model.copy({initial_model.maxIter: lda.getMaxIter()}),
        topics,
        prior,
    )


def _expected_counts(
    df: DataFrame, topics: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected word-topic counts and the summed logs of the topic proportions (theta)."""
    log_beta = _digamma(topics) - _digamma(topics.sum(0))
    broadcast = df.sparkSession.sparkContext.broadcast(
        _weights(log_beta - log_beta.max(1, keepdims=True))
    )
    topic_cols = [f"topic_{index}" for index in range(len(prior))]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = broadcast.value
        sums = np.zeros(weights.T.shape)
        log_theta_sum = np.zeros(len(prior))
        for batch in batches:
            for word_ids, counts in _bucket_by_length(batch):
                doc_weights = weights.take(word_ids, axis=0)
                gamma = _infer_document_topics(
                    doc_weights, counts, prior.astype(np.float32)
                )
                digammas = _digamma(gamma)
                log_theta_sum += (digammas - _digamma(gamma.sum(1, keepdims=True))).sum(
                    0, np.float64
                )
                topic_weights = _weights(digammas)
                normalized = _normalize_counts(
                    doc_weights, counts, topic_weights
                ).astype(np.float64)
                for topic_sums, weight in zip(sums, topic_weights.T):
                    np.add.at(
                        topic_sums,
                        word_ids.ravel(),
                        (normalized * weight[:, None]).ravel(),
                    )
        seen_ids = sums.any(0).nonzero()[0]
        stats = np.column_stack([(sums * weights.T)[:, seen_ids], log_theta_sum])
        yield pa.record_batch(
            [np.append(seen_ids, _LOG_PROPORTIONS_ROW), *stats],
            names=["word", *topic_cols],
        )

    partials = map_batches(
        df, run_e_step, ", ".join(["word long", *(f"{c} double" for c in topic_cols)])
    )
    word_ids, *totals = map(
        np.asarray, partials.groupBy("word").sum(*topic_cols).toArrow().columns
    )
    broadcast.destroy()
    counts = np.zeros((len(topics) + 1, len(prior)))
    counts[word_ids] = np.column_stack(totals)
    return counts[:_LOG_PROPORTIONS_ROW], counts[_LOG_PROPORTIONS_ROW]


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ID and count matrices for documents of similar length, padded with zero counts."""
    lengths = batch["words"].value_lengths().to_numpy()
    word_ids, counts = (
        batch[name].flatten().to_numpy() for name in ("words", "counts")
    )
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(1.5 * np.log2(lengths + 8))
    for bucket in np.unique(buckets):
        rows = (buckets == bucket).nonzero()[0][:, None]
        positions = np.arange(lengths[rows].max())
        indices = offsets[rows] + np.minimum(positions, lengths[rows] - 1)
        yield word_ids[indices].astype(np.intp), (
            counts[indices] * (positions < lengths[rows])
        ).astype(np.float32)


def _infer_document_topics(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer gamma: each document's expected word count per topic, plus the prior."""
    gamma = np.ones((len(counts), len(prior)), np.float32)
    active_rows = np.arange(len(counts))
    current = gamma
    while len(active_rows):
        topic_weights = _weights(_digamma(current))
        previous = current
        current = (
            prior
            + topic_weights
            * (_normalize_counts(weights, counts, topic_weights)[:, None] @ weights)[
                :, 0
            ]
        )
        is_unconverged = np.einsum(
            "dt->d", np.abs(current - previous)
        ) > _TOLERANCE * len(prior)
        # Dropping converged documents copies the rest, so wait until a third have converged.
        if 3 * np.count_nonzero(is_unconverged) <= 2 * len(active_rows):
            gamma[active_rows] = current
            active_rows = active_rows[is_unconverged]
            current = current[is_unconverged]
            weights = weights[is_unconverged]
            counts = counts[is_unconverged]
    return gamma


def _normalize_counts(
    weights: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its total weight across the document's topics."""
    return counts / (weights @ topic_weights[:, :, None])[:, :, 0]


def _weights(log_weights: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_weights, np.log(_MIN_WEIGHT), dtype=np.float32))


def _newton_step(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Compute a Newton step towards the maximum-likelihood Dirichlet prior (Minka, 2000)."""
    gradient = mean_log_theta - _digamma(prior) + _digamma(prior.sum())
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 3.5
    inv_sq = 1 / (shifted * shifted)
    product = x * (x + 3)
    series = np.log(shifted) + inv_sq * (
        1 / 24 - inv_sq * (7 / 960 - inv_sq * (31 / 8064))
    )
    return series - (2 * x + 3) * (1 / product + 1 / (product + 2))


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 10
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
    )
    return series + sum(1 / (x + step) ** 2 for step in range(10))


def _build_lda_model(
    spark: SparkSession,
    initial_model: LocalLDAModel,
    topics: np.ndarray,
    prior: np.ndarray,
) -> LocalLDAModel:
    """Build the model by patching a saved copy, as Spark only accepts topics from storage."""
    folder = workspace.create_temp_folder(spark, "topics")
    initial_model.save(f"{folder}/blank")
    spark.read.text(files.literal(f"{folder}/blank/metadata")).write.text(
        f"{folder}/fit/metadata"
    )
    model_df = spark.read.parquet(files.literal(f"{folder}/blank/data"))
    fitted_params = {
        "topicsMatrix": DenseMatrix(*topics.shape, topics.ravel("F")),
        "docConcentration": DenseVector(prior),
    }
    row = model_df.drop(*fitted_params).first().asDict() | fitted_params
    spark.createDataFrame([row], model_df.schema).repartition(1).write.parquet(
        f"{folder}/fit/data"
    )
    return LocalLDAModel.load(f"{folder}/fit")
