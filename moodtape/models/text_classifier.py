"""A naive Bayes classifier for token arrays. It trains in one pass regardless of corpus size."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    transform,
)

from moodtape.functions.columns import null
from moodtape.models.features import build_bucket_vectorizer, bucket_name, bucket_of
from moodtape.workspace import cached


def _with_tokens(df: DataFrame, tokens: Column) -> DataFrame:
    # Append an empty token to every document so that the vocabulary is never empty.
    padded = array_append(coalesce(tokens, array()), "")
    return df.withColumn("_tokens", transform(padded, bucket_of))


class TextClassifier:
    """Wrapper for a fitted pipeline. Without training data, it has no model and predicts null."""

    def __init__(self, model: PipelineModel | None):
        self._model = model

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        tokens: Column,
        label_col: str,
        kind: str = "multinomial",
    ) -> "TextClassifier":
        """Fit a classifier on the examples. Use ``kind="complement"`` for imbalanced classes."""
        df = _with_tokens(examples, tokens).select(
            "_tokens", col(label_col).alias("_label")
        )
        with cached(df):
            if df.isEmpty():
                return cls(None)
            stages = [
                StringIndexer(
                    inputCol="_label", outputCol="_class", stringOrderType="alphabetAsc"
                ),
                build_bucket_vectorizer("_tokens", "_counts"),
                NaiveBayes(
                    featuresCol="_counts",
                    labelCol="_class",
                    probabilityCol="_chances",
                    predictionCol="",
                    rawPredictionCol="",
                    modelType=kind,
                ),
            ]
            return cls(Pipeline(stages=stages).fit(df))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        return cls(PipelineModel.load(path))

    def knows(self, token: str) -> bool:
        """Return whether the token's hash bucket was seen during training."""
        return (
            self.is_trained and bucket_name(token) in self._model.stages[1].vocabulary
        )

    @property
    def is_trained(self) -> bool:
        return self._model is not None

    def save(self, path: str) -> None:
        """Save the model, if there is one, to a folder that does not exist yet."""
        if self._model is not None:
            self._model.save(path)

    def predict(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the most probable label as ``output_col``, and its probability as ``confidence``."""
        if self._model is None:
            return df.withColumns(
                {output_col: null("string"), "confidence": null("double")}
            )
        indexer, vectorizer, classifier = self._model.stages
        scored = classifier.transform(vectorizer.transform(_with_tokens(df, tokens)))
        best_position = array_position("_chances", array_max("_chances")).cast("int")
        return (
            scored.withColumn("_chances", vector_to_array(col("_chances")))
            .withColumn(output_col, element_at(lit(indexer.labels), best_position))
            .withColumn("confidence", array_max("_chances"))
            .drop("_tokens", "_counts", "_chances")
        )
