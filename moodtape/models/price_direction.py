"""Predict a coin's next-hour price direction from its recent sentiment and returns."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from moodtape.functions.hours import to_utc
from moodtape.functions.stats import clamp
from moodtape.operators.timeseries import by_clock, hourly_returns, value_at_hour_offset
from moodtape.workspace import materialize, store

# Clip hourly returns at this magnitude; larger moves are more likely data errors than signal.
_MAX_RETURN = 0.05


def _build_examples(history: DataFrame) -> DataFrame:
    """Build examples for hours followed by a price change, with no look-ahead in ``inputs``."""
    score = col("sentiment_score")
    price = col("price_usd")
    next_price = col("next_price")
    features = [
        score,
        value_at_hour_offset("sentiment_score", -1),
        avg(score).over(by_clock().rangeBetween(-23, 0)),
        clamp(col("hourly_return"), lit(-_MAX_RETURN), lit(_MAX_RETURN)),
    ]
    return (
        hourly_returns(history)
        .withColumn("inputs", array(*(coalesce(value, lit(0.0)) for value in features)))
        .withColumn("next_price", value_at_hour_offset("price_usd", 1))
        .where(
            score.isNotNull() & (price > 0) & (next_price > 0) & (next_price != price)
        )
        .select("coin_key", "hour", (next_price > price).alias("went_up"), "inputs")
    )


def predict_direction(
    history: DataFrame, cut_off: datetime, output_root: str
) -> DataFrame:
    """Fit a logistic regression on the hours before the cut-off, and predict the later ones.

    Writes ``model``, ``predictions`` and ``accuracy`` to a new output root. ``accuracy`` compares
    the model with a baseline that always predicts the training set's majority class.
    """
    examples = materialize(_build_examples(history)).withColumns(
        {
            "features": array_to_vector(col("inputs")),
            "label": col("went_up").cast("double"),
        }
    )
    is_train = col("hour") < to_utc(cut_off)
    train_df = examples.where(is_train)
    test_df = examples.where(~is_train)
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate is None:
        up_prob = lit(0.5)
    else:
        model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(train_df)
        model.save(f"{output_root}/model")
        test_df = model.transform(test_df)
        up_prob = vector_to_array(col("probability"))[1]
    predictions = store(
        test_df.select(
            "coin_key", "hour", "went_up", up_prob.alias("up_probability")
        ).withColumn("predicted_up", col("up_probability") >= 0.5),
        output_root,
        "predictions",
    )
    prediction_by_metric = {
        "accuracy": col("predicted_up"),
        "baseline_accuracy": lit(positive_rate is None or positive_rate >= 0.5),
    }
    metrics = (
        avg((col("went_up") == pred).cast("int")).alias(name)
        for name, pred in prediction_by_metric.items()
    )
    store(
        predictions.agg(count("*").alias("test_rows"), *metrics),
        output_root,
        "accuracy",
    )
    return predictions
