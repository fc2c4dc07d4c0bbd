"""Predict a post's final upvote count from its first observation."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    length,
    lit,
    log1p,
    sqrt,
    struct,
)

from moodtape.functions.hours import to_utc
from moodtape.functions.stats import clamp
from moodtape.functions.times import SECONDS_PER_MINUTE, parse_time, seconds_between
from moodtape.operators.observations import OBSERVATION_ORDER
from moodtape.workspace import materialize, store

# Natural log of the largest vote count that fits in a 64-bit integer.
_MAX_LOG_VOTES = 43.6


def _log_count(count: Column) -> Column:
    return log1p(greatest(count, lit(0)))


def _build_examples(posts: DataFrame) -> DataFrame:
    """Build examples from posts observed at two distinct times with valid vote counts.

    The ``inputs`` features use only the first observation.
    """
    observation = struct(
        *OBSERVATION_ORDER,
        "upvotes",
        "num_comments",
        "timestamp",
        length("text").alias("length"),
    )
    first_last_df = (
        posts.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(observation).alias("first"),
            F.max(struct(*OBSERVATION_ORDER, "upvotes")).alias("last"),
        )
    )
    first, last = col("first"), col("last")
    age_minutes = (
        seconds_between(parse_time(first["timestamp"]), first["ingest_ts"])
        / SECONDS_PER_MINUTE
    )
    log_votes = _log_count(first["upvotes"])
    log_age = _log_count(age_minutes)
    features = array(
        log_votes,
        log_age,
        log_votes * log_votes,
        log_votes * log_age,
        log_age * log_age,
        _log_count(first["num_comments"]),
        _log_count(first["length"]),
        (first["upvotes"] == 0).cast("double"),
        age_minutes.isNull().cast("double"),
    )
    has_valid_votes = (first["upvotes"] >= 0) & (last["upvotes"] >= 0)
    return first_last_df.where(
        has_valid_votes & (first["ingest_ts"] != last["ingest_ts"])
    ).select(
        "id",
        first["upvotes"].alias("first_upvotes"),
        last["upvotes"].alias("final_upvotes"),
        first["ingest_ts"].alias("first_seen"),
        last["ingest_ts"].alias("last_seen"),
        features.alias("inputs"),
    )


def forecast_upvotes(
    posts: DataFrame, cut_off: datetime, output_root: str
) -> DataFrame:
    """Regress log votes on the posts last seen before the cut-off; predict those first seen after.

    Writes ``model``, ``predictions`` and ``errors`` to a new output root. ``errors`` holds the root
    mean squared log error (RMSLE) of the model and of a baseline that predicts no further votes.
    """
    examples = materialize(_build_examples(posts)).withColumns(
        {"features": array_to_vector(col("inputs")), "label": log1p("final_upvotes")}
    )
    train_df = examples.where(col("last_seen") < to_utc(cut_off))
    test_df = examples.where(col("first_seen") >= to_utc(cut_off))
    if train_df.isEmpty():
        forecast = col("first_upvotes").cast("double")
    else:
        model = LinearRegression(regParam=0.001, solver="normal").fit(train_df)
        model.save(f"{output_root}/model")
        test_df = model.transform(test_df)
        forecast = expm1(clamp(col("prediction"), lit(0.0), lit(_MAX_LOG_VOTES)))
    predictions = store(
        test_df.select(
            "id", "first_upvotes", "final_upvotes", forecast.alias("predicted_upvotes")
        ),
        output_root,
        "predictions",
    )

    def compute_rmsle(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(log1p(prediction_col) - log1p("final_upvotes"), 2)))

    errors = predictions.agg(
        F.count("*").alias("test_rows"),
        compute_rmsle("predicted_upvotes").alias("model_error"),
        compute_rmsle("first_upvotes").alias("baseline_error"),
    )
    store(errors, output_root, "errors")
    return predictions
