"""Rebuild the dashboard history from the feeds and their notifications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodtape.defaults import POLL_SECONDS
from moodtape.operators import run_history
from moodtape.operators.notifications import get_notified_files, read_messages
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.keyed import KeyedTable
from moodtape.workspace import materialize, run_concurrently


def history_table(spark: SparkSession, output_root: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_root}/history", ["ingest_hour", "run_ts", "coin"]
    )


def rebuild_history(
    batches: DataFrame,
    posts: DataFrame,
    ticks: DataFrame,
    output_root: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    period_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Upsert the facts each triggered run would have published, and return the stored history.

    A run includes every row of its hour that arrived before it, with or without a notification.
    The table is keyed by run and coin, so rebuilding creates no duplicates and preserves runs whose
    raw data has expired.
    """
    spark = posts.sparkSession
    input_dfs = (
        run_history.triggered_runs(
            get_notified_files(read_messages(batches)), period_seconds
        ),
        run_history.cumulative_sentiment(posts, tagger, scorer, period_seconds),
        run_history.cumulative_prices(ticks, period_seconds),
    )
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in input_dfs)
    )
    table = history_table(spark, output_root)
    table.merge(run_history.facts_as_of_runs(*materialized_dfs), unique=True)
    return table.read()
