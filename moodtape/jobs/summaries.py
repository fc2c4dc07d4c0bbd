"""Summary tables derived from the stored data. Each job run overwrites its table."""

from pyspark.sql import DataFrame

from moodtape.operators.dashboard import normalize_snapshots
from moodtape.operators.estimates import daily_post_sketches
from moodtape.operators.quality import feed_quality
from moodtape.operators.tagging import CoinTagger
from moodtape.operators.timeseries import hourly_history
from moodtape.workspace import store


def write_hourly_history(snapshots: DataFrame, output_root: str) -> DataFrame:
    """Write ``hourly_history``: the latest snapshot per coin and hour."""
    history = hourly_history(normalize_snapshots(snapshots))
    return store(history, output_root, "hourly_history", replace=True)


def write_feed_quality(
    posts: DataFrame, ticks: DataFrame, output_root: str
) -> DataFrame:
    """Write ``feed_quality``: violations of each quality rule per feed and ingest hour."""
    return store(feed_quality(posts, ticks), output_root, "feed_quality", replace=True)


def write_post_sketches(
    posts: DataFrame, tagger: CoinTagger, output_root: str
) -> DataFrame:
    """Write ``post_sketches``, used by ``estimates.estimate_distinct_posts`` for any date range."""
    return store(
        daily_post_sketches(posts, tagger), output_root, "post_sketches", replace=True
    )
