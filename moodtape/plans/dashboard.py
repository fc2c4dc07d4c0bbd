"""The snapshot store and the dashboard's panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.jobs.dashboard import refresh_dashboard
from moodtape.operators import dashboard
from moodtape.plans.inputs import Inputs
from moodtape.sources.snapshots import SnapshotStore
from moodtape.sources.tables import table_path
from moodtape.workspace import create_temp_folder


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return the summary metrics for each coin."""
    coins = Inputs(spark, data_dir).table("coins")
    store = table_path(data_dir, "snapshots")
    output = create_temp_folder(spark, "dashboard")
    return refresh_dashboard(spark, store, output, coins=coins)["figures"]


def filtered_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 12, 15, 6),
    end: datetime = datetime(2025, 12, 22, 6),
) -> DataFrame:
    """Refresh the dashboard for a time range and join its metrics to the unfiltered coin menu."""
    coins = Inputs(spark, data_dir).table("coins")
    store = table_path(data_dir, "snapshots")
    output = create_temp_folder(spark, "dashboard")
    panels = refresh_dashboard(spark, store, output, start, end, coins)
    return dashboard.join_menu_metrics(panels["menu"], panels["figures"])


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot store as typed rows with clean coin keys and display names."""
    return Inputs(spark, data_dir).history()


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of puts to a copy of the snapshot store; the last write wins."""
    inputs = Inputs(spark, data_dir)
    store = SnapshotStore(spark, create_temp_folder(spark, "snapshots"))
    store.create(inputs.table("snapshots"))
    return store.outcomes(store.put(inputs.table("snapshot_writes")))


def select_coin_range(
    spark: SparkSession,
    data_dir: str,
    coin_key: str = "bitcoin",
    start: datetime = datetime(2025, 12, 22, 6),
    end: datetime = datetime(2025, 12, 15, 6),
    limit: int | None = None,
) -> DataFrame:
    """Return one coin's snapshots within a time range, using the dashboard's filter."""
    snapshots = Inputs(spark, data_dir).as_stored("snapshots")
    return dashboard.select_range(snapshots, coin_key, start, end, limit)


def coin_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored coins in menu order, with the dashboard's available time range."""
    inputs = Inputs(spark, data_dir)
    return dashboard.coin_menu(inputs.history(), inputs.table("coins"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per coin and sentiment label."""
    return dashboard.label_distribution(Inputs(spark, data_dir).history())


def sentiment_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's top five and bottom five snapshots by score, formatted for the report."""
    return dashboard.highlights(Inputs(spark, data_dir).history())


def price_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's time-ordered price and sentiment series for charting."""
    return dashboard.chart_series(Inputs(spark, data_dir).history())


def downsample_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum points per six-hour bucket."""
    return dashboard.downsample_series(Inputs(spark, data_dir).history())


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest 500 snapshots in time order for the data preview."""
    return dashboard.recent_rows(Inputs(spark, data_dir).history())
