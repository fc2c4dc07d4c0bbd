"""Refresh the dashboard tables."""

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import dashboard
from moodtape.sources.snapshots import read_snapshots
from moodtape.sources.tables import default_coins
from moodtape.workspace import materialize, run_concurrently, store

log = logging.getLogger(__name__)


def refresh_dashboard(
    spark: SparkSession,
    store_path: str,
    output_root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    coins: DataFrame | None = None,
    now: datetime | None = None,
    limit: int | None = None,
) -> dict[str, DataFrame]:
    """Overwrite all coins' metrics and panel tables for a time range, and return them by name.

    All tables reflect the same state of the store. ``limit`` restricts them to each coin's latest
    N snapshots in the range. ``menu`` and ``time_range`` provide the filter options, so they always
    cover the whole store, even when the range matches no rows.
    """
    snapshots = read_snapshots(spark, store_path)
    history = dashboard.filter_history_between(snapshots, start, end)
    if limit is not None:
        history = dashboard.get_latest_snapshots(history, limit)
    history = history.drop("coin_display", "rank")
    if start or end or limit is not None:
        time_ranges = dashboard.coin_time_ranges(
            dashboard.normalize_snapshots(snapshots)
        )
        filtered_df, unfiltered_df = run_concurrently(
            spark, partial(materialize, history), partial(materialize, time_ranges)
        )
    else:
        filtered_df = unfiltered_df = materialize(history)
    if coins is None:
        coins = default_coins(spark)
    panel_builders = {
        "figures": dashboard.headline,
        "menu": lambda _: dashboard.coin_menu(unfiltered_df, coins),
        "time_range": lambda _: dashboard.time_bounds(
            unfiltered_df, now or datetime.now(timezone.utc)
        ),
        "series": dashboard.chart_series,
        "distribution": dashboard.label_distribution,
        "highlights": dashboard.highlights,
        "recent": dashboard.recent_rows,
    }

    def write_panel(name: str) -> DataFrame:
        return store(panel_builders[name](filtered_df), output_root, name, replace=True)

    tables = run_concurrently(
        spark, *(partial(write_panel, name) for name in panel_builders)
    )
    log.info("wrote %s to %s", ", ".join(panel_builders), output_root)
    return dict(zip(panel_builders, tables))
