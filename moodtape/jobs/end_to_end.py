"""End-to-end pipeline from poll responses to facts and dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds, zeroifnull

from moodtape.defaults import CURRENCY
from moodtape.jobs import triggers
from moodtape.jobs.hourly import run_hours, snapshot_store
from moodtape.jobs.ingest import land_polls
from moodtape.operators.dashboard import compute_coin_metrics, normalize_snapshots
from moodtape.operators.scoring import Scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.landing import LandingZone


def run_poll_pipeline(
    submissions: DataFrame,
    payloads: DataFrame,
    landing_root: str,
    output_root: str,
    load: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    currency: str = CURRENCY,
) -> DataFrame:
    """Land the polls, recompute the affected hours, and return the metrics for every coin.

    To retry an interrupted run, call it again with the same ``load``. Data that has already landed
    is skipped, and downstream stages overwrite their results.
    """
    spark = submissions.sparkSession
    zone = LandingZone(spark, landing_root)
    load_ids = land_polls(submissions, payloads, landing_root, currency, load)
    changed_hours = {
        hour for load_id in load_ids.values() for hour in zone.hours_of(load_id)
    }
    run_hours(
        spark,
        landing_root,
        output_root,
        sorted(changed_hours),
        tagger=tagger,
        scorer=scorer,
    )
    return compute_coin_metrics(
        normalize_snapshots(snapshot_store(spark, output_root).read()), key="coin"
    )


def land_notify_refresh(
    submissions: DataFrame,
    payloads: DataFrame,
    landing_root: str,
    output_root: str,
    load: str,
    *,
    tagger: CoinTagger,
    scorer: Scorer,
    currency: str = CURRENCY,
) -> list[datetime]:
    """Land a load, emit notifications for its files, and recompute the requested hours.

    Returns those hours. Each is rebuilt from all files in its partitions, so loads may arrive in
    any order. Rerunning a ``load`` completes it if it was interrupted, and is otherwise a no-op.
    """
    spark = submissions.sparkSession
    load_ids = land_polls(submissions, payloads, landing_root, currency, load)
    batches = triggers.emit_load_notifications(
        LandingZone(spark, landing_root), load_ids.values(), output_root
    )
    triggers.request_recomputes(batches, output_root)
    roots = output_root, landing_root, output_root
    return triggers.process_pending_requests(
        spark, *roots, tagger=tagger, scorer=scorer
    )


def split_into_loads(
    submissions: DataFrame, payloads: DataFrame, num_loads: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Split polls into ``num_loads`` loads covering equal ``polled_at`` intervals, oldest first."""
    if num_loads < 1:
        raise ValueError(f"polls cannot be cut into {num_loads} loads")
    epoch_seconds = unix_seconds("polled_at")
    poll_times = submissions.select("polled_at").union(payloads.select("polled_at"))
    start, end = (
        bound or 0
        for bound in poll_times.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    load_index = zeroifnull(
        floor((epoch_seconds - start) * num_loads / (end - start + 1))
    )
    return [
        (submissions.where(load_index == n), payloads.where(load_index == n))
        for n in range(num_loads)
    ]
