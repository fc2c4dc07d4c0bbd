"""Streams over snapshots: dashboard summary metrics and sentiment flip alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from moodtape.defaults import TRIGGER_INTERVAL_SECONDS
from moodtape.functions.stats import mood, round_score
from moodtape.functions.times import parse_time
from moodtape.jobs.hourly import snapshot_store
from moodtape.operators.dashboard import SNAPSHOT_ORDER, normalize_snapshots
from moodtape.operators.ordering import Ordering
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.layout import create_empty_dataframe
from moodtape.streaming import runtime
from moodtape.workspace import cached

# Decimal sums are exact, so retracting a score leaves no rounding error.
_SCORE_DECIMAL_TYPE = "decimal(38, 18)"

# Load id for the store's baseline metrics, computed before the first micro-batch.
_INITIAL_LOAD_ID = -1


class LiveMetrics:
    """A snapshot store under ``root``, with per-coin figures that follow every write to it.

    A delivery adds the rows that it writes to the figures and takes away those that it replaces,
    so the rest of the store is never summed again. Nothing else may write to the store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.store = snapshot_store(spark, root)
        sum_aggregates = dict.fromkeys(
            ["snapshot_count", "score_sum", "score_count"], F.sum
        )
        merge_aggregates = {**sum_aggregates, "latest": F.max}
        self._figures = KeyedTable(
            spark, f"{root}/figures", ["coin_key"], combine=merge_aggregates
        )

    def create(self, snapshots: DataFrame) -> None:
        """Create the store from ``snapshots`` if it does not exist, then initialize the metrics."""
        if not self.store.exists():
            self.store.create(snapshots)
        self._add(self.store.read().withColumn("sign", lit(1)), _INITIAL_LOAD_ID)

    def start(
        self,
        upserts: DataFrame,
        *,
        interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        """Apply a stream of upserts. The highest ``write_id`` wins regardless of arrival order."""
        if self._figures.last_load() is None:
            self.create(create_empty_dataframe(upserts.sparkSession, upserts.schema))
        return runtime.start(upserts, self.root, self._apply, interval_seconds)

    def read(self) -> DataFrame:
        """Return the snapshot count, latest snapshot and mean score for each coin."""
        mean_score = try_divide(col("score_sum").cast("double"), "score_count")
        return self._figures.read().select(
            "coin_key",
            "snapshot_count",
            col("latest.ts").alias("latest_ts"),
            col("latest.price_usd").alias("latest_price"),
            col("latest.sentiment_label").alias("latest_label"),
            round_score(mean_score).alias("avg_sentiment"),
        )

    def _apply(self, upserts: DataFrame, batch_id: int) -> None:
        # Update the metrics first, while the store still holds the rows being replaced. If the
        # micro-batch is retried, its batch id prevents double counting.
        timestamped = upserts.where(parse_time("current_ts").isNotNull())
        self._add(self.store.changes(timestamped), batch_id)
        self.store.put(upserts)

    def _add(self, changes: DataFrame, load: int) -> None:
        sign = col("sign")
        score = col("sentiment_score")
        signed_score = (sign * score).try_cast(_SCORE_DECIMAL_TYPE)
        # Break ties between versions of the same snapshot in favor of the later load.
        sort_keys = [*SNAPSHOT_ORDER, lit(load).alias("load")]
        version = struct(*sort_keys, "price_usd", "sentiment_label")
        deltas = (
            normalize_snapshots(changes, keep=["sign"])
            .groupBy("coin_key")
            .agg(
                F.sum(sign).alias("snapshot_count"),
                F.sum(signed_score).alias("score_sum"),
                F.sum(when(signed_score.isNotNull(), sign)).alias("score_count"),
                F.max(when(sign > 0, version)).alias("latest"),
            )
        )
        self._figures.merge(deltas, load, unique=True)


def start_flip_alerts(
    snapshots: DataFrame,
    root: str,
    *,
    interval_seconds: int | None = TRIGGER_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append an alert whenever a coin's sentiment flips between positive and negative.

    Snapshots must arrive in time order; neutral ones are skipped. Each coin's last sentiment is
    stored in a table and prepended to the next micro-batch. Unlike a stateful group function,
    this lets the comparisons for a high-volume coin run across multiple tasks.
    """
    last_moods = KeyedTable(
        snapshots.sparkSession,
        f"{root}/last_moods",
        ["coin_key"],
        precedence=SNAPSHOT_ORDER,
    )
    output_columns = ["coin", "current_ts", "coin_key", "ts", "mood", "sentiment_score"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if last_moods.has_load(batch_id):
            return
        with cached(batch_df):
            moods = batch_df.withColumn("is_new", lit(True))
            if last_moods.last_load() is not None:
                moods = moods.unionByName(last_moods.read(), allowMissingColumns=True)
            lagged = Ordering.by_time(moods, ["coin_key"], SNAPSHOT_ORDER).previous(
                moods, ["ts", "mood", "sentiment_score"]
            )
            flips = lagged.where(
                col("is_new") & (col("mood") != col("previous.mood"))
            ).select(
                *output_columns,
                col("previous.ts").alias("previous_ts"),
                col("previous.sentiment_score").alias("previous_score"),
            )
            runtime.append_micro_batch(flips, f"{root}/alerts", batch_id)
            last_moods.merge(batch_df, batch_id)

    history = normalize_snapshots(snapshots).withColumn("mood", mood())
    non_neutral = history.where(col("mood") != "neutral").select(*output_columns)
    return runtime.start(non_neutral, root, process_batch, interval_seconds)


def flip_alerts(spark: SparkSession, root: str) -> DataFrame:
    return runtime.read_appended(spark, f"{root}/alerts")
