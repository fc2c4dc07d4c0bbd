"""The dashboard's snapshot store, with one snapshot per coin and run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from moodtape import schemas
from moodtape.functions.columns import null
from moodtape.operators.dashboard import REQUIRED_COLUMNS
from moodtape.sources.keyed import KeyedTable

KEY_COLUMNS = ["coin", "current_ts"]
COLUMNS = [*KEY_COLUMNS, *schemas.MEASURES.names]


class SnapshotStore:
    """Snapshots keyed by the exact string values of ``coin`` and ``current_ts``.

    An upsert replaces the whole row. Upserts with a ``write_id`` are corrections: the highest id
    wins regardless of write order, and republishing the same run does not revert them.
    Rows are partitioned by snapshot date, so days that no upsert touches are never shuffled.
    """

    def __init__(self, spark: SparkSession, root: str):
        keys = ["current_ts", "coin"]
        self._table = KeyedTable(
            spark, root, keys, precedence=["write_id"], section=_day_partition()
        )

    def exists(self) -> bool:
        return self._table.last_load() is not None

    def create(self, snapshots: DataFrame) -> None:
        """Initialize the store from another store's rows, which must have unique keys."""
        if self.exists():
            raise FileExistsError(
                f"there is a snapshot store at {self._table.root} already"
            )
        self._table.merge(_to_storage_schema(snapshots), unique=True)

    def put(self, snapshots: DataFrame) -> int:
        """Upsert snapshots and return the load id, creating the store if needed."""
        return self._table.merge(_to_storage_schema(snapshots))

    def read(self) -> DataFrame:
        return self._table.read().select(*COLUMNS)

    def changes(self, snapshots: DataFrame) -> DataFrame:
        """Preview an upsert: return each key's row before (``sign`` -1) and after (``sign`` 1).

        Only the affected day partitions are read.
        """
        existing = self._table.read(
            sections={
                day for day, in snapshots.select(_day_partition()).distinct().collect()
            }
        )
        before = existing.join(snapshots, KEY_COLUMNS, "left_semi").withColumn(
            "is_new", lit(False)
        )
        candidates = before.unionByName(
            _to_storage_schema(snapshots).withColumn("is_new", lit(True))
        )

        def signed_measures(sign: int) -> Column:
            return struct(*schemas.MEASURES.names, lit(sign).alias("sign"))

        old = F.max(when(~col("is_new"), signed_measures(-1)))
        new = max_by(signed_measures(1), struct("write_id", "is_new"))
        by_key = candidates.groupBy(*KEY_COLUMNS).agg(
            array_compact(array(old, new)).alias("versions")
        )
        return by_key.select(*KEY_COLUMNS, inline("versions"))

    def outcomes(self, load_id: int) -> DataFrame:
        """Return all rows, labeled as ``inserted``, ``updated`` or ``kept`` by the given load."""
        outcome = (
            when(col("last_load") != load_id, "kept")
            .when(col("first_load") == load_id, "inserted")
            .otherwise("updated")
        )
        return self._table.read(with_loads=True).select(
            *COLUMNS, col("write_id").alias("last_write_id"), outcome.alias("outcome")
        )


def _day_partition() -> Column:
    """Return the date prefix of ``current_ts``, or ``undated`` if it has no valid date prefix."""
    date = regexp_extract(col("current_ts").cast("string"), r"\A\d{4}-\d\d-\d\d", 0)
    return when(date.try_cast("date").isNotNull(), date).otherwise("undated")


def _to_storage_schema(snapshots: DataFrame) -> DataFrame:
    schemas.require_columns(snapshots, REQUIRED_COLUMNS, "the snapshots")
    missing_columns = {"price_sample_count", "write_id"} - set(snapshots.columns)
    filled = snapshots.withColumns({name: null("long") for name in missing_columns})
    return filled.select(*COLUMNS, "write_id")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``SnapshotStore`` or a plain Parquet table. Raise ``ValueError`` if it is empty."""
    if not path.strip():
        raise ValueError("the name of the snapshot store is blank")
    store = SnapshotStore(spark, path)
    snapshots = store.read() if store.exists() else spark.read.parquet(path)
    if snapshots.isEmpty():
        raise ValueError(f"the snapshot store at {path} is empty")
    return snapshots
