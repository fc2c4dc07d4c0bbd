"""Upserts on plain Parquet."""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from moodtape import files
from moodtape.sources.layout import (
    cluster_by_keys,
    fits_one_task,
    estimate_input_bytes,
    create_empty_dataframe,
)

MAX_LOADS = 32

_PARTITION_COLUMN = "section"

# Compaction skips a base that is more than this many times the total size of all later loads.
_BASE_RATIO = 5

log = logging.getLogger(__name__)


class _Load(NamedTuple):
    bases: tuple[int, ...]
    number: int

    @property
    def folder(self) -> str:
        return f"{'_'.join(map(str, self.bases))}/{self.number}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered loads.

    A merge only adds a folder, which is committed by its ``_SUCCESS`` marker. Its cost is therefore
    proportional to the new rows, and an interrupted merge leaves the table unchanged. Concurrent
    writers are not supported.

    After ``max_loads`` merges, the next one compacts the small loads into a single *base*. Older
    bases are included only if they are not much larger, so a stream does not keep rewriting a large
    table. The folder layout is ``<active base numbers>/<load number>``.

    Columns in ``combine`` are aggregated per key with the given function. All others come from the
    key's top-ranked row: the greatest by the ``precedence`` columns, with ties going to the latest
    load. ``first_load`` is the load that inserted the key; ``last_load`` supplied its top-ranked row.

    ``section`` is a low-cardinality partition expression over the keys, such as a day. Each load
    then has one folder per value, and only partitions shared by several loads are merged.

    The first load fixes the column types. A later merge fails if a value cannot be cast losslessly.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        *,
        precedence: Sequence[str] = (),
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        section: Column | None = None,
        max_loads: int = MAX_LOADS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._combine = {**(combine or {}), "first_load": F.min}
        self._section = section
        self._max_loads = max_loads
        self._schema: StructType | None = None

    def last_load(self) -> int | None:
        """Return the latest committed load number, or None if the table has no loads."""
        return max((load.number for load in self._loads()), default=None)

    def has_load(self, load_number: int) -> bool:
        latest = self.last_load()
        return latest is not None and load_number <= latest

    def read(
        self, with_loads: bool = False, sections: Collection[str] | None = None
    ) -> DataFrame:
        """Read current rows from all or selected partitions. Key filters push down to the sorted files."""
        base_folders, *delta_folders = self._folders(self._existing_loads(), sections)
        changed_partitions = {
            _parse_partition_value(folder)
            for folders in delta_folders
            for folder in folders
        }
        df = self._read(
            [
                folder
                for folder in base_folders
                if _parse_partition_value(folder) not in changed_partitions
            ]
        )
        if changed_partitions:
            base_df = self._read(
                [
                    folder
                    for folder in base_folders
                    if _parse_partition_value(folder) in changed_partitions
                ]
            )
            df = df.unionByName(
                self._overlaid(base_df, self._read(list(chain(*delta_folders))))
            )
        return df if with_loads else df.drop("first_load", "last_load")

    def versions(self, sections: Collection[str] | None = None) -> DataFrame:
        """Read the stored row versions without merging, which is enough to check if a key exists."""
        return self._scan(self._existing_loads(), sections)

    def read_load(self, load_number: int) -> DataFrame:
        """Read the top-ranked rows a load supplied. Unavailable once compacted into a later base."""
        loads = [load for load in self._loads() if load.number == load_number]
        if not loads:
            raise FileNotFoundError(
                f"the table at {self.root} has no load {load_number}"
            )
        return (
            self._scan(loads)
            .where(col("last_load") == load_number)
            .drop("first_load", "last_load")
        )

    def merge(
        self, df: DataFrame, load_number: int | None = None, *, unique: bool = False
    ) -> int:
        """Upsert ``df`` as the next load and return its load number.

        Callers may supply their own increasing load numbers. A number at or below the latest is
        skipped, so retries are idempotent even for additive aggregates. Set ``unique`` if ``df`` is
        known to have no duplicate keys, to skip the deduplication shuffle.
        """
        loads = self._loads()
        if load_number is None:
            load_number = loads[-1].number + 1 if loads else 0
        elif loads and load_number <= loads[-1].number:
            log.info("load %d is in %s already", load_number, self.root)
            return load_number

        load_number_col = lit(load_number).cast("long")
        df = df.withColumns(
            {"first_load": load_number_col, "last_load": load_number_col}
        )
        bases = (load_number,)
        if loads:
            df, bases = _conform_to_schema(df, self._stored_schema()), loads[-1].bases
        if sum(load.bases == bases for load in loads) >= self._max_loads:
            num_retained = self._bases_to_keep(loads)
            df = self._scan(loads[num_retained:]).unionByName(df)
            unique = False
            bases = (*bases[:num_retained], load_number)

        folder = _Load(bases, load_number).folder
        self._write(df if unique else self._one_per_key(df), folder, is_first=not loads)
        # Spark has already written this marker, unless it is disabled on the cluster.
        files.touch(self.spark, f"{self.root}/{folder}/_SUCCESS")
        log.info("merged load %d into %s", load_number, self.root)
        return load_number

    def unused_folders(self) -> list[str]:
        """List the load folders superseded by compaction. The table itself never deletes files."""
        loads = self._loads()
        active_folders = {load.folder for load in loads}
        return [
            f"{self.root}/{load.folder}"
            for bases in self._stored_bases()
            for load in self._finished(bases)
            if load.folder not in active_folders and load.number < loads[-1].number
        ]

    def _overlaid(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the delta into the base. For a small delta, unchanged base rows are not shuffled."""
        if not fits_one_task(delta_df) or estimate_input_bytes(
            base_df
        ) < _BASE_RATIO * estimate_input_bytes(delta_df):
            return self._one_per_key(base_df.unionByName(delta_df))
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*self._keys)
        changed_keys_df = broadcast(delta_df.select(join_key.alias("_key")))
        join_condition = join_key == col("_key")
        changed_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(delta_df)
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            self._one_per_key(changed_df)
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        overwrite_columns = [
            name for name in df.columns if name not in (*self._keys, *self._combine)
        ]
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in self._combine.items()
        ]
        grouped = df.groupBy(*self._keys)
        if overwrite_columns == ["last_load"]:
            return grouped.agg(
                F.max("last_load").alias("last_load"), *aggregates
            ).select(df.columns)
        top_row = max_by(
            struct(*overwrite_columns), struct(*self._precedence, "last_load")
        )
        return grouped.agg(top_row.alias("_winner"), *aggregates).select(
            [
                f"_winner.{name}" if name in overwrite_columns else name
                for name in df.columns
            ]
        )

    def _bases_to_keep(self, loads: Sequence[_Load]) -> int:
        sizes = [
            files.get_size_bytes(self.spark, f"{self.root}/{load.folder}")
            for load in loads
        ]
        num_retained = len(loads[-1].bases)
        while num_retained and sizes[num_retained - 1] <= _BASE_RATIO * sum(
            sizes[num_retained:]
        ):
            num_retained -= 1
        return num_retained

    def _loads(self) -> list[_Load]:
        """List the active loads, oldest first: the bases, then the deltas written since."""
        for bases in self._stored_bases():
            if latest_loads := self._finished(bases):
                older_bases = [
                    _Load(bases[:count], bases[count - 1])
                    for count in range(1, len(bases))
                ]
                return older_bases + latest_loads
        return []

    def _stored_bases(self) -> list[tuple[int, ...]]:
        """Parse the base numbers from each top-level folder name, newest first."""
        name_parts = [name.split("_") for name in files.list_dir(self.spark, self.root)]
        base_numbers = [
            tuple(map(int, parts))
            for parts in name_parts
            if all(map(_is_integer, parts))
        ]
        return sorted(base_numbers, key=lambda bases: bases[-1], reverse=True)

    def _finished(self, bases: tuple[int, ...]) -> list[_Load]:
        pattern = f"{files.literal(self.root)}/{'_'.join(map(str, bases))}/*/_SUCCESS"
        success_markers = files.glob(self.spark, pattern)
        return sorted(
            _Load(bases, int(marker.split("/")[-2])) for marker in success_markers
        )

    def _existing_loads(self) -> list[_Load]:
        if loads := self._loads():
            return loads
        raise FileNotFoundError(f"there is no keyed table at {self.root}")

    def _write(self, df: DataFrame, folder: str, is_first: bool) -> None:
        if is_first:
            self._schema = df.schema
            files.write_text(self.spark, f"{self.root}/_schema", df.schema.json())
        partition_columns = [] if self._section is None else [_PARTITION_COLUMN]
        if partition_columns:
            df = cluster_by_keys(
                df.withColumn(_PARTITION_COLUMN, self._section), _PARTITION_COLUMN
            )
        sorted_df = df.sortWithinPartitions(*partition_columns, *self._keys)
        sorted_df.write.parquet(f"{self.root}/{folder}", "overwrite", partition_columns)

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            schema_json = files.read_text(self.spark, f"{self.root}/_schema")
            self._schema = StructType.fromJson(json.loads(schema_json))
        return self._schema

    def _folders(
        self, loads: Sequence[_Load], sections: Collection[str] | None
    ) -> list[list[str]]:
        """Return a list of data folders for each load."""
        paths = [f"{self.root}/{load.folder}" for load in loads]
        if self._section is None:
            return [[path] for path in paths]
        folders_per_load = (
            files.glob(self.spark, f"{files.literal(path)}/{_PARTITION_COLUMN}=*")
            for path in paths
        )
        return [
            [
                folder
                for folder in folders
                if sections is None or _parse_partition_value(folder) in sections
            ]
            for folders in folders_per_load
        ]

    def _scan(
        self, loads: Sequence[_Load], sections: Collection[str] | None = None
    ) -> DataFrame:
        return self._read(list(chain(*self._folders(loads, sections))))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, self._stored_schema())
        reader = self.spark.read.schema(self._stored_schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(files.literal, folders))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/")[2].partition("=")[2]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        [_cast_lossless(df.schema[field.name], field.dataType) for field in schema]
    )


def _cast_lossless(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, raising an error if the cast would change a value."""
    source_col = col(field.name)
    if field.dataType.simpleString() == target_type.simpleString():
        return source_col
    cast_col = source_col.try_cast(target_type)
    # A number has many string representations, so compare strings by numeric value.
    is_string_to_numeric = isinstance(field.dataType, StringType) and isinstance(
        target_type, NumericType
    )
    comparison_type = DoubleType() if is_string_to_numeric else field.dataType
    is_lossless = source_col.isNull() | (
        cast_col.try_cast(comparison_type) == source_col.try_cast(comparison_type)
    )
    error_prefix = lit(
        f"{field.name} is stored as {target_type.simpleString()}, which cannot hold "
    )
    cast_error = raise_error(concat(error_prefix, source_col.cast("string")))
    return when(is_lossless, cast_col).otherwise(cast_error).alias(field.name)


def _is_integer(name: str) -> bool:
    return name.removeprefix("-").isdecimal()
