"""The landing zone: raw JSON files under ``<root>/raw/<source>/YYYY/MM/DD/HH/``, by UTC hour."""

import logging
import re
import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substr,
    substring_index,
    to_json,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape import files, schemas
from moodtape.defaults import MAX_FILES_PER_TRIGGER, MAX_FILE_AGE, RAW_PREFIX
from moodtape.functions.columns import ColumnLike
from moodtape.functions.hours import (
    PLAIN_PATH_FORMAT,
    collect_distinct_hours,
    build_hours_glob,
)
from moodtape.functions.object_keys import hour_path, parse_key_hour
from moodtape.sources import raw_files
from moodtape.sources.layout import (
    cluster_by_keys,
    create_empty_dataframe,
    repartition_if_small,
)
from moodtape.sources.objects import extract_valid_records, parse_objects
from moodtape.tasks import map_batches

# Gzip files are not splittable, and repetitive data compresses to a misleadingly small size. These
# limits keep a read task's workload proportional to its file count.
RECORDS_PER_FILE = 50_000
BYTES_PER_FILE = 16 * 2**20

# A source path is a feed, optionally followed by a coin or a subreddit.
_SOURCE_DEPTH = 2
_MAX_FOLDER_NAME_LENGTH = 240
_EMPTY_NAME_PLACEHOLDER = "~"

_BINARY_FILE_SCHEMA = schemas.record(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=BinaryType(),
)
_OBJECT_COLUMNS = ("object_key", "arrived_at", "file_size", "line_number", "body")

log = logging.getLogger(__name__)


def generate_load_id() -> str:
    return uuid.uuid4().hex


class LandingZone:
    """Storage for single-document JSON files uploaded by a poller and JSON Lines files written here.

    Each write is a *load* with its own ID. Tasks first write to a staging folder, and a manifest
    records the files from successful task attempts. Only then are the files moved to their hour
    folders. As a result, published files are immutable, readers never see partial files, and
    retrying a load only completes the remaining work.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root).rstrip("/")

    def land(self, records_df: DataFrame, timestamp_col: str, load: str) -> None:
        """Write records partitioned by ``source`` and ``timestamp_col``; other columns form the payload."""
        payload = struct(*records_df.drop("source", timestamp_col).columns)
        line = to_json(payload, {"ignoreNullFields": "false"})
        self.land_lines(
            records_df.select("source", timestamp_col, line.alias("line")),
            timestamp_col,
            load,
        )

    def land_lines(
        self,
        lines_df: DataFrame,
        timestamp_col: str,
        load: str,
        compression: str = "gzip",
    ) -> None:
        """Like ``land``, but for a ``line`` column of already serialized JSON."""
        folder = landing_folder(col("source"), timestamp_col)
        self.land_in_folders(
            lines_df.select(folder.alias("folder"), "line"), load, compression
        )

    def land_in_folders(
        self, lines_df: DataFrame, load: str, compression: str = "gzip"
    ) -> None:
        """Write each ``line`` to its ``folder``, a root-relative path built with ``encode_path_segment``."""
        if compression not in raw_files.COMPRESSIONS:
            raise ValueError(
                f"{compression!r} is not one of {', '.join(raw_files.COMPRESSIONS)}"
            )
        load_dir = self._home_of(load)
        if files.exists(self.spark, f"{load_dir}/finished"):
            log.info("load %s has landed in %s before", load, self.root)
            return
        if files.exists(self.spark, f"{load_dir}/staged"):
            log.warning("load %s was interrupted, and is now being completed", load)
        else:
            self._stage(lines_df, load, compression)
            files.touch(self.spark, f"{load_dir}/staged")
        publish = partial(
            raw_files.publish_files, staging=f"{load_dir}/files", root=self.root
        )
        manifest_df = self.manifest(load)
        map_batches(manifest_df, publish, manifest_df.schema).write.save(
            format="noop", mode="append"
        )
        files.touch(self.spark, f"{load_dir}/finished")
        log.info("landed load %s in %s", load, self.root)

    def manifest(self, load: str) -> DataFrame:
        """Return the ``object_key`` and ``record_count`` of each file in a load."""
        reader = self.spark.read.schema(from_arrow_schema(raw_files.MANIFEST_SCHEMA))
        return reader.parquet(files.literal(f"{self._home_of(load)}/manifest"))

    def hours_of(self, load: str) -> list[datetime]:
        """Return the distinct hours for which a load wrote files."""
        return collect_distinct_hours(
            self.manifest(load).select(parse_key_hour("object_key").alias("hour")),
            "hour",
        )

    def quarantine(self, rejected_df: DataFrame, category: str, load: str) -> None:
        """Write a load's rejected rows to the landing zone's quarantine folder."""
        rejected_df.write.mode("overwrite").parquet(
            f"{self._quarantine(category)}/load={_validate_load_id(load)}"
        )

    def quarantined(self, category: str) -> DataFrame:
        return self.spark.read.parquet(files.literal(self._quarantine(category)))

    def objects(
        self, source: str = "", hours: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Read whole files under a source recursively, listing only the folders for ``hours`` if given."""
        decoded_df = _decode_files(self._files(source, hours), self.root, by_line=False)
        return decoded_df.toDF(*_OBJECT_COLUMNS).drop("file_size", "line_number")

    def documents(
        self, source: str, hours: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Like ``objects``, but return one row per JSON line, with ``line_number`` and ``file_size``."""
        return _decode_files(self._files(source, hours), self.root, by_line=True).toDF(
            *_OBJECT_COLUMNS
        )

    def stream(self, source: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
        """Like ``documents``, but stream files as they arrive, regardless of their age."""
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(
                recursiveFileLookup=True,
                maxFilesPerTrigger=max_files,
                maxFileAge=MAX_FILE_AGE,
            )
            .load(f"{self._source_glob(source)}/*")
        )
        return _decode_files(files_df, self.root, by_line=True).toDF(*_OBJECT_COLUMNS)

    def read(
        self, source: str, schema: StructType, hours: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Read the records from valid ``documents``, decoding ``source`` to its original value."""
        parsed_df = parse_objects(
            repartition_if_small(self.documents(source, hours)), schema, source
        )
        return extract_valid_records(parsed_df, "file_size").withColumn(
            "source", decode_path("source")
        )

    def _stage(self, lines_df: DataFrame, load: str, compression: str) -> None:
        load_dir = self._home_of(load)
        binary_lines_df = lines_df.select("folder", col("line").cast("binary"))
        stage = partial(
            raw_files.stage_files,
            staging=f"{load_dir}/files",
            load=load,
            compression=compression,
            limits=(RECORDS_PER_FILE, BYTES_PER_FILE),
        )
        files.make_dirs(self.spark, f"{load_dir}/files")
        sorted_df = cluster_by_keys(binary_lines_df, "folder").sortWithinPartitions(
            "folder"
        )
        manifest_df = map_batches(
            sorted_df, stage, from_arrow_schema(raw_files.MANIFEST_SCHEMA)
        )
        manifest_df.write.mode("overwrite").parquet(f"{load_dir}/manifest")

    def _files(self, source: str, hours: Sequence[datetime] | None) -> DataFrame:
        patterns = [self._source_glob(source)]
        if hours is not None:
            hours_glob = build_hours_glob(hours, PLAIN_PATH_FORMAT)
            remaining_depth = max(0, _SOURCE_DEPTH - len(PurePosixPath(source).parts))
            patterns = [
                f"{patterns[0]}/{'*/' * depth}{hours_glob}"
                for depth in range(remaining_depth + 1)
            ]
        folders = [
            folder for pattern in patterns for folder in files.glob(self.spark, pattern)
        ]
        return (
            _read_binary_files(self.spark, folders)
            if folders
            else create_empty_dataframe(self.spark, _BINARY_FILE_SCHEMA)
        )

    def _source_glob(self, source: str) -> str:
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no landing zone at {self.root}")
        return files.literal(f"{self.root}/{RAW_PREFIX}/{source}".rstrip("/"))

    def _home_of(self, load: str) -> str:
        return f"{self.root}/_loads/{_validate_load_id(load)}"

    def _quarantine(self, category: str) -> str:
        return f"{self.root}/_quarantine/{category}"


def read_whole_files(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> DataFrame:
    """Read non-empty files in ``folders`` as ``path`` (relative to ``root``), ``modified_at`` and ``body``."""
    qualified_root = files.qualify_path(spark, root).rstrip("/")
    return _decode_files(
        _read_binary_files(spark, folders), qualified_root, by_line=False
    ).drop("length", "line_number")


def _read_binary_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([files.literal(folder) for folder in folders])


def _decode_files(files_df: DataFrame, root: str, by_line: bool) -> DataFrame:
    relative_path = substr("path", lit(len(root) + 2)).alias("path")
    projected_df = files_df.select(
        relative_path, col("modificationTime").alias("modified_at"), "length", "content"
    )
    metadata_schema = projected_df.drop("content").schema
    output_schema = schemas.record(
        metadata_schema, line_number=schemas.LONG, body=schemas.STRING
    )
    return map_batches(
        projected_df, partial(raw_files.open_files, by_line=by_line), output_schema
    )


def _validate_load_id(load: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]{0,199}", load, re.ASCII):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {load!r}"
        )
    return load


def landing_folder(source: Column, timestamp_col: str) -> Column:
    """Build the folder path for a source and time. Any source suffix after the feed is one segment."""
    feed = substring_index(source, "/", 1)
    subfolder = when(
        source != feed, encode_path_segment(substr(source, length(feed) + 2))
    )
    hour = coalesce(hour_path(timestamp_col), lit("undated"))
    return concat_ws("/", lit(RAW_PREFIX), feed, subfolder, hour)


def encode_path_segment(text: Column) -> Column:
    """Encode text as a portable, non-hidden path segment, truncating long names with a hash suffix."""
    encoded = replace(url_encode(text), lit("."), lit("%2E"))
    escaped = regexp_replace(encoded, r"\A_", "%5F")
    truncated = concat(regexp_extract(escaped, r"\A\w{0,40}", 0), lit("-"), sha1(text))
    segment = when(length(escaped) > _MAX_FOLDER_NAME_LENGTH, truncated).when(
        escaped != "", escaped
    )
    return segment.otherwise(_EMPTY_NAME_PLACEHOLDER)


def decode_path(path: ColumnLike) -> Column:
    """Decode a path whose segments were encoded with ``encode_path_segment``."""
    return coalesce(try_url_decode(replace(path, lit(_EMPTY_NAME_PLACEHOLDER))), path)
