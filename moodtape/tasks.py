"""Helpers for running this package's code and accessing shared storage on Spark executors."""

import os
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps Hadoop-specific URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def share_package(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` so a checkout runs without installation."""
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), import_root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(rows: DataFrame, work: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this package."""
    share_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``files.qualify_path`` to an Arrow file system and a path within it."""
    scheme, authority = urlsplit(qualified_path)[:2]
    path = qualified_path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path
