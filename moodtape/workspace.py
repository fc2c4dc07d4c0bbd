"""Intermediate tables, written to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodtape import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_folders: list[files.OwnedDirectory] = []


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="moodtape-"))
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint root, kept until ``cleanup_temp_folders`` is called."""
    folder = files.OwnedDirectory(spark, get_checkpoint_root(spark), purpose)
    _temp_folders.append(folder)
    return folder.path


def cleanup_temp_folders() -> None:
    """Delete folders from ``create_temp_folder``. DataFrames that read them become unusable."""
    while _temp_folders:
        _temp_folders.pop().remove()


def store(rows: DataFrame, folder: str, name: str, replace: bool = False) -> DataFrame:
    """Write ``rows`` to the Parquet table ``name`` in ``folder`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, truncating its lineage and giving Spark accurate size statistics."""
    return store(rows, create_temp_folder(rows.sparkSession, "step"), "rows")


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that streams do not accumulate them."""
    folder = files.OwnedDirectory(
        rows.sparkSession, get_checkpoint_root(rows.sparkSession), "step"
    )
    try:
        yield store(rows, folder.path, "rows")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        # Cache eagerly, or concurrent writes would each compute the rows on different executors.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
