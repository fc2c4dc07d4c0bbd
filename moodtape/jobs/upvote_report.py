"""The upvote report: three small CSV files for each exported dataset."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape import files
from moodtape.defaults import VOTE_FIELDS
from moodtape.operators import upvotes
from moodtape.sources.exports import parse_all_formats, read_export_folder
from moodtape.sources.keyed import KeyedTable
from moodtape.sources.layout import partition_overwrite_writer
from moodtape.workspace import materialize, run_concurrently

REPORTS = {
    "summary": upvotes.summary,
    "detailed_stats": upvotes.detailed_stats,
    "upvote_distribution": upvotes.distribution,
}

_STATUS_MESSAGES = {
    "no_column": f"has none of the fields {', '.join(VOTE_FIELDS)}",
    "no_valid_rows": "has no vote that is a number of at least 0",
}
_MAX_REPORTED_FAILURES = 20

log = logging.getLogger(__name__)


class UpvoteReportError(RuntimeError):
    """Raised when some datasets fail. Reports for all other datasets have been written."""


def dataset_status_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of each dataset's ``status`` from the latest run that included it."""
    return KeyedTable(spark, f"{output_path}/statuses", ["dataset"])


def write_upvote_reports(
    exports: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write one CSV file per ``<report>/dataset=<name>/`` and return metrics for all datasets.

    A dataset whose ``status`` is not ``ok`` is skipped, and any earlier report for it is treated as
    stale. After the other datasets are written, failures are logged as an error, or raised if
    ``strict`` is set.
    """
    metrics = materialize(upvotes.compute_dataset_metrics(parse_all_formats(exports)))
    is_ok = col("status") == "ok"

    def write_report(name: str) -> None:
        report_df = REPORTS[name](metrics.where(is_ok), "dataset")
        partition_overwrite_writer(report_df, "dataset").csv(
            f"{output_path}/{name}", header=True
        )

    spark = exports.sparkSession
    failed_df = metrics.where(~is_ok)
    statuses = dataset_status_table(spark, output_path)
    reported_failures, *_ = run_concurrently(
        spark,
        lambda: failed_df.orderBy("dataset").take(_MAX_REPORTED_FAILURES),
        *(partial(write_report, name) for name in REPORTS),
    )
    statuses.merge(metrics.select("dataset", "status"), unique=True)
    error_message = "; ".join(
        f"dataset {row.dataset!r} {_STATUS_MESSAGES[row.status]}"
        for row in reported_failures
    )
    if len(reported_failures) == _MAX_REPORTED_FAILURES:
        error_message += f"; {failed_df.count()} datasets failed in all, as listed in {statuses.root}"
    if error_message and strict:
        raise UpvoteReportError(error_message)
    if error_message:
        log.error("no upvote report was written where %s", error_message)
    return metrics


def read_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the summaries of all datasets whose latest run succeeded into one DataFrame."""
    reader = spark.read.schema("metric string, value string, dataset string")
    summaries = reader.csv(files.literal(f"{output_path}/summary"), header=True)
    ok_datasets = (
        dataset_status_table(spark, output_path).read().where(col("status") == "ok")
    )
    # An empty-string partition value is read back as null.
    summaries, ok_datasets = (
        df.fillna({"dataset": ""}) for df in (summaries, ok_datasets)
    )
    return summaries.join(ok_datasets, "dataset", "left_semi").select(
        "dataset", "metric", "value"
    )


def run_upvote_report(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write reports for a directory of exported datasets, then raise if any were skipped."""
    return write_upvote_reports(
        read_export_folder(spark, input_path), output_path, strict=True
    )
