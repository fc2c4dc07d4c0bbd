"""Upvote statistics for the exported datasets and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from moodtape.jobs.upvote_report import read_summaries, write_upvote_reports
from moodtape.operators import upvotes
from moodtape.operators.estimates import upvote_quantiles
from moodtape.plans.inputs import Inputs
from moodtape.sources.exports import parse_export_records
from moodtape.workspace import create_temp_folder


def scan_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export files of unknown format as multi-line JSON, falling back to CSV."""
    return parse_export_records(Inputs(spark, data_dir).spread("export_files"))


def upvote_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV reports for each exported dataset and return its metrics and status."""
    exports = Inputs(spark, data_dir).spread("export_files")
    return write_upvote_reports(exports, create_temp_folder(spark, "upvote-report"))


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV reports and read back the summary of each reportable dataset."""
    output_dir = create_temp_folder(spark, "upvote-report")
    write_upvote_reports(Inputs(spark, data_dir).spread("export_files"), output_dir)
    return read_summaries(spark, output_dir)


def upvote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's four summary metrics over the entire live feed."""
    return upvotes.summary(
        upvotes.compute_upvote_metrics(Inputs(spark, data_dir).table("posts"))
    )


def upvote_stats_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upvote statistics and bucket counts for each subreddit in the live feed."""
    posts = Inputs(spark, data_dir).table("posts")
    metrics = upvotes.compute_upvote_metrics(
        posts, lower("subreddit").alias("subreddit")
    )
    return metrics.drop("upvote_column_used")


def approx_upvote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail upvote quantiles per subreddit, which means and buckets obscure."""
    return upvote_quantiles(Inputs(spark, data_dir).table("posts"))
