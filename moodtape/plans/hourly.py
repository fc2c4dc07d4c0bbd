"""Hourly facts, their sentiment and price aggregates, and the jobs that maintain them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from moodtape import schemas
from moodtape.defaults import POLLED_POST_SOURCE, PRICE_FEED
from moodtape.functions.hours import collect_distinct_hours
from moodtape.functions.numbers import parse_double
from moodtape.functions.text import full_text
from moodtape.jobs import late_hours, triggers
from moodtape.jobs.end_to_end import (
    split_into_loads,
    land_notify_refresh,
    run_poll_pipeline,
)
from moodtape.jobs.hourly import (
    fact_table,
    publish,
    run_hours,
    process_raw_objects,
    snapshot_store,
)
from moodtape.jobs.ingest import land_archive
from moodtape.operators import hourly
from moodtape.operators.scoring import lexicon_scorer
from moodtape.plans.inputs import Inputs
from moodtape.sources.landing import landing_folder, generate_load_id
from moodtape.workspace import create_temp_folder, run_concurrently


def sentiment_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly sentiment and average price per coin, directly from the input tables."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.spread("posts")
    ticks = inputs.table("ticks")
    return hourly.hourly_facts(posts, ticks, **inputs.rules())


def sentiment_by_coin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by coin and ingest hour, with positive and negative counts."""
    inputs = Inputs(spark, data_dir)
    return hourly.hourly_sentiment(inputs.spread("posts"), **inputs.rules())


def deduped_sentiment_by_coin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sentiment after deduplicating posts within each ingest hour."""
    inputs = Inputs(spark, data_dir)
    return hourly.deduplicated_hourly_sentiment(inputs.table("posts"), **inputs.rules())


def whole_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default hourly sentiment with scores from the title and untruncated text."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.spread("posts").withColumn("full_text", full_text())
    full_text_scorer = lexicon_scorer(
        inputs.table("lexicon"), "full_text", max_chars=None
    )
    return hourly.compare_scorers(posts, **inputs.rules(), candidate=full_text_scorer)


def hourly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per coin and hour."""
    return hourly.hourly_prices(Inputs(spark, data_dir).table("ticks"))


def event_time_sentiment_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly sentiment and price on event time rather than ingest time."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.table("posts")
    ticks = inputs.table("ticks")
    return hourly.event_time_facts(posts, ticks, **inputs.rules())


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage by coin and hour, flagging missing posts or prices."""
    inputs = Inputs(spark, data_dir)
    return hourly.join_coverage(
        inputs.spread("posts"), inputs.table("ticks"), inputs.tagger()
    )


def hourly_sentiment_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds as gzip JSON, run the hourly job on every hour, and return its fact table."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.as_stored("posts")
    ticks = inputs.table("ticks")
    landing_dir = create_temp_folder(spark, "landing")
    output_dir = create_temp_folder(spark, "hourly")
    _, hours, rules = run_concurrently(
        spark,
        lambda: land_archive(posts, ticks, landing_dir),
        lambda: collect_distinct_hours(hourly.last_arrivals(posts, ticks)),
        inputs.rules,
    )
    run_hours(spark, landing_dir, output_dir, hours, **rules)
    return fact_table(spark, output_dir).read()


def notified_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds and run the hourly job for the hours that have file notifications."""
    inputs = Inputs(spark, data_dir)
    landing_dir = create_temp_folder(spark, "landing")
    output_dir = create_temp_folder(spark, "hourly")
    *_, rules = run_concurrently(
        spark,
        lambda: land_archive(inputs.table("posts"), inputs.table("ticks"), landing_dir),
        lambda: triggers.request_recomputes(inputs.spread("notifications"), output_dir),
        inputs.rules,
    )
    triggers.process_pending_requests(
        spark, output_dir, landing_dir, output_dir, **rules
    )
    return fact_table(spark, output_dir).read().select(*schemas.FACT.names)


def raw_files_to_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on raw files, quarantining those with corrupt bodies or invalid keys."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "hourly")
    process_raw_objects(inputs.spread("raw_objects"), output_dir, **inputs.rules())
    return fact_table(spark, output_dir).read().select(*schemas.FACT.names)


def publish_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every hour into a copy of the snapshot store, and return the store."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "hourly")
    store = snapshot_store(spark, output_dir)
    _, rules = run_concurrently(
        spark, lambda: store.create(inputs.table("snapshots")), inputs.rules
    )
    write_result = publish(
        inputs.spread("posts"), inputs.table("ticks"), output_dir, **rules
    )
    outcomes = store.outcomes(write_result)
    numeric_columns = {
        name: parse_double(outcomes, name) for name in ("price_usd", "sentiment_score")
    }
    snapshots = outcomes.withColumns(
        {**numeric_columns, "published": col("outcome") != "kept"}
    )
    return snapshots.drop("last_write_id", "outcome")


def rerun_late_hours(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2026, 1, 1, 0, 30)
) -> DataFrame:
    """Build facts as of ``cut_off``, reprocess hours with late data, and report restatements."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "hourly")
    feeds = inputs.spread("posts"), inputs.table("ticks")
    rules = inputs.rules()
    late_hours.refresh_changed_hours(*feeds, output_dir, until=cut_off, **rules)
    refresh_result = late_hours.refresh_changed_hours(*feeds, output_dir, **rules)
    return late_hours.build_restatement_report(
        fact_table(spark, output_dir).read(), refresh_result
    )


def poll_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from poll responses through facts and snapshots to coin metrics."""
    inputs = Inputs(spark, data_dir)
    metrics = run_poll_pipeline(
        inputs.table("submissions"),
        inputs.spread("quote_payloads"),
        create_temp_folder(spark, "landing"),
        create_temp_folder(spark, "hourly"),
        generate_load_id(),
        **inputs.rules(),
    )
    return metrics.drop("latest_sample_count")


def land_notify_refresh_job(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Land, notify and recompute for each load, then return the facts with their source paths."""
    inputs = Inputs(spark, data_dir)
    landing_dir = create_temp_folder(spark, "landing")
    output_dir = create_temp_folder(spark, "hourly")
    rules = inputs.rules()
    polls = (inputs.table("submissions"), inputs.spread("quote_payloads"))
    for load in split_into_loads(*polls, loads):
        land_notify_refresh(*load, landing_dir, output_dir, generate_load_id(), **rules)
    price_source = concat(lit(f"{PRICE_FEED}/"), "coin")
    return (
        fact_table(spark, output_dir)
        .read()
        .select(
            "coin",
            "ingest_hour",
            landing_folder(lit(POLLED_POST_SOURCE), "ingest_hour").alias("input_path"),
            landing_folder(price_source, "ingest_hour").alias("price_path"),
            *schemas.MEASURES.names,
        )
    )
