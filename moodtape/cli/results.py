"""Commands that run named queries or read job output tables."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtape.cli.arguments import OUTPUT_ROOT, argument, command
from moodtape.jobs import history, hourly, post_table, triggers, upvote_report
from moodtape.plans.catalog import Query, named_queries, get_parameter_types
from moodtape.sources.keyed import KeyedTable
from moodtape.streaming import arrivals, dashboard, windows

# Maps each table name to a reader that takes the output root of the job that writes it.
STORED_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "facts": lambda spark, root: hourly.fact_table(spark, root).read(),
    "snapshots": lambda spark, root: hourly.snapshot_store(spark, root).read(),
    "history": lambda spark, root: history.history_table(spark, root).read(),
    "notifications": lambda spark, root: triggers.sent_notifications_table(
        spark, root
    ).read(),
    "requests": triggers.recorded_requests,
    "current-posts": post_table.current_posts,
    "scored-records": arrivals.scored_records,
    "new-posts": arrivals.announced_posts,
    "changed-hours": arrivals.changed_hours,
    "quote-prices": windows.quote_prices,
    "sliding-sentiment": windows.sliding_sentiment,
    "joined-windows": windows.joined_windows,
    "figures": lambda spark, root: dashboard.LiveMetrics(spark, root).read(),
    "alerts": dashboard.flip_alerts,
    "report-statuses": lambda spark, root: upvote_report.dataset_status_table(
        spark, root
    ).read(),
    "rejected-objects": lambda spark, root: hourly.object_quarantine(
        spark, root
    ).read(),
    "damage": hourly.damage_report,
    "intake": lambda spark, root: hourly.intake_table(spark, root).read(),
    "rejected-messages": lambda spark, root: triggers.message_quarantine(
        spark, root
    ).read(),
    "rejected-posts": lambda spark, root: post_table.missing_id_quarantine(
        spark, root
    ).read(),
}

OUTPUT = argument("--output", "a new folder to write all rows to, as plain Parquet")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _parse_settings(query: Query, settings: Sequence[str]) -> dict:
    param_types = get_parameter_types(query)
    params = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in param_types:
            raise SystemExit(f"{query.__name__} has no parameter {name!r}")
        parse = (
            datetime.fromisoformat
            if param_types[name] is datetime
            else param_types[name]
        )
        params[name] = parse(raw_value)
    return params


@command(needs_spark=False)
def _list(_spark: None, _args: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        param_usage = "".join(
            f" [{parameter}=]" for parameter in get_parameter_types(query)
        )
        print(f"{name}{param_usage}: {query.__doc__}")


@command(
    argument(
        "name",
        "one of those that 'list' prints",
        choices=named_queries(),
        metavar="name",
    ),
    argument("data_dir", "folder of the input tables"),
    argument(
        "settings", "parameters that 'list' shows", nargs="*", metavar="parameter=value"
    ),
    OUTPUT,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory and preview or export the result."""
    query = named_queries()[args.name]
    _write_or_show(
        query(spark, args.data_dir, **_parse_settings(query, args.settings)), args
    )


@command(
    argument("table", "one of %(choices)s", choices=STORED_TABLES, metavar="table"),
    OUTPUT_ROOT,
    OUTPUT,
)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Preview or export a job's output table."""
    _write_or_show(STORED_TABLES[args.table](spark, args.output_root), args)


@command(
    argument("table_root", "folder of a keyed table, such as <output_root>/snapshots")
)
def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a keyed table no longer references, without deleting them."""
    for folder in KeyedTable(spark, args.table_root, keys=[]).unused_folders():
        print(folder)
