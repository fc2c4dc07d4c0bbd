import shutil
from pathlib import Path

import pytest

from moodtape.cli import COMMANDS, main
from moodtape.jobs.compaction import read_archive
from moodtape.plans import hourly_sql, ingest_sql, streams_sql, upkeep_sql
from moodtape.plans.catalog import named_queries
from tests.evening import POSTS, TICKS, read_stored_facts, upload_records
from tests.rows import assert_matches_sql, assert_rows, collect_sorted_rows

DICTIONARY_ARGS = "--coins @coins --lexicon @lexicon"


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Run a CLI command, expanding ``@name`` to an input table path and ``~`` to ``tmp_path``."""

    def run_command(line: str) -> None:
        args = line.replace("~", str(tmp_path)).split()
        main(
            [
                f"{data_root}/sf0.001/{arg[1:]}.parquet" if arg[0] == "@" else arg
                for arg in args
            ]
        )

    return run_command


@pytest.fixture
def assert_exported(spark, run, data_root, tmp_path):
    """Export a table from ``~/out`` with ``show`` and assert that it matches the reference SQL."""

    def compare(table_name: str, sql: str) -> None:
        run(f"show {table_name} ~/out --output ~/export")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/export"), sql, f"{data_root}/sf0.001"
        )

    return compare


def test_batch_stream_and_single_run_match_end_to_end(spark, run, tmp_path):
    run("ingest @submissions @quote_payloads ~/zone")
    run(f"hourly ~/zone ~/batch 2026-01-01T00 2026-01-02T23 {DICTIONARY_ARGS}")
    run(f"follow ~/zone ~/stream --drain {DICTIONARY_ARGS}")
    run(f"run @submissions @quote_payloads ~/other ~/single first {DICTIONARY_ARGS}")
    run(
        f"land-and-refresh @submissions @quote_payloads ~/third ~/notified first {DICTIONARY_ARGS}"
    )
    facts = collect_sorted_rows(read_stored_facts(spark, tmp_path / "batch"))
    assert_rows(read_stored_facts(spark, tmp_path / "notified"), facts)
    assert_rows(read_stored_facts(spark, tmp_path / "stream"), facts)
    assert_rows(read_stored_facts(spark, tmp_path / "single"), facts)
    run("dashboard ~/batch/snapshots ~/panels --start 2026-01-01T00")
    assert spark.read.parquet(f"{tmp_path}/panels/recent").count() == len(facts) > 0


def test_rebuild_history_matches_reference_sql(run, assert_exported):
    run(f"rebuild-history @notifications @posts @ticks ~/out {DICTIONARY_ARGS}")
    assert_exported("history", upkeep_sql.RUN_HISTORY)


def test_purge_corrects_published_facts(spark, run, data_root, tmp_path):
    run(f"publish @posts @ticks ~/out {DICTIONARY_ARGS}")
    run(f"purge @posts @ticks ~/out {DICTIONARY_ARGS}")
    columns = "coin, ingest_hour, ts_hour, sentiment_score"
    sql = f"SELECT {columns} FROM ({upkeep_sql.FACTS_CORRECTED_FOR_REMOVALS}) WHERE kept_count > 0"
    facts = read_stored_facts(spark, tmp_path / "out").select(columns.split(", "))
    assert_matches_sql(facts, sql, f"{data_root}/sf0.001")


def test_trained_model_scores_posts(spark, run, tmp_path):
    run("train @labeled_posts ~/trained 2025-12-01")
    run("catch-up @posts @ticks ~/out --model ~/trained/model --whole-text")
    assert (
        read_stored_facts(spark, tmp_path / "out").where("sentiment_score <> 0").count()
        > 0
    )


def test_compacts_one_hour_across_all_sources(spark, run, tmp_path):
    upload_records(tmp_path / "zone", POSTS + TICKS)
    run("compact ~/zone ~/archive --start 2025-11-25T22")
    archived = collect_sorted_rows(read_archive(spark, f"{tmp_path}/archive"), "source")
    assert archived == [("coingecko/bitcoin",), ("reddit/cryptocurrency",)]


@pytest.mark.parametrize(
    "line",
    [
        "land-posts @submissions ~/out",
        "land-quotes @quote_payloads ~/out --compression none --load first",
        "triggers @notifications ~/out",
        "merge-posts @posts ~/out --until 2026-01-01",
        "put-snapshots @snapshot_writes ~/out",
        "sketch-posts @posts ~/out",
        "retain @posts @ticks ~/out --now 2026-01-02 --days 1",
        "predict-direction @snapshots ~/out 2025-12-21",
        "predict-upvotes @posts ~/out 2026-01-01",
        "suggest-coins @posts ~/out 2026-01-01",
        "topics @posts @lexicon ~/out --count 3",
        "hourly-history @snapshots ~/out",
        "quality @posts @ticks ~/out",
    ],
)
def test_auxiliary_commands_write_output(run, tmp_path, line):
    run(line)
    assert any(tmp_path.glob("out/**/part-*"))


@pytest.mark.parametrize(
    ("line", "stored", "sql"),
    [
        ("triggers @notifications ~/out", "requests", ingest_sql.RECOMPUTE_REQUESTS),
        ("merge-posts @posts ~/out", "current-posts", upkeep_sql.CURRENT_POSTS),
        (
            f"publish @posts @ticks ~/out {DICTIONARY_ARGS}",
            "facts",
            hourly_sql.PARTITIONED_FACTS,
        ),
    ],
    ids=["requests", "current-posts", "facts"],
)
def test_job_output_is_exported_as_plain_parquet(
    run, assert_exported, line, stored, sql
):
    run(line)
    assert_exported(stored, sql)


STREAMS = {
    "new-posts": ("posts", "", streams_sql.FIRST_ARRIVALS),
    "changed-hours": ("notifications", "", streams_sql.HOURLY_NOTIFICATION_STATS),
    "quote-prices": ("quote_payloads", "", streams_sql.QUOTED_HOURLY_PRICES),
    "sliding-sentiment": ("posts", DICTIONARY_ARGS, streams_sql.SLIDING_SENTIMENT),
    "joined-windows": ("posts ticks", DICTIONARY_ARGS, streams_sql.JOINED_WINDOWS),
    "figures": (
        "snapshot_writes",
        "--start-from @snapshots",
        streams_sql.CORRECTED_METRICS,
    ),
    "alerts": ("snapshots", "", streams_sql.FLIP_ALERTS),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_all_available_input(
    run, assert_exported, data_root, tmp_path, name
):
    sources, options, sql = STREAMS[name]
    for source in sources.split():
        (tmp_path / source).mkdir()
        shutil.copy(f"{data_root}/sf0.001/{source}.parquet", tmp_path / source)
    source_dirs = " ".join(f"~/{source}" for source in sources.split())
    run(f"stream-{name} {source_dirs} ~/out --drain {options}")
    assert_exported(name, sql)


def test_stream_scores_uploaded_post_files(spark, run, tmp_path):
    upload_records(tmp_path / "zone", POSTS + TICKS)
    run("stream-scored-records ~/zone ~/out --drain --max-files 6 --lexicon @lexicon")
    run("show scored-records ~/out --output ~/export")
    exported = spark.read.parquet(f"{tmp_path}/export")
    assert_rows(exported.select("object_key"), [(row["object_key"],) for row in POSTS])


def test_missing_path_exits_with_one_line_error(run):
    with pytest.raises(
        SystemExit, match="moodtape hourly: there is no landing zone at"
    ):
        run("hourly ~/nowhere ~/out 2026-01-01T21 --lexicon @lexicon")


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.name, "--help"])
        assert command.purpose.split()[0] in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, run, data_root, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    run(f"query upvote_summary {data_root}/sf0.001 --output ~/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    rows = [f"| `{name}` | {query.__doc__}" for name, query in named_queries().items()]
    assert [row for row in rows if row not in docs] == []


def test_query_accepts_only_declared_parameters(spark, run, data_root, tmp_path):
    query = f"query select_coin_range {data_root}/sf0.001"
    run(
        f"{query} coin_key=ethereum start=2025-01-01 end=2026-01-01 limit=2 --output ~/out"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "coin")
        == [("ethereum",)] * 2
    )
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        run(f"{query} colour=blue")
