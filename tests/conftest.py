import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from moodtape import workspace
from moodtape.operators import joins
from moodtape.operators.scoring import lexicon_scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.session import build_session
from moodtape.sources.tables import default_coins
from tests.awkward import generate_edge_case_tables, write_tables
from tests.rows import LEXICON, table

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "moodtape-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    workspace.cleanup_temp_folders()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tagger(spark) -> CoinTagger:
    return CoinTagger(default_coins(spark))


@pytest.fixture(scope="session")
def scorer(spark):
    return lexicon_scorer(table(spark, "lexicon", LEXICON))


@pytest.fixture(scope="session")
def rules(tagger, scorer) -> dict:
    return {"tagger": tagger, "scorer": scorer}


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def broadcasting(monkeypatch):
    """Force the large-table code path while still allowing lookup tables to be broadcast."""
    monkeypatch.setattr(joins, "fits_one_task", lambda df: False)


@pytest.fixture
def salting(setting, monkeypatch):
    """Force salted joins by disabling broadcasts and lowering the hot-key threshold."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
