"""Input tables, stored as ``<name>.parquet`` files or folders in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.defaults import COIN_ALIASES, PINNED_COINS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job to read the Parquet footers."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema in its files, for jobs that validate or adapt to it."""
    return spark.read.parquet(table_path(data_dir, name))


def default_coins(spark: SparkSession) -> DataFrame:
    """Build a table of the coins that are tracked by default."""
    menu_positions = {coin: position for position, coin in enumerate(PINNED_COINS, 1)}
    rows = [
        (coin, priority, aliases, None, menu_positions.get(coin))
        for priority, (coin, aliases) in enumerate(COIN_ALIASES.items(), 1)
    ]
    return spark.createDataFrame(rows, schemas.TABLES["coins"])
