"""Shared input loading for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators.dashboard import normalize_snapshots
from moodtape.operators.scoring import Scorer, lexicon_scorer
from moodtape.operators.tagging import CoinTagger
from moodtape.sources.layout import repartition_if_small
from moodtape.sources.tables import read_with_inferred_schema, read_table
from moodtape.workspace import run_concurrently


@dataclass(frozen=True)
class Inputs:
    """Loads tables from a data directory and builds the tagger and scorer from lookup tables."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def as_stored(self, name: str) -> DataFrame:
        return read_with_inferred_schema(self.spark, self.data_dir, name)

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize per-row text processing."""
        return repartition_if_small(self.table(name))

    def history(self) -> DataFrame:
        return normalize_snapshots(self.as_stored("snapshots"))

    def tagger(self) -> CoinTagger:
        return CoinTagger(self.table("coins"))

    def scorer(self) -> Scorer:
        return lexicon_scorer(self.table("lexicon"))

    def rules(self) -> dict:
        """Load the ``tagger`` and ``scorer`` concurrently and return them as keyword arguments."""
        tagger, scorer = run_concurrently(self.spark, self.tagger, self.scorer)
        return {"tagger": tagger, "scorer": scorer}
