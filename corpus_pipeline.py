"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one. All but the last return only the columns of
``documents``. The first stage drops null texts and the second drops duplicate rows. Null ids,
languages and sources pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from moodtape.llm import queries
from moodtape.llm.corpus import read_corpus_table, materialize
from moodtape.llm.decontamination import drop_contaminated
from moodtape.llm.mixing import assign_round_robin_weights, mix_documents
from moodtape.llm.quality import clean_documents
from moodtape.llm.simhash import drop_near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that fail quality rules or end up too short."""
    cleaned_df = clean_documents(docs.select(COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), queries.NEAR_DUPLICATES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero to two times."""
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(docs.select(COLUMNS), weights, queries.TRAINING_MIX)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_path: str | None = None
) -> DataFrame:
    """Write all rows to token files and return an index built by reading the files back."""
    return queries.write_and_index_token_files(docs, token_path)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet.

    Token files are written to ``token_path``, which must be new, or by default to the shared
    directory.
    """
    *selection_stages, (_, encode) = PIPELINE_STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(encode(spark, docs, sf_dir, token_path))
