"""Queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from moodtape import workspace
from moodtape.llm.corpus import read_corpus_table
from moodtape.llm.decontamination import find_contamination
from moodtape.llm.lm_scoring import score_texts
from moodtape.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from moodtape.llm.passage_dedup import remove_repeated_passages
from moodtape.llm.quality import evaluate_quality
from moodtape.llm.simhash import SimHash, simhash_components
from moodtape.llm.suffix_dedup import remove_repeated_strings
from moodtape.llm.token_files import read_token_files, write_token_files
from moodtape.llm.tokenizing import WordEncoder

NEAR_DUPLICATES = SimHash(shingle_words=4, max_distance=4)
TRAINING_MIX = MixConfig(volume=1.5, max_copies=2)
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 1
FOLDS, HELD_OUT_FOLD = 7, 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict after per-source boilerplate removal."""
    return evaluate_quality(_read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    return simhash_components(_read_documents(spark, data_dir), NEAR_DUPLICATES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in earlier documents."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def repeated_string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a hash of the remaining text.

    Substrings of 50 or more bytes are removed if they appear in an earlier document.
    """
    return remove_repeated_strings(
        _read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a passage with each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six of the seven corpus folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return score_texts(_read_documents(spark, data_dir), held_out=fold == HELD_OUT_FOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in a training mix 1.5 times the size of the corpus."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum."""
    return write_and_index_token_files(_read_documents(spark, data_dir))


def write_and_index_token_files(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``path`` defaults to a temporary directory in the shared workspace. ``tokenizer_dir`` contains
    the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or f"{workspace.create_temp_folder(spark, 'tokens')}/shards"
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    write_token_files(docs, path, WordEncoder(vocab_path), END_ID)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
