"""Hashed word-count features for a vocabulary of any size.

Feature hashing lets every word contribute while bounding the size of the model, which each task
holds in memory. Only buckets seen during training become features.
"""

import zlib

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql.functions import crc32

BUCKETS = 2**18


def bucket_of(word: Column) -> Column:
    return (crc32(word) % BUCKETS).cast("string")


def bucket_name(word: str) -> str:
    """Return the hash bucket of a Python string, matching ``bucket_of``."""
    return str(zlib.crc32(word.encode()) % BUCKETS)


def build_bucket_vectorizer(input_col: str, output_col: str) -> CountVectorizer:
    return CountVectorizer(inputCol=input_col, outputCol=output_col, vocabSize=BUCKETS)
