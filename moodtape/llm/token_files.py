"""Read and write token files, which store a corpus as one stream of range-coded token ids.

The stream is split into shards, one per file, and each shard into blocks of whole documents. Each
block is stored as one Parquet row, so writes get Spark's atomic commits on any file system:

    shard      index of the shard in the stream
    start      token offset of the block within its shard
    n_tokens   number of tokens in the block
    doc_ids    ids of the block's documents, in order
    lengths    number of tokens in each document
    block      token ids, encoded by ``range_coder``
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape import files
from moodtape.llm.arrays import lengths_to_offsets, slice_by_size
from moodtape.llm.corpus import document_id, freeing_shuffles, whole_text
from moodtape.llm.range_coder import decode_block, encode_block
from moodtape.llm.texts import Texts, split_batches_by_bytes
from moodtape.llm.tokenizing import TextEncoder
from moodtape.tasks import map_batches

IDS_PER_BLOCK = 2**22

_TEXT_BYTES_PER_BATCH = 10 * 2**20

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)

# Blocks are already compressed and are megabytes each, so check row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the tokens in ascending ``doc_id`` order.

    ``path`` must not already exist. A null or empty text is written as just ``eos_id``. Null ids
    sort last. Rows with the same id, including duplicates, are all written, ordered by text hash.
    Documents are never split, so a block may exceed ``block_ids`` tokens. Other columns are
    ignored, and empty input produces a directory with no blocks.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            offsets = lengths_to_offsets(lengths)
            for doc_slice in slice_by_size(lengths, block_ids):
                block = token_ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                doc_ids = batch["doc_id"][doc_slice].to_pylist()
                row = [
                    shard,
                    start,
                    len(block),
                    doc_ids,
                    lengths[doc_slice].tolist(),
                    encode_block(block),
                ]
                yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
                start += len(block)

    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    blocks_df = (
        docs.select(document_id(), whole_text(), xxhash64(whole_text()).alias("tie"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .transform(map_batches, encode_partition, from_arrow_schema(_BLOCK_SCHEMA))
    )
    try:
        with freeing_shuffles(docs.sparkSession):
            blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        broadcast_encoder.destroy()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the whole stream, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    blocks_df = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        files.literal(path)
    )
    sizes = dict(blocks_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, _, doc_ids, lengths, block in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                token_ids = decode_block(block.as_py())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": shard_starts[shard.as_py()]
                        + start.as_py()
                        + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": Texts(
                            token_ids.view(np.uint8), token_ids.itemsize * offsets
                        ).to_arrow(),
                    }
                )

    return map_batches(
        blocks_df,
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
