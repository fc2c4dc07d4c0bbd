"""Corpus-wide key lookups, batched by blocks of documents.

A corpus has a key (a word, seed or anchor) every few bytes, and hot keys occur in a third of all
documents. Documents are therefore partitioned into blocks of a few megabytes. A block sends one
request per distinct key to the *bucket* selected by the key's hash, and the bucket responds.

Block assignment depends only on row values, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodtape.llm.corpus import document_id, whole_text
from moodtape.llm.parcels import PACKET_SCHEMA, Letters, forwarded
from moodtape.llm.texts import Texts
from moodtape.tasks import share_package

BLOCK_BYTES = 4 * 2**20

# Above this many buckets, a block would have only a few records per bucket. Messages are then
# routed through relays, which adds a shuffle but keeps packets full up to hundreds of terabytes.
MAX_DIRECT_ADDRESSES = 8192

# Per-row overhead added to the text size, so empty texts also count toward the block size.
_ROW_BYTES = 64
_COPIES_AT_ONCE = 10_000


class Block:
    """The documents of one block, ordered by ``doc_id`` with nulls last."""

    def __init__(self, rows: pa.Table):
        self.number = rows["address"][0].as_py()
        self.rows = rows.sort_by(
            [(name, "ascending") for name in rows.column_names[1:]]
        )

    @cached_property
    def texts(self) -> Texts:
        return Texts.of(self.rows["text"])

    @cached_property
    def ids(self) -> np.ndarray:
        """The ``doc_id`` values, with nulls replaced by the maximum int64."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    @property
    def copies(self) -> np.ndarray | int:
        """The number of input rows that each row represents."""
        return (
            self.rows["copies"].to_numpy() if "copies" in self.rows.column_names else 1
        )


class BlockedCorpus:
    """Documents hash-partitioned into ``count`` blocks, with the same number of buckets.

    Duplicate texts are spread across blocks by their ids. Fully identical rows hash to one block,
    so if they would exceed its size, rows are deduplicated and their results are replicated.
    """

    def __init__(
        self, docs: DataFrame, *extra_columns: Column, block_bytes: int = BLOCK_BYTES
    ):
        df = docs.select(document_id(), whole_text(), *extra_columns)
        row_hash = xxhash64("doc_id", "text")
        row_bytes = octet_length("text").cast("long") + _ROW_BYTES
        sizes = df.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = sizes.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))
        self._is_collapsed = (max_duplicate_bytes or 0) > block_bytes
        if self._is_collapsed:
            df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        self._rows = df.select(pmod(row_hash, lit(self.count)).alias("address"), "*")

    def ask(
        self, work: Callable[..., Letters], responses: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Apply ``work`` to each block, with its responses if given, and return request packets."""
        return self._post(
            lambda rows, *packets: work(Block(rows), *packets), self._sides(responses)
        )

    def answer(self, work: Callable[..., Letters], *requests: DataFrame) -> DataFrame:
        """Apply ``work`` to each bucket's rows in one or two tables and return response packets."""
        return self._post(work, requests)

    def derive(
        self,
        work: Callable[..., pa.Table],
        responses: Sequence[DataFrame],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``work`` to each block and its response packets, and return the resulting rows."""
        return by_address(
            lambda rows, packets: work(Block(rows), packets),
            self._sides(responses),
            schema,
        )

    def conclude(
        self,
        work: Callable[..., pa.Table],
        responses: Sequence[DataFrame],
        schema: pa.Schema,
    ) -> DataFrame:
        """Like ``derive``, but replicate the results of deduplicated rows.

        ``work`` must return one row per document, in block order.
        """
        if not self._is_collapsed:
            return self.derive(work, responses, schema)

        def apply_with_copies(block: Block, packets: pa.Table) -> pa.Table:
            return work(block, packets).append_column("copies", block.rows["copies"])

        copies = col("copies")
        remaining_counts = sequence(copies, lit(1), lit(-_COPIES_AT_ONCE))
        placeholders = array_repeat(
            lit(0), least(copies, lit(_COPIES_AT_ONCE)).cast("int")
        )
        return (
            self.derive(
                apply_with_copies,
                responses,
                schema.append(pa.field("copies", pa.int64())),
            )
            .withColumn("copies", explode(remaining_counts))
            .repartition("doc_id", "copies", xxhash64(*schema.names))
            .withColumn("copies", explode(placeholders))
            .drop("copies")
        )

    def _sides(self, responses: Sequence[DataFrame]) -> list[DataFrame]:
        return (
            [self._rows, reduce(DataFrame.unionByName, responses)]
            if responses
            else [self._rows]
        )

    def _post(
        self, work: Callable[..., Letters], sides: Sequence[DataFrame]
    ) -> DataFrame:
        if self.count <= MAX_DIRECT_ADDRESSES:
            return by_address(
                lambda *tables: work(*tables).parcels(), sides, PACKET_SCHEMA
            )
        fanout = math.isqrt(self.count)

        def route_to_relays(*tables: pa.Table) -> pa.Table:
            return (
                work(*tables)
                .via_relays(tables[0]["address"][0].as_py(), fanout)
                .parcels()
            )

        return by_address(
            forwarded,
            [by_address(route_to_relays, sides, PACKET_SCHEMA)],
            PACKET_SCHEMA,
        )


def by_address(
    work: Callable[..., pa.Table], sides: Sequence[DataFrame], schema: pa.Schema
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``address`` and apply ``work`` to each group."""
    spark = sides[0].sparkSession
    share_package(spark)

    def group_by_address(df: DataFrame) -> GroupedData:
        # Assign addresses to partitions round-robin; hash partitioning would cause skew.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed_df = df.withColumn("address", col("address").cast("int"))
        return keyed_df.repartitionById(num_partitions, col("address")).groupBy(
            "address"
        )

    first, *rest = map(group_by_address, sides)
    if rest:
        cogrouped = first.cogroup(*rest)
        return cogrouped.applyInArrow(
            lambda left, right: work(left, right), from_arrow_schema(schema)
        )
    return first.applyInArrow(lambda table: work(table), from_arrow_schema(schema))
