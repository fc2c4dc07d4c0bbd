"""Near-duplicate detection with SimHash fingerprints and a Gray-order index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    shiftleft,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from moodtape.llm.arrays import slice_by_size, concat_ranges, find_runs
from moodtape.llm.corpus import row_key, materialize, row_as_struct, whole_text
from moodtape.llm.gray_index import GrayIndex
from moodtape.llm.texts import Texts, split_batches_by_bytes
from moodtape.operators.graphs import connected_components
from moodtape.operators.joins import join_lookup
from moodtape.sources.layout import repartition_if_small
from moodtape.tasks import map_batches

HASH_SEED = 42

_TEXT_BYTES_PER_BATCH = 2**20
_HASHES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle_words`` words and match when their Hamming
    distance is at most ``max_distance``. ``cell_size`` limits the number of fingerprints per index
    tree and does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    cell_size: int = 4096

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                f"{self} needs shingle_words >= 1 and max_distance from 0 to 63"
            )


def simhash_components(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's shingles
    (ASCII-lowercased, duplicates included); a tie leaves it clear. A text shorter than a shingle is
    treated as one shingle. ``component_id`` is the smallest ``doc_id`` in the connected component
    of matching fingerprints. The search is exact, so no match is missed.

    Null or blank text has fingerprint zero, which is matched like any other. Rows with null ids are
    also matched, but ``component_id`` is null only if every id in the component is null. Duplicate
    rows get the same result, texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, config)
    return join_lookup(
        fingerprints,
        _find_component_representatives(fingerprints, config),
        ["fingerprint"],
    ).select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per component, with all columns, choosing the smallest ``doc_id``."""

    # Joining on top-level columns lets deduplication run without shuffling the texts again.
    def flatten_key(key: Column) -> list[Column]:
        fields = isnull(key["doc_id"]), zeroifnull(key["doc_id"]), key["content"]
        return [
            field.alias(name)
            for field, name in zip(fields, ("has_no_id", "id", "content"))
        ]

    representatives = _find_component_representatives(
        _fingerprint_documents(docs, config), config
    ).select(flatten_key(col("leader")))
    keyed_docs = docs.select(row_as_struct(), *flatten_key(row_key()))
    retained_docs = keyed_docs.join(
        representatives.distinct(), representatives.columns, "left_semi"
    )
    return retained_docs.dropDuplicates(representatives.columns).select("row.*")


def _fingerprint_documents(docs: DataFrame, config: SimHash) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            texts = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
            fingerprints = compute_fingerprints(texts, config.shingle_words).view(
                np.int64
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    keyed_docs = repartition_if_small(docs.select(row_key(), whole_text()))
    return materialize(
        map_batches(
            keyed_docs,
            fingerprint_batches,
            keyed_docs.schema[:1].add("fingerprint", "long"),
        )
    )


def compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute the unsigned 64-bit SimHash fingerprint of each UTF-8 text."""
    normalized = Texts.of(
        pa.array([b" ".join(text.lower().split()) for text in texts], pa.binary())
    )
    words = normalized.words()
    data = normalized.data.tobytes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(
        np.minimum(word_counts, shingle_words) - 1, shingle_counts
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)

    digest = xxhash.xxh64_intdigest
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(text_indices), _HASHES_PER_BATCH):
        chunk = slice(offset, offset + _HASHES_PER_BATCH)
        spans = zip(
            words.starts[first_words[chunk]].tolist(),
            words.ends[last_words[chunk]].tolist(),
        )
        hashes = np.array(
            [digest(data[start:end], HASH_SEED) for start, end in spans], ">u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        for start, count in zip(*find_runs(text_indices[chunk])):
            bit_counts[text_indices[offset + start]] += bits[start : start + count].sum(
                0, np.uint16
            )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None])
        .view(">u8")
        .astype(np.uint64)
    )


def _find_component_representatives(
    fingerprints: DataFrame, config: SimHash
) -> DataFrame:
    """Map each distinct fingerprint to its component's smallest document key, null ids last."""
    sort_key = struct(isnull("key.doc_id").alias("last"), "key")
    min_keys = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_near_duplicate_edges(min_keys.select("fingerprint"), config)
    members = connected_components(edges).toDF("fingerprint", "component")
    representatives = (
        members.join(min_keys, "fingerprint").groupBy("component").agg(F.min("first"))
    )
    assignments = join_lookup(
        members, representatives.toDF("component", "leader"), ["component"]
    )
    representative = coalesce("leader", "first")["key"].alias("leader")
    return min_keys.join(assignments, "fingerprint", "left").select(
        "fingerprint", representative
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, config: SimHash
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    If the bits are split into ``max_distance + 1`` bands, matching fingerprints agree on at least
    one whole band. Fingerprints are therefore bucketed into cells by each band, and oversized cells
    are split again on the bits that still vary within them. Each task indexes its cells and emits
    at most one edge per fingerprint in each cell.
    """
    root_cell = distinct_fingerprints.withColumns(
        {"cell": lit(0), "varying": lit(-1).cast("long")}
    )
    cells = _split_cells(root_cell, config)
    leaf_cells = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_cells = materialize(
            cells.groupBy("cell")
            .agg(F.count("*").alias("members"), varying_bits.alias("varying"))
            .where(col("members") > max(config.cell_size, 2**config.max_distance))
            .drop("members")
        )
        if oversized_cells.isEmpty():
            break
        flagged_cells = materialize(
            join_lookup(cells, oversized_cells, ["cell"], "left")
        )
        leaf_cells.append(flagged_cells.where(isnull("varying")).drop("varying"))
        cells = _split_cells(flagged_cells.where(isnotnull("varying")), config)
    return (
        reduce(DataFrame.unionByName, leaf_cells, cells)
        .groupBy("cell")
        .agg(collect_set("fingerprint").alias("members"))
        .where(size("members") > 1)
        .transform(
            map_batches,
            partial(_spanning_edges, config.max_distance),
            "one long, other long",
        )
    )


def _split_cells(cells: DataFrame, config: SimHash) -> DataFrame:
    """Assign each fingerprint to one child cell per band of its cell's varying bits."""
    bands = cells.withColumn(
        "part", explode(_split_mask(col("varying"), config.max_distance + 1))
    )
    cell_id = xxhash64("cell", "part", col("fingerprint").bitwiseAND(col("part")))
    return bands.select(cell_id.alias("cell"), "fingerprint")


def _split_mask(mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_bands`` masks."""
    bit_masks = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(64))
    )

    def assign_bit(bands: Column, bit: Column) -> Column:
        return array(*(bands[i] for i in range(1, num_bands)), bands[0].bitwiseOR(bit))

    empty_bands = array_repeat(lit(0), num_bands).cast("array<long>")
    return aggregate(
        F.filter(bit_masks, lambda bit: mask.bitwiseAND(bit) != 0),
        empty_bands,
        assign_bit,
    )


def _spanning_edges(
    max_distance: int, cells: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in cells:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _HASHES_PER_BATCH):
            members = batch["members"][chunk].flatten().to_numpy()
            index = GrayIndex(members.view(np.uint64), sizes[chunk])
            roots = members[index.components(max_distance)]
            is_non_root = members != roots
            yield pa.record_batch(
                {"one": members[is_non_root], "other": roots[is_non_root]}
            )
