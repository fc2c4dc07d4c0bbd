"""Benchmark decontamination using a lossless q-gram filter followed by banded alignment.

The filter follows Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
Epsilon-Matches over a Given Length" (2006). By the q-gram lemma, a passage of ``m`` characters that
occurs with ``k`` edits keeps ``m + 1 - q * (k + 1)`` of its q-grams, and these lie on ``k + 1``
adjacent diagonals.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from moodtape.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    rolling_hashes,
)
from moodtape.llm.corpus import row_key, materialize, row_as_struct, whole_text
from moodtape.llm.texts import split_batches_by_bytes
from moodtape.sources.layout import repartition_if_small
from moodtape.tasks import map_batches

_TEXT_BYTES_PER_BATCH = 2**19
_HITS_AT_ONCE = 2**20
_REGIONS_AT_ONCE = 2**12
_SPACE = ord(" ")
_MATCH_FIELDS = ("item_id", "item_start", "end", "edits")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for detecting contamination, measured in characters of normalised text.

    A passage is any window of ``passage_chars`` characters in a benchmark item. A shorter item is a
    single passage, and items below ``min_chars`` are skipped as too generic to indicate a leak. A
    match may have up to ``error_rate`` edits per character, capped so that the q-gram lemma still
    guarantees a shared q-gram. ``shard_chars`` limits the benchmark text per broadcast and does not
    affect the results.
    """

    passage_chars: int = 80
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8
    shard_chars: int = 4 * 2**20

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars <= 10_000
            or self.error_rate < 0
        ):
            raise ValueError(
                f"{self} needs 1 <= q <= min_chars <= passage_chars <= 10,000"
            )

    def edit_budgets(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(int), lengths // self.q - 1
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``matches`` for each row of ``docs``.

    Texts are lowercased, and each run of characters other than letters, marks and digits is
    collapsed to one space. Every passage is searched for. An item's passages are grouped by start
    position, in strides of half a passage length, and ``matches`` holds each group's best match
    within the edit budget: the ``item_id``, the passage's start in the item, its ``end`` in the
    document (both in code points of the original texts), and the number of ``edits``. Ties go to
    the earliest match.

    Null and empty texts never match, on either side. Null ids are reported as null but excluded
    from ``item_ids``. Duplicate documents get the same result, and benchmark items are
    deduplicated. Texts are never truncated, other columns are ignored, and an empty benchmark flags
    no documents.
    """
    matches_df = _matches(docs, benchmark, rules)
    matches_agg = sort_array(collect_set(struct(*_MATCH_FIELDS))).alias("matches")
    matches_or_empty = coalesce("matches", array())
    return (
        docs.select(row_key())
        .join(matches_df.groupBy("key").agg(matches_agg), "key", "left")
        .select(
            "key.doc_id",
            isnotnull("matches").alias("contaminated"),
            array_distinct(array_compact(matches_or_empty["item_id"])).alias(
                "item_ids"
            ),
            matches_or_empty.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated_keys = _matches(docs, benchmark, rules).select("key").distinct()
    return (
        docs.select(row_as_struct(), row_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return matches by document key, scanning the corpus map-side once per benchmark shard."""
    keyed_docs = repartition_if_small(docs.select(row_key(), whole_text()))
    items = benchmark.select(col("item_id").cast("long"), whole_text()).distinct()
    total_chars = items.agg(F.sum(length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_chars / rules.shard_chars)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    shard_matches = [
        _scan(keyed_docs, items.where(shard_id == i).toArrow(), rules)
        for i in range(num_shards)
    ]
    return reduce(DataFrame.unionByName, shard_matches)


def _scan(
    keyed_docs: DataFrame, items: pa.Table, rules: ContaminationRules
) -> DataFrame:
    sc = keyed_docs.sparkSession.sparkContext
    index = PassageIndex(items["text"].to_pylist(), rules)
    broadcast_index = sc.broadcast((items["item_id"].combine_chunks(), index))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, passage_index = broadcast_index.value
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            row, item, *match_columns = passage_index.search(
                batch["text"].to_numpy(zero_copy_only=False)
            )
            columns = [batch["key"].take(row), item_ids.take(item), *match_columns]
            yield pa.record_batch(columns, names=["key", *_MATCH_FIELDS])

    fields = [
        keyed_docs.schema["key"],
        *(StructField(name, LongType()) for name in _MATCH_FIELDS),
    ]
    try:
        return materialize(map_batches(keyed_docs, search_batches, StructType(fields)))
    finally:
        broadcast_index.destroy()


class _NormalisedTexts(NamedTuple):
    """Concatenated normalised texts, with each character's position in its original text."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters, marks and digits and maps the rest to space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    # Letters and digits are assigned only in the first four Unicode planes.
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LMN":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _normalise_texts(texts: Sequence[str]) -> _NormalisedTexts:
    codes = _case_fold_table().take(
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    )
    starts = lengths_to_offsets([len(text) + 1 for text in texts])
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    # Every text containing a word now has one trailing space; drop that as well.
    positions = keep_mask.nonzero()[0]
    counts = np.diff(np.searchsorted(positions, starts))
    positions = np.delete(positions, (np.cumsum(counts) - 1)[counts > 0])
    counts = np.maximum(counts - 1, 0)
    return _NormalisedTexts(
        codes[positions],
        lengths_to_offsets(counts),
        positions - np.repeat(starts[:-1], counts),
    )


class PassageIndex:
    """An inverted index from hashed q-grams to their positions in benchmark passages.

    Each indexed passage represents ``shifts`` windows: itself and those that start before the next
    indexed passage. Their q-grams share postings, so a window's hits are never undercounted.
    """

    def __init__(self, texts: Sequence[str], rules: ContaminationRules):
        items = _normalise_texts(texts)
        item_lengths = np.diff(items.offsets)
        stride = max(rules.passage_chars // 2, 1)
        max_start = np.maximum(item_lengths - rules.passage_chars, 0)
        passage_counts = np.where(
            item_lengths >= rules.min_chars, -(-max_start // stride) + 1, 0
        )
        self.item = np.repeat(np.arange(len(item_lengths)), passage_counts)
        start_in_item = np.minimum(
            concat_ranges(0, passage_counts) * stride, max_start[self.item]
        )
        self.codes, self.start = items.codes, items.offsets[self.item] + start_in_item
        self.origins = items.origins.astype(np.int32)
        self.shifts = np.clip(max_start[self.item] - start_in_item, 1, stride)
        self.length = np.minimum(item_lengths[self.item], rules.passage_chars)
        self.budget = rules.edit_budgets(self.length)
        self.threshold = self.length + 1 - rules.q * (self.budget + 1)
        # Bands are twice this wide and overlap by half, so one band covers all of a match's diagonals.
        self.half_band = int(self.budget.max(initial=0)) + 1
        self.reach = rules.passage_chars + stride + 2 * self.half_band
        self.q = rules.q

        qgram_counts = self.length + self.shifts - rules.q
        self.hash_bits = min(int(qgram_counts.sum()).bit_length() + 4, 24)
        slots = self._slots(items.codes)[concat_ranges(self.start, qgram_counts)]
        order = np.argsort(slots, kind="stable")
        self.posted_passage = np.repeat(
            np.arange(len(qgram_counts), dtype=np.int32), qgram_counts
        )[order]
        self.posted_place = concat_ranges(0, qgram_counts).astype(np.int16)[order]
        slot_counts = np.bincount(slots, minlength=2**self.hash_bits)
        self.is_posted = slot_counts > 0
        self.postings = lengths_to_offsets(slot_counts).astype(np.int32)

    def search(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the best match per text and indexed passage: row, item, item start, end, edits."""
        docs = _normalise_texts(texts)
        regions = self._with_common_part(docs, self._regions(docs))
        match_chunks = [np.empty((5, 0), np.int64)]
        for chunk in slice_by_size(self.shifts[regions[1]], _REGIONS_AT_ONCE):
            counts = self.shifts[regions[1, chunk]]
            (row, passage, diagonal), shift = regions[:, chunk].repeat(
                counts, 1
            ), concat_ranges(0, counts)
            start = self.start[passage] + shift
            edits, end = self._align(
                docs, row, start, self.length[passage], diagonal + shift
            )
            within_budget = edits <= self.budget[passage]
            match_chunks.append(
                np.stack([row, passage, edits, start, end])[:, within_budget]
            )
        matches = np.concatenate(match_chunks, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        row, passage, edits, start, end = matches[
            :, find_runs(matches[0], matches[1])[0]
        ]
        item_starts = self.origins[start].astype(np.int64)
        return row, self.item[passage], item_starts, docs.origins[end - 1] + 1, edits

    def _with_common_part(
        self, docs: _NormalisedTexts, regions: np.ndarray
    ) -> np.ndarray:
        """Keep regions where the substring shared by all shifts aligns within the edit budget."""
        within_budget = np.empty(regions.shape[1], bool)
        for offset in range(0, len(within_budget), _REGIONS_AT_ONCE):
            row, passage, diagonal = regions[:, offset : offset + _REGIONS_AT_ONCE]
            max_shift = self.shifts[passage] - 1
            start = self.start[passage] + max_shift
            lengths = self.length[passage] - max_shift
            edits, _ = self._align(docs, row, start, lengths, diagonal + max_shift)
            within_budget[offset : offset + _REGIONS_AT_ONCE] = (
                edits <= self.budget[passage]
            )
        return regions[:, within_budget]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (rolling_hashes(codes, self.q) * np.uint32(GOLDEN_RATIO_64 >> 32)) >> (
            32 - self.hash_bits
        )

    def _regions(self, docs: _NormalisedTexts) -> np.ndarray:
        """Return the row, passage and first diagonal of each band with enough q-gram hits.

        Hash collisions and q-grams spanning two texts only inflate counts, so no match is lost.
        """
        slots = self._slots(docs.codes)
        positions = self.is_posted.take(slots).nonzero()[0]
        posting_starts = self.postings.take(slots[positions])
        counts = self.postings.take(slots[positions] + 1) - posting_starts
        candidates = [np.empty(0, np.int64)]
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            # Overlap chunks by a band's maximum span so that every band is fully counted in one chunk.
            chunk = slice(
                np.searchsorted(positions, positions[chunk.start] - self.reach),
                chunk.stop,
            )
            candidates.append(
                self._full_bands(positions[chunk], posting_starts[chunk], counts[chunk])
            )
        bands = np.unique(np.concatenate(candidates))
        passage = bands >> 32
        diagonal = (bands & 0xFFFFFFFF) * self.half_band - self.reach

        spans = self.length[passage] + self.shifts[passage] - 1
        ends = np.minimum(diagonal + spans + 2 * self.half_band, len(docs.codes))
        first_row = np.searchsorted(docs.offsets, np.maximum(diagonal, 0), "right") - 1
        row_counts = np.searchsorted(docs.offsets, ends) - first_row
        return np.stack(
            [
                concat_ranges(first_row, row_counts),
                passage.repeat(row_counts),
                diagonal.repeat(row_counts),
            ]
        )

    def _full_bands(
        self, positions: np.ndarray, posting_starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the bands that meet the q-gram threshold, packed as (passage, lower half-band)."""
        hits = concat_ranges(posting_starts, counts)
        diagonals = np.repeat(positions + self.reach, counts) - self.posted_place.take(
            hits
        )
        passages = self.posted_passage.take(hits).astype(np.int64)
        half_bands = np.sort(passages << 32 | diagonals // self.half_band)
        run_starts, hit_counts = find_runs(half_bands)
        half_bands = half_bands[run_starts]
        thresholds = self.threshold[half_bands >> 32]
        preceding_bands = half_bands[hit_counts >= thresholds] - 1
        hit_counts[:-1] += hit_counts[1:] * (half_bands[1:] == half_bands[:-1] + 1)
        return np.concatenate([preceding_bands, half_bands[hit_counts >= thresholds]])

    def _align(
        self,
        docs: _NormalisedTexts,
        row: np.ndarray,
        start: np.ndarray,
        lengths: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each item substring within its band and return the edit distance and end offset."""
        band_width = 2 * self.half_band
        positions = diagonal + np.arange(lengths.max() + band_width)[:, None]
        in_bounds = (positions >= docs.offsets[row]) & (
            positions < docs.offsets[row + 1]
        )
        text = docs.codes.take(positions, mode="clip") * in_bounds
        pattern = self.codes.take(positions - diagonal + start, mode="clip")

        gap_costs = np.arange(band_width, dtype=np.int16)[:, None]
        costs, final_costs = np.zeros((2, band_width, len(row)), np.int16)
        for i in range(1, lengths.max() + 1):
            next_costs = costs + (text[i - 1 : i - 1 + band_width] != pattern[i - 1])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            np.copyto(final_costs, costs, where=lengths == i)
        end = diagonal + lengths + final_costs.argmin(0)
        return final_costs.min(0), np.minimum(end, docs.offsets[row + 1])
