"""Exact substring deduplication using suffix arrays partitioned by content.

Each fixed-length window selects one of its substrings as its *anchor*, based only on its content
(the mod-minimizer of Groot Koerkamp and Pibiri, 2024), so equal windows have equal anchors.
Consecutive windows usually share an anchor and are shuffled together as one *piece*.

1. For each block of documents, find the anchors that occur more than once in the corpus.
2. Shuffle the distinct pieces with those anchors into buckets, keyed by anchor.
3. In each bucket, build a suffix array to group equal windows, and report to each block which of
   its windows also occur in an earlier document.
4. Remove those windows from each block.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.recfunctions import repack_fields
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from moodtape.llm.arrays import (
    GOLDEN_RATIO_64,
    rows_to_binary,
    distinct,
    merge_spans,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    mix64,
    sliding_minimum,
    valid_window_mask,
)
from moodtape.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from moodtape.llm.parcels import Letters, MessageType
from moodtape.llm.suffix_array import build_suffix_array
from moodtape.llm.texts import Texts

# Caps both the windows per batch and the window length, so that positions fit in 16 bits.
_WINDOWS_PER_BATCH = 2**15
_SUFFIXES_PER_BATCH = 2**20

_ANCHORS = MessageType("anchors", anchor="i8", block="u4", pieces="u4")
_SHARED = MessageType("shared", anchor="i8", is_crowded="?")

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    max_anchor_pieces: int = 50_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs under a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal,
    zero-based, half-open UTF-8 byte ranges) and the ``kept`` bytes. A span may split a multi-byte
    character. Matches are found in the original input and never cross document boundaries. The
    result is exact: hashes only partition the work, and matching compares bytes. To limit skew,
    anchors with more than ``max_anchor_pieces`` pieces are partitioned by individual window.
    Neither that threshold nor ``block_bytes`` affects the result.

    Null texts are treated as empty and null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, nor is a text against itself. Texts
    are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_BATCH:
        raise ValueError(
            f"min_bytes must be from 1 to {_WINDOWS_PER_BATCH}, not {min_bytes}"
        )
    corpus = BlockedCorpus(docs, block_bytes=block_bytes)
    search = _DuplicateSpanSearch(min_bytes, max_anchor_pieces, corpus.count)
    shared_anchors = corpus.answer(
        search.find_shared_anchors, corpus.ask(search.name_anchors)
    )
    matches = corpus.answer(
        search.judge_pieces, corpus.ask(search.send_pieces, [shared_anchors])
    )
    return corpus.conclude(search.cut, [shared_anchors, matches], _RESULT_SCHEMA)


class _Pieces(NamedTuple):
    """Runs of ``counts`` windows beginning at ``starts``, with the anchor at offset ``leads``."""

    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray

    def where(self, selector: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[selector] for column in self))


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The four deduplication stages, for windows of ``length`` bytes."""

    length: int
    max_anchor_pieces: int
    buckets: int

    @property
    def _probe_bytes(self) -> int:
        """Length of the substrings whose minimum hash determines a window's anchor position."""
        return min(self.length, 7)

    @property
    def _most_windows(self) -> int:
        """Maximum windows per piece, equal to the number of anchor positions in a window."""
        return (self.length - self._probe_bytes) // 2 + 1

    @property
    def _anchor_bytes(self) -> int:
        return self.length - self._most_windows + 1

    @cached_property
    def _piece_message(self) -> MessageType:
        sender_fields = {"block": "u4", "slot": "u4", "id": "i8"}
        dtype = ("u1", (self._most_windows + self.length - 1,))
        return MessageType(
            "piece", **sender_fields, anchor="i8", count="i4", lead="i4", data=dtype
        )

    @cached_property
    def _verdict_message(self) -> MessageType:
        return MessageType("verdict", slot="u4", is_repeat=("?", (self._most_windows,)))

    def name_anchors(self, block: Block) -> Letters:
        anchors, piece_counts = np.unique(
            self._pieces(block.texts).anchors, return_counts=True
        )
        return _ANCHORS.to(
            anchors >> 32, anchor=anchors, block=block.number, pieces=piece_counts
        )

    def find_shared_anchors(self, messages: pa.Table) -> Letters:
        received = _ANCHORS.unpack(messages)
        _, inverse = distinct(received["anchor"])
        totals = np.bincount(inverse, received["pieces"])[inverse]
        shared = received[totals > 1]
        is_hot = totals[totals > 1] > self.max_anchor_pieces
        return _SHARED.to(shared["block"], anchor=shared["anchor"], is_crowded=is_hot)

    def send_pieces(self, block: Block, messages: pa.Table) -> Letters:
        pieces, first_idx, _ = self._candidates(block.texts, messages)
        starts, counts, anchor_offsets, anchors = pieces.where(first_idx)
        width = self._most_windows + self.length - 1
        data = sliding_window_view(np.pad(block.texts.data, (0, width)), width)[starts]
        return self._piece_message.to(
            anchors >> 32,
            anchor=anchors,
            block=block.number,
            slot=np.arange(len(starts)),
            id=block.ids[block.texts.rows_at(starts)],
            count=counts,
            lead=anchor_offsets,
            data=data * _prefix_mask(counts + self.length - 1, width),
        )

    def judge_pieces(self, messages: pa.Table) -> Letters:
        received = self._piece_message.unpack(messages)
        received = received.take(np.argsort(received["anchor"]))
        first_idx, inverse = distinct(
            rows_to_binary(repack_fields(received[["count", "lead", "data"]]))
        )
        pieces = received.take(first_idx)
        np.minimum.at(pieces["id"], inverse, received["id"])

        # Different anchors never share a window, so batch by anchor to keep suffix arrays small.
        min_doc_ids = np.full((len(pieces), self._most_windows), np.iinfo(np.int64).max)
        offsets = lengths_to_offsets(find_runs(pieces["anchor"])[1])
        for anchors in slice_by_size(
            np.diff(offsets) * 2 * self._most_windows, _SUFFIXES_PER_BATCH
        ):
            batch = slice(offsets[anchors.start], offsets[anchors.stop])
            is_window = _prefix_mask(pieces["count"][batch], self._most_windows)
            min_doc_ids[batch][is_window] = self._earliest_holders(pieces[batch])

        is_duplicate = min_doc_ids[inverse] < received["id"][:, None]
        matched = is_duplicate.any(1)
        return self._verdict_message.to(
            received["block"][matched],
            slot=received["slot"][matched],
            is_repeat=is_duplicate[matched],
        )

    def cut(self, block: Block, messages: pa.Table) -> pa.Table:
        texts = block.texts
        pieces, first_idx, slots = self._candidates(texts, messages)
        matches = self._verdict_message.unpack(messages)
        is_duplicate = np.zeros((len(first_idx), self._most_windows), bool)
        is_duplicate[matches["slot"]] = matches["is_repeat"]
        # Matches apply to a piece's first document in this block. In later documents, the whole
        # piece is a duplicate.
        rows = texts.rows_at(pieces.starts)
        is_later = block.ids[rows] > block.ids[rows[first_idx]][slots]
        is_duplicate = is_duplicate[slots] | _prefix_mask(
            pieces.counts * is_later, self._most_windows
        )

        piece_idx, window_idx = is_duplicate.nonzero()
        # Shift by the row index so that spans from adjacent texts are not merged.
        shifted = np.sort(
            pieces.starts[piece_idx] + window_idx + rows[piece_idx], kind="stable"
        )
        start_idx, ends = merge_spans(shifted, shifted + self.length)
        span_offsets = np.searchsorted(
            shifted[start_idx], texts.offsets + np.arange(len(texts.offsets))
        )
        rows = np.repeat(np.arange(len(block.ids)), np.diff(span_offsets))
        starts = shifted[start_idx] - rows
        ends = ends - rows
        bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(bounds, type=_SPAN_TYPE)
        )
        deduped = texts.without(starts, ends).to_arrow()
        return pa.table(
            [block.rows["doc_id"], np.diff(texts.offsets), spans, deduped],
            schema=_RESULT_SCHEMA,
        )

    def _pieces(self, texts: Texts) -> _Pieces:
        """Group all windows of the texts into runs that share an anchor."""
        is_valid = valid_window_mask(texts.offsets, self.length)
        num_probes = self.length - self._probe_bytes + 1
        # Left-shifting the multiplier discards the bytes of each 8-byte read beyond the probe.
        multiplier = np.uint64((GOLDEN_RATIO_64 << 8 * (8 - self._probe_bytes)) % 2**64)
        batches = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(is_valid) - self.length + 1, _WINDOWS_PER_BATCH):
            count = min(_WINDOWS_PER_BATCH, len(is_valid) - self.length + 1 - offset)
            hashes = texts.octets[offset : offset + count + num_probes - 1] * multiplier
            positions = np.arange(len(hashes), dtype=np.int32)
            sort_keys = (hashes >> 48).astype(np.int32) << 16 | positions
            min_positions = sliding_minimum(sort_keys, num_probes) & 0xFFFF
            needs_wrap = min_positions - positions[:count] >= self._most_windows
            anchors = min_positions - np.int32(self._most_windows) * needs_wrap
            starts, counts = find_runs(anchors, is_valid[offset : offset + count])
            pieces = np.stack([offset + starts, counts, anchors[starts] - starts])
            batches.append(pieces.compress(is_valid[offset + starts], axis=1))
        starts, counts, anchor_offsets = np.concatenate(batches, axis=1)
        anchors = self._addressed(texts, starts + anchor_offsets, self._anchor_bytes)
        return _Pieces(starts, counts, anchor_offsets, anchors)

    def _addressed(self, texts: Texts, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash substrings into 64-bit keys whose upper 32 bits are the bucket id."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, 8):
            hashes = mix64(
                hashes
                + (texts.octets[starts + offset] & 256 ** min(length - offset, 8) - 1)
            )
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _candidates(
        self, texts: Texts, messages: pa.Table
    ) -> tuple[_Pieces, np.ndarray, np.ndarray]:
        """Return the pieces with shared anchors, their first-occurrence indices and their slots.

        A piece's slot is its index among the distinct pieces.
        """
        shared = _SHARED.unpack(messages)
        pieces = self._pieces(texts)
        anchors = shared["anchor"]
        is_hot = shared["is_crowded"]
        regular_pieces = pieces.where(_is_in(pieces.anchors, anchors[~is_hot]))
        hot_pieces = pieces.where(_is_in(pieces.anchors, anchors[is_hot]))
        starts = concat_ranges(hot_pieces.starts, hot_pieces.counts)
        ones = np.ones_like(starts)
        single_windows = (
            starts,
            ones,
            ones - 1,
            self._addressed(texts, starts, self.length),
        )
        pieces = _Pieces(*map(np.concatenate, zip(regular_pieces, single_windows)))

        data, seen = texts.data.tobytes(), {}
        spans = zip(pieces.starts.tolist(), (pieces.counts + self.length - 1).tolist())
        slots = (
            seen.setdefault(data[start : start + size], len(seen))
            for start, size in spans
        )
        return pieces, *distinct(np.fromiter(slots, np.int64))

    def _earliest_holders(self, pieces: np.ndarray) -> np.ndarray:
        """Return the smallest document id containing each window of the distinct ``pieces``."""
        symbols, offsets = self._spelled(pieces)
        positions = concat_ranges(offsets[:-1], pieces["count"])
        window_by_position = np.full(len(symbols), -1, np.int32)
        window_by_position[positions] = np.arange(len(positions))
        windows = window_by_position[build_suffix_array(symbols)]
        windows = windows[windows >= 0]

        contents = sliding_window_view(symbols, self._most_windows)[positions[windows]]
        starts, sizes = find_runs(contents.view(f"S{contents[0].nbytes}").ravel())
        doc_ids = pieces["id"].repeat(pieces["count"])
        doc_ids[windows] = np.minimum.reduceat(doc_ids[windows], starts).repeat(sizes)
        return doc_ids

    def _spelled(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces as one sequence for suffix sorting, and return it with the piece offsets.

        Every window contains its entire anchor, so each distinct anchor is encoded as one symbol,
        which nearly halves the sequence. Each piece ends with a unique sentinel that sorts before
        all other symbols, so no common prefix extends into the next piece.
        """
        rows = np.arange(len(pieces))
        anchor_offsets = pieces["lead"]
        data = pieces["data"]
        anchors = sliding_window_view(data, self._anchor_bytes, axis=1)[
            rows, anchor_offsets
        ]
        width = 2 * self._most_windows
        ends = pieces["count"] + self._most_windows - 1
        before = data[:, : width - 1]
        after = data[:, self._anchor_bytes - 1 :]
        symbols = np.full((len(pieces), width), len(pieces), np.int32)
        symbols[:, :-1] += np.where(
            _prefix_mask(anchor_offsets, width - 1), before, after
        )
        symbols[rows, anchor_offsets] = (
            len(pieces) + 256 + distinct(rows_to_binary(anchors))[1]
        )
        symbols[rows, ends] = np.random.default_rng(0).permutation(rows)
        return symbols[_prefix_mask(ends + 1, width)], lengths_to_offsets(ends + 1)


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of ``width`` columns with the first ``counts[i]`` entries of row ``i`` set."""
    return np.arange(width, dtype=np.int32) < counts.astype(np.int32)[:, None]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
