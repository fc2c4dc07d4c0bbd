"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and has its own checksums, so it can be decoded independently.
Its ids are split into *lanes* that advance in lockstep: each lane has its own coder and contexts,
and all lanes update one shared model. A step therefore takes only a few vectorized operations,
regardless of the number of lanes.

Block layout (little-endian):

    header     "MTRC", version, id count, lane count, alphabet bytes, ids' CRC-32 (uint32 each)
    alphabet   zlib-compressed bitmap of the ids present
    lengths    number of words in each lane (uint32)
    words      encoded lanes, concatenated (uint32, most significant word first)
    checksum   CRC-32 of all of the above (uint32)
"""

import struct
import zlib

import numpy as np

from moodtape.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

MAX_ID = 2**21 - 1

_MAGIC, _VERSION = b"MTRC", 1
_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")

_MAX_LANES, _IDS_PER_LANE = 8192, 512
_WEIGHT_BITS = 8
_PAIR_SLOT_BITS = 17
_REFRESH_STEPS = 32

# A coder's range starts at 2**63 and is renormalized by one word when it falls below 2**31.
_FULL_RANGE, _LOW_BITS, _WORD_BITS = 2**63, 31, 32
_LOW_MASK = 2**_LOW_BITS - 1
_WORD_MASK = 2**_WORD_BITS - 1


class CorruptBlock(ValueError):
    """Raised when a block fails checksum validation or has an unknown format."""


class _ContextPredictor:
    """Predicts the most likely next symbol for each context, with a confidence from 0 to 3."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.symbols, self.confidence = (
            self._entries >> 2,
            self._entries.astype(np.uint8) & 3,
        )

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss; a miss at 0 replaces the prediction."""
        is_replaced = ~hit & (self.confidence == 0)
        delta = (hit & (self.confidence < 3)).view(np.int8) - (
            ~(hit | is_replaced)
        ).view(np.int8)
        self._entries += (symbols - self.symbols) * (
            4 * is_replaced.view(np.int8)
        ) + delta
        self._table[self._contexts] = self._entries


class _ContextMixingModel:
    """A linear mixture of order-0 counts with order-1 and order-2 predictions.

    Weights are learned per *state*: the two confidences and whether the predictions agree. Only
    integer arithmetic is used, so every machine derives the same intervals out of ``2**bits``.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._scale_bits = min(alphabet_size.bit_length() + 5, 22)
        self.bits = self._scale_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._outcomes = np.tile([8, 1, 1, 0], (32, 1))
        self._order1 = _ContextPredictor(alphabet_size)
        self._order2 = _ContextPredictor(2**_PAIR_SLOT_BITS)
        self._last = np.zeros(num_lanes, np.int32)
        self._unlearnt, self._steps = [], 0
        self._refresh()
        self._predict(self._last)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        Each prediction adds its weight at the start of its symbol's interval. Subtracting those two
        segments maps a point into the plain order-0 table.
        """
        pred1 = self._order1.symbols
        pred2 = self._order2.symbols
        pred2_first = pred2 < pred1
        offset1 = (
            points
            - self._weight0 * self._starts.take(pred1)
            - self._weight2 * pred2_first
        )
        offset2 = (
            points
            - self._weight0 * self._starts.take(pred2)
            - self._weight1 * ~pred2_first
        )
        added_weight = np.minimum(offset1 * (offset1 > 0), self._weight1)
        added_weight += np.minimum(offset2 * (offset2 > 0), self._weight2)
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._owners.take((points - added_weight) // self._weight0)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current interval start and size of each lane's symbol and update the model."""
        pred1 = self._order1.symbols
        pred2 = self._order2.symbols
        hit1 = pred1 == symbols
        hit2 = pred2 == symbols
        indices = symbols.astype(np.intp)
        starts = self._weight0 * self._starts.take(indices)
        starts += self._weight1 * (pred1 < symbols) + self._weight2 * (pred2 < symbols)
        sizes = self._weight0 * self._sizes.take(indices)
        sizes += self._weight1 * hit1 + self._weight2 * hit2

        self._order1.learn(symbols, hit1)
        self._order2.learn(symbols, hit2)
        outcomes = 4 * self._states + 2 * hit2.view(np.uint8) + hit1.view(np.uint8)
        self._unlearnt.append((indices, outcomes))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._predict(symbols)
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self, symbols: np.ndarray) -> None:
        pair_hash = (self._last << 16 ^ symbols).view(np.uint32) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        self._last = symbols
        self._order1.look_up(symbols)
        self._order2.look_up(pair_hash >> (32 - _PAIR_SLOT_BITS))
        agree = (self._order1.symbols == self._order2.symbols).view(np.uint8)
        self._states = 8 * self._order1.confidence + 2 * self._order2.confidence + agree
        weights = self._weights.take(self._states)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & (2**_WEIGHT_BITS - 1)
        self._weight0 = 2**_WEIGHT_BITS - weight1 - weight2
        self._weight1, self._weight2 = (
            weight1 << self._scale_bits,
            weight2 << self._scale_bits,
        )

    def _refresh(self) -> None:
        """Apply buffered observations, then rebuild the order-0 table and the mixing weights."""
        if self._unlearnt:
            symbols, outcomes = map(np.concatenate, zip(*self._unlearnt))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearnt.clear()
        scale = 2**self._scale_bits
        sizes = 1 + self._counts * (scale - len(self._counts)) // self._counts.sum()
        sizes[sizes.argmax()] += scale - sizes.sum()
        self._sizes, self._starts = sizes.astype(np.int32), lengths_to_offsets(
            sizes
        ).astype(np.int32)
        self._owners = None

        _, only1, only2, both = self._outcomes.T
        hits = np.stack([2 * only1 + both, 2 * only2 + both])
        weight1, weight2 = hits * (2**_WEIGHT_BITS - 1) // (2 * self._outcomes.sum(1))
        self._weights = (weight1 << _WEIGHT_BITS | weight2).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of ids from 0 to ``MAX_ID`` as a self-contained block."""
    if len(ids) == 0 or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"a block takes one or more ids from 0 to {MAX_ID}")
    ids = np.ascontiguousarray(ids, "<u4")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes = min(-(-len(ids) // _IDS_PER_LANE), _MAX_LANES)
    symbols = np.zeros((num_lanes, -(-len(ids) // num_lanes)), np.int32)
    symbols.reshape(-1)[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]

    lengths, words = _encode_lanes(
        symbols.T.copy(), _ContextMixingModel(int(is_present.sum()), num_lanes)
    )
    alphabet = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(
        _MAGIC, _VERSION, len(ids), num_lanes, len(alphabet), zlib.crc32(ids)
    )
    body = b"".join([header, alphabet, lengths.astype("<u4"), words.astype("<u4")])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Validate and decode a block, returning its ids as little-endian uint32."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if len(body) < _HEADER.size or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlock("the block's bytes do not match their checksum")
    magic, version, num_ids, num_lanes, alphabet_bytes, ids_checksum = (
        _HEADER.unpack_from(body)
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlock(f"unknown block format {magic!r}, version {version}")
    data_offset = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(zlib.decompress(body[_HEADER.size : data_offset]), np.uint8)
    alphabet = np.unpackbits(bitmap).nonzero()[0].astype("<u4")
    lengths, words = np.split(
        np.frombuffer(body, "<u4", offset=data_offset), [num_lanes]
    )

    symbols = _decode_lanes(
        lengths,
        words,
        -(-num_ids // num_lanes),
        _ContextMixingModel(len(alphabet), num_lanes),
    )
    ids = alphabet[symbols.T.reshape(-1)[:num_ids]]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _encode_lanes(
    steps: np.ndarray, model: _ContextMixingModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one row of symbols per step; return per-lane word counts and concatenated words."""
    lanes = np.arange(steps.shape[1])
    low, width = np.zeros(len(lanes), np.uint64), np.full(
        len(lanes), _FULL_RANGE, np.uint64
    )
    emitted = []

    def emit(selected_lanes: np.ndarray) -> None:
        lows = low.take(selected_lanes)
        emitted.append((selected_lanes, lows >> _LOW_BITS))
        low[selected_lanes] = (lows & _LOW_MASK) << _WORD_BITS

    for symbols in steps:
        starts, sizes = model.advance(symbols)
        width >>= model.bits
        low += width * starts
        width *= sizes
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        emit(renorm_lanes)
        width[renorm_lanes] <<= _WORD_BITS
    emit(lanes)
    emit(lanes)

    lane_ids, words = map(np.concatenate, zip(*emitted))
    words = words[np.argsort(lane_ids.astype(np.uint16), kind="stable")]
    # Propagate each word's 33rd bit as a carry into the previous word. A lane's first word never
    # has a carry.
    while (carries := words >> _WORD_BITS).any():
        words &= _WORD_MASK
        words[:-1] += carries[1:]
    return np.bincount(lane_ids), words


def _decode_lanes(
    lengths: np.ndarray, words: np.ndarray, num_steps: int, model: _ContextMixingModel
) -> np.ndarray:
    """Decode ``num_steps`` rows of symbols, with one column per lane."""
    words = words.astype(np.uint64)
    # The coder's window is one bit short of two words, so each refill spans two words.
    refills = (words[:-1] & 1) << _LOW_BITS | words[1:] >> 1
    cursors = lengths_to_offsets(lengths)[:-1]
    code = (words[cursors] >> 1) << _WORD_BITS | refills[cursors]
    width = np.full(len(lengths), _FULL_RANGE, np.uint64)
    steps = np.empty((num_steps, len(lengths)), np.int32)
    for symbols in steps:
        width >>= model.bits
        symbols[:] = model.symbols_at((code // width).astype(np.int32))
        starts, sizes = model.advance(symbols)
        code -= width * starts
        width *= sizes
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        cursors[renorm_lanes] = next_cursors = cursors.take(renorm_lanes) + 1
        code[renorm_lanes] = code.take(renorm_lanes) << _WORD_BITS | refills.take(
            next_cursors
        )
        width[renorm_lanes] <<= _WORD_BITS
    return steps
