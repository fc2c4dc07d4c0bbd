"""Score texts with a byte-level context-tree model and a word-level unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, zeroifnull

from moodtape import workspace
from moodtape.llm.arrays import distinct, valid_window_mask
from moodtape.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, by_address
from moodtape.llm.context_tree import MAX_DEPTH, compute_code_lengths
from moodtape.llm.corpus import freeing_shuffles, materialize
from moodtape.llm.parcels import Letters, MessageType
from moodtape.llm.texts import Texts

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY_BYTE = 0xFF

# Words and n-grams share one table. A word's key is its hash with the sign bit set.
_END_TOKEN = -(2**63)
_HASH_PRIME = 1_000_000_007

_COUNTS_MESSAGE = MessageType("tallies", key="i8", count="u8", block="u4", slot="u4")
_VALUES_MESSAGE = MessageType("values", slot="u4", value="f8")
_TOTALS_SCHEMA = pa.schema({"key": pa.int64(), "count": pa.int64()})
_DOC_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "n_bytes": pa.int64(),
        "bits": pa.float64(),
    }
)


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, then score every row.

    Texts are ASCII-lowercased. ``score`` is the log10 probability of a text's bytes and end marker
    under context-tree weighting with ``depth`` bytes of context, and ``bits_per_byte`` is the
    equivalent code length per byte. The model is the posterior given the training texts; it does
    not adapt to the text being scored.

    ``base_score`` is the log10 probability of the words and an end token under a unigram model with
    add-one smoothing and one extra type for unknown words. ``n_tokens`` counts those tokens,
    ``n_known`` the ones seen in training, and ``train_tokens`` all training tokens. Words are
    identified by 63-bit hashes. No word or context is pruned, and both models stay distributed.

    A null text is treated as empty, so only its end marker is scored. A null ``held_out`` is
    treated as false. Duplicate rows count once per occurrence. With no training data, every byte
    costs 8 bits. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}, not {depth}")
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    blocks = BlockedCorpus(docs, is_held_out, block_bytes=block_bytes)
    num_buckets = blocks.count
    key = col("key")
    count = col("count")

    block_counts = blocks.ask(
        lambda block: _count_block_keys(block, depth, num_buckets)
    )
    with freeing_shuffles(docs.sparkSession), workspace.temporary(
        block_counts
    ) as partial_counts:
        totals = materialize(
            by_address(_aggregate_counts, [partial_counts], _TOTALS_SCHEMA)
        )
        word_counts = totals.where(key < 0)
        train_tokens, vocab_size = word_counts.agg(
            zeroifnull(F.sum(count)), count_if(count > 0)
        ).first()
        values = word_counts.union(
            compute_code_lengths(totals.where(key >= 0).toDF("gram", "count"), depth)
        )
        bucket_id = pmod(key, lit(_HASH_PRIME)) % num_buckets
        values = values.select(bucket_id.alias("address"), key, count.alias("value"))
        responses = materialize(blocks.answer(_look_up_values, partial_counts, values))

    doc_sums = blocks.conclude(
        lambda block, messages: _sum_per_document(block, messages, depth),
        [responses],
        _DOC_SUMS_SCHEMA,
    )
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return doc_sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all words and end tokens, with per-text offsets."""
    words = texts.words()
    keys = texts.hashes(words.starts, words.ends).view(np.int64) | _END_TOKEN
    terminated_keys = np.insert(keys, words.offsets[1:], _END_TOKEN)
    return terminated_keys, words.offsets + np.arange(len(words.offsets))


def _extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and each end marker, with per-text offsets."""
    rows = np.arange(len(texts.offsets))
    pad_positions = np.concatenate(
        [texts.offsets[:-1].repeat(depth), texts.offsets[1:]]
    )
    padded = Texts(
        np.insert(texts.data, pad_positions, BOUNDARY_BYTE),
        texts.offsets + (depth + 1) * rows,
    )
    ngrams = padded.octets[valid_window_mask(padded.offsets, depth + 1)].byteswap(
        inplace=True
    )
    ngrams >>= 8 * (7 - depth)
    return ngrams.view(np.int64), texts.offsets + rows


def _count_block_keys(block: Block, depth: int, num_buckets: int) -> Letters:
    """Emit each distinct key in a block with its count in the training texts, which may be 0."""
    texts = block.texts.lower()
    train_weights = np.where(block.rows["held_out"].to_numpy(), 0.0, block.copies)
    keys, counts = [], []
    for all_keys, offsets in (_tokens(texts), _extract_ngrams(texts, depth)):
        first_indices, inverse = distinct(all_keys)
        keys.append(all_keys[first_indices])
        counts.append(np.bincount(inverse, train_weights.repeat(np.diff(offsets))))
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    bucket_ids = keys % _HASH_PRIME % num_buckets
    slots = np.arange(len(keys))
    return _COUNTS_MESSAGE.to(
        bucket_ids, key=keys, count=counts, block=block.number, slot=slots
    )


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    partial_counts = _COUNTS_MESSAGE.unpack(parcels)
    first_indices, inverse = distinct(partial_counts["key"])
    counts = np.bincount(inverse, partial_counts["count"]).astype(np.int64)
    return pa.table(
        [partial_counts["key"][first_indices], counts], schema=_TOTALS_SCHEMA
    )


def _look_up_values(parcels: pa.Table, values: pa.Table) -> Letters:
    requests = _COUNTS_MESSAGE.unpack(parcels)
    indices = pc.index_in(requests["key"], value_set=values["key"].combine_chunks())
    matched_values = values["value"].take(indices).to_numpy()
    return _VALUES_MESSAGE.to(
        requests["block"], slot=requests["slot"], value=matched_values
    )


def _sum_per_document(block: Block, messages: pa.Table, depth: int) -> pa.Table:
    """Aggregate the corpus-level token counts and n-gram code lengths for each document."""
    texts = block.texts.lower()
    responses = _VALUES_MESSAGE.unpack(messages)
    values = np.empty(len(responses))
    values[responses["slot"]] = responses["value"]

    tokens, token_offsets = _tokens(texts)
    first_indices, inverse = distinct(tokens)
    counts = values[inverse]
    ngrams, ngram_offsets = _extract_ngrams(texts, depth)
    bits = values[len(first_indices) :][distinct(ngrams)[1]]
    sums = [
        np.diff(token_offsets),
        np.add.reduceat((counts > 0).astype(np.int64), token_offsets[:-1]),
        np.add.reduceat(np.log10(counts + 1), token_offsets[:-1]),
        np.diff(texts.offsets),
        np.add.reduceat(bits, ngram_offsets[:-1]),
    ]
    return pa.table(
        [block.rows["doc_id"], block.rows["held_out"], *sums], schema=_DOC_SUMS_SCHEMA
    )
