"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Sample word k-mers (minimizers) as *seeds* and join each to its first occurrence in the corpus,
   so a passage shared by n documents produces O(n) matches instead of O(n^2).
2. That join can miss a duplicate whose seeds all occur even earlier, in unrelated text. So every
   passage-length window whose seeds are all *stale* (not first occurrences) is also joined, as a
   long seed. Together, the two joins find every exact duplicate.
3. Chain the matches for each document pair and align the chains against the source's words.
4. This first pass handles most duplicates cheaply, but can miss edited ones. A second pass joins
   every k-mer that is still *open* (not yet removed) to all earlier occurrences whose context is
   similar enough to contain a passage. Within an exact match, only the outermost open k-mers emit
   a candidate pair, and only if the match may extend to a passage. Candidate pairs are chained on
   all their k-mers, and every chain with open words is aligned, regardless of length.
5. That would be O(n^2) in a cluster of similar texts, so a few *representative* sources replace
   all those that match no better. A replaced source could yield a passage that is not the best
   alignment with its representative, so representatives also yield the best passage through each
   match that remains open.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, shiftright, substring, when

from moodtape.llm.arrays import (
    rows_to_binary,
    run_start_mask,
    distinct,
    merge_spans,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    mix64,
    sliding_minimum,
    stable_argsort,
    valid_window_mask,
    rolling_hashes,
)
from moodtape.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, by_address
from moodtape.llm.chaining import (
    Match,
    Passage,
    aligned_passages,
    find_collinear_chains,
    passages_through,
    split_at_gaps,
    max_lookahead_words,
)
from moodtape.llm.corpus import materialize
from moodtape.llm.parcels import Letters, MessageType
from moodtape.llm.seed_extension import ExtensionConfig
from moodtape.llm.surroundings import (
    SimilarityThresholds,
    may_align,
    find_similar_documents,
)
from moodtape.llm.texts import Texts
from moodtape.operators.joins import SaltedRows

# A document key packs the block number into the high 32 bits and the row into the low 32 bits.
_ROW_BITS = 32
_WORD_CODE_DTYPE = np.dtype("<u4")
_HITS_AT_ONCE = 2**20
_MATCHES_PER_BATCH = 2**9
_ALIGNMENT_CACHE_SIZE = 2**13

_SEED_FIELDS = {"seed": "u8", "id": "i8", "document": "i8", "place": "u4"}
_SOURCE_FIELDS = {
    "row": "u4",
    "place": "u4",
    "id": "i8",
    "source": "i8",
    "source_place": "u4",
}
_SEED_MESSAGES = {kind: MessageType(kind, **_SEED_FIELDS) for kind in ("short", "long")}
_SOURCE_MESSAGES = {
    kind: MessageType(kind, **_SOURCE_FIELDS) for kind in ("short", "long")
}

# A k-mer is keyed by its bucket and a 32-bit hash. Collisions only cause extra comparisons.
_KMERS_MESSAGE = MessageType("kmers", name="u4", id="i8", block="u4", is_open="?")
_REPEATS_MESSAGE = MessageType("repeats", seed="i8", is_wanted="?")

# A hit pairs a seed with its first occurrence. A *decisive* hit may be the only evidence of an
# exact duplicate.
_HIT_INT_FIELDS = ("place", "row", "length", "id", "source", "source_place")
_HIT_DTYPE = np.dtype(
    [*((name, "i8") for name in _HIT_INT_FIELDS), ("is_decisive", "?")], align=True
)

_CHAINS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["address", "row", "source", "source_id", "begin", "end"], pa.int64()
        ),
        "matches": pa.list_(pa.int32()),
    }
)
_SOURCE_WORDS_SCHEMA = pa.schema({"source": pa.int64(), "words": pa.binary()})
_PASSAGE_STRUCT = pa.struct(
    {
        **dict.fromkeys(["start", "end", "source_start", "source_end"], pa.int64()),
        "identity": pa.float64(),
        "source_doc_id": pa.int64(),
    }
)
_FOUND_PASSAGES_SCHEMA = pa.schema(
    [("address", pa.int64()), ("row", pa.int64()), *_PASSAGE_STRUCT]
)
_CANDIDATE_PAIRS_SCHEMA = pa.schema(
    dict.fromkeys(["address", "row", "source", "source_id"], pa.int64())
    | {"stands_in": pa.bool_()}
)
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "n_words", "n_removed_words", "n_passages"], pa.int64()
        ),
        "passages": pa.list_(_PASSAGE_STRUCT),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words and at least ``min_identity`` with its source.

    The first pass samples one k-mer of ``seed_words`` words from every ``seed_window`` consecutive
    k-mers. Longer seeds suit larger corpora, where short seeds match by chance more often. The
    second pass uses every k-mer of ``sure_words`` words. ``gap_cost`` is the chaining penalty per
    skipped word, measured in matched words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 8
    gap_cost: float = 0.05

    def __post_init__(self):
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.seed_reach > self.min_words
        ):
            raise ValueError(
                f"in {self}, a window of seeds must fit into the shortest passage"
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError(f"{self} needs a min_identity above 0 and up to 1")

    @property
    def seed_reach(self) -> int:
        """Exact match length, in words, that guarantees a shared seed."""
        return self.seed_words + self.seed_window - 1

    @property
    def sure_words(self) -> int:
        """Exact match length, in words, guaranteed in every passage wherever its edits fall."""
        lengths = range(self.min_words, 2 * self.min_words)
        return min(self.seed_words, *(n // (self.most_edits(n) + 1) for n in lengths))

    @property
    def sure_pairs(self) -> int:
        """Minimum number of bigrams a passage preserves within ``min_words`` of an exact match."""
        return max(math.floor((2 * self.min_identity - 1) * self.min_words) - 2, 0)

    @property
    def likeness(self) -> SimilarityThresholds:
        score = math.floor((3 * self.min_identity - 2) * self.min_words)
        return SimilarityThresholds(
            self.sure_pairs, self.min_words - 1, 2 * self.min_identity - 1, score
        )

    @property
    def extension(self) -> ExtensionConfig:
        max_edits = self.most_edits(self.min_words)
        return ExtensionConfig(
            self.min_words, self.min_identity, self.sure_words, max_edits
        )

    def most_edits(self, length: int) -> int:
        return math.floor((1 - self.min_identity) * length + 1e-9)


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed_words``,
    ``n_passages``, ``passages`` (zero-based, end-exclusive word offsets, with identity and source)
    and the remaining ``text``. Words are compared by hash after ASCII lowercasing. All exact
    duplicates are found, and the remaining text is aligned against every earlier document that
    could contain a near duplicate, or against its representative. Ties between detected passages
    go to the earliest source.

    Null text is treated as empty, and null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, nor is a document against itself.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    blocks = BlockedCorpus(docs, block_bytes=block_bytes)
    num_buckets = blocks.count

    def build_state(block: Block, mail: pa.Table | None = None) -> _BlockDedupState:
        return _BlockDedupState(block, mail, rules, num_buckets)

    short_seeds = blocks.ask(lambda block: build_state(block).seeds("short"))
    short_sources = blocks.answer(_find_first_occurrences, short_seeds)
    long_seeds = blocks.ask(
        lambda *args: build_state(*args).seeds("long"), [short_sources]
    )
    sources = [short_sources, blocks.answer(_find_first_occurrences, long_seeds)]
    chains = materialize(
        blocks.derive(
            lambda *args: build_state(*args).chains(), sources, _CHAINS_SCHEMA
        )
    )

    begin, end = (col(name) * _WORD_CODE_DTYPE.itemsize for name in ("begin", "end"))
    with_words = _with_source_words(chains, blocks)
    with_words = with_words.withColumn(
        "words", substring("words", begin + 1, end - begin)
    )
    passages = materialize(
        blocks.derive(
            lambda *args: _align_block_chains(*args, rules),
            [with_words],
            _FOUND_PASSAGES_SCHEMA,
        )
    )

    kmers = blocks.ask(lambda *args: build_state(*args).kmers(), [passages])
    repeats = materialize(blocks.answer(_find_repeated_kmers, kmers))
    messages = passages.unionByName(repeats, allowMissingColumns=True)
    contexts = blocks.ask(lambda *args: build_state(*args).surroundings(), [messages])
    pairs = by_address(
        lambda parcels: _find_candidate_pairs(parcels, rules),
        [contexts],
        _CANDIDATE_PAIRS_SCHEMA,
    )
    query_rows = collect_set("row").alias("rows")
    clustered_rows = collect_set(when(col("stands_in"), col("row"))).alias(
        "crowded_rows"
    )
    pairs = pairs.groupBy("address", "source", "source_id").agg(
        query_rows, clustered_rows
    )
    with_words = _with_source_words(materialize(pairs), blocks)
    messages = passages.unionByName(with_words, allowMissingColumns=True)
    return blocks.conclude(
        lambda *args: build_state(*args).cut(), [messages], _RESULT_SCHEMA
    )


def _with_source_words(df: DataFrame, blocks: BlockedCorpus) -> DataFrame:
    source_keys = df.select(
        shiftright("source", _ROW_BITS).alias("address"), "source"
    ).distinct()
    return SaltedRows(df, ["source"]).join(
        blocks.derive(_extract_source_words, [source_keys], _SOURCE_WORDS_SCHEMA)
    )


def _extract_source_words(block: Block, mail: pa.Table) -> pa.Table:
    if not len(mail):
        return _SOURCE_WORDS_SCHEMA.empty_table()
    codes = _encode_words(block, mail["source"].to_numpy() % 2**_ROW_BITS)
    return pa.table(
        [mail["source"], [doc_codes.tobytes() for doc_codes in codes]],
        schema=_SOURCE_WORDS_SCHEMA,
    )


def _encode_words(block: Block, rows: np.ndarray) -> list[np.ndarray]:
    texts = Texts.of(block.rows["text"].take(rows))
    words = texts.words()
    codes = texts.lower().hashes(words.starts, words.ends).astype(_WORD_CODE_DTYPE)
    return np.split(codes, words.offsets[1:-1])


def _align_block_chains(block: Block, mail: pa.Table, rules: PassageRules) -> pa.Table:
    """Align a block's chains into passages, tokenizing only the documents that have a chain."""
    if not len(mail):
        return _FOUND_PASSAGES_SCHEMA.empty_table()
    chained_rows = np.unique(mail["row"].to_numpy())
    records = []
    codes = dict(zip(chained_rows, _encode_words(block, chained_rows)))
    columns = ("row", "source_id", "begin", "matches", "words")
    for row, source_id, source_start, flat_matches, words in zip(
        *(mail[name].to_numpy() for name in columns)
    ):
        start = max(int(flat_matches[0]) - rules.min_words, 0)
        query = codes[row][
            start : flat_matches[-3] + flat_matches[-1] + rules.min_words
        ].tolist()
        source = np.frombuffer(words, _WORD_CODE_DTYPE).tolist()
        chain = list(
            map(
                Match._make,
                (flat_matches.reshape(-1, 3) - [start, source_start, 0]).tolist(),
            )
        )
        for passage in aligned_passages(
            query, source, chain, rules.min_words, rules.min_identity
        ):
            bounds = (
                np.array(passage[:4]) + [start, start, source_start, source_start]
            ).tolist()
            records.append(
                (block.number, row, *bounds, passage.identity, int(source_id))
            )
    return pa.Table.from_struct_array(
        pa.array(records, pa.struct(_FOUND_PASSAGES_SCHEMA))
    )


def _find_repeated_kmers(parcels: pa.Table) -> Letters:
    """Send each block its shared k-mers, flagging those that are open in a later document."""
    kmers = _KMERS_MESSAGE.unpack(parcels)
    sorted_keys = np.sort(kmers["name"].astype(np.int64) << 32 | np.arange(len(kmers)))
    _, counts = find_runs(sorted_keys >> 32)
    kmers = kmers[sorted_keys[(counts > 1).repeat(counts)] & 0xFFFFFFFF]
    starts, counts = find_runs(kmers["name"])
    is_later = kmers["id"] > np.minimum.reduceat(kmers["id"], starts).repeat(counts)
    is_shared = np.maximum.reduceat(is_later, starts).repeat(counts)
    is_candidate = np.maximum.reduceat(is_later & kmers["is_open"], starts).repeat(
        counts
    )
    seeds = parcels["address"][0].as_py() << 32 | kmers["name"].astype(np.int64)
    blocks = kmers["block"][is_shared]
    return _REPEATS_MESSAGE.to(
        blocks, seed=seeds[is_shared], is_wanted=is_candidate[is_shared]
    )


def _build_context_message_type(rules: PassageRules) -> MessageType:
    context_dtype = ("u2", 3 * rules.min_words + rules.sure_words)
    flags = {"is_open": "?", "is_open_beside": ("?", 2)}
    return MessageType(
        "around", seed="i8", id="i8", document="i8", **flags, around=context_dtype
    )


def _find_candidate_pairs(parcels: pa.Table, rules: PassageRules) -> pa.Table:
    """Pair each document with earlier ones that may share a passage around its open k-mers."""
    contexts = _build_context_message_type(rules).unpack(parcels)
    order = np.lexsort([contexts["document"], contexts["id"], contexts["seed"]])
    ids, (starts, counts) = contexts["id"][order], find_runs(contexts["seed"][order])
    is_query = contexts["is_open"][order] & (ids > ids[starts].repeat(counts))
    last_query = np.maximum.reduceat(
        np.where(is_query, np.arange(len(ids)), -1), starts
    )
    contexts = contexts.take(order[np.arange(len(ids)) <= last_query.repeat(counts)])
    tables = [_CANDIDATE_PAIRS_SCHEMA.empty_table()]
    for query_idx, source_idx, is_representative in find_similar_documents(
        contexts, rules.likeness, rules.extension
    ):
        query_locations = np.divmod(contexts["document"][query_idx], 2**_ROW_BITS)
        columns = [
            *query_locations,
            contexts["document"][source_idx],
            contexts["id"][source_idx],
            is_representative,
        ]
        tables.append(pa.table(columns, schema=_CANDIDATE_PAIRS_SCHEMA))
    pairs = pa.concat_tables(tables).group_by(
        _CANDIDATE_PAIRS_SCHEMA.names[:-1], use_threads=False
    )
    return (
        pairs.aggregate([("stands_in", "any")])
        .rename_columns(_CANDIDATE_PAIRS_SCHEMA.names)
        .combine_chunks()
    )


def _find_first_occurrences(parcels: pa.Table) -> Letters:
    """Send each block the first occurrence of those of its seeds that originate in another block."""
    kind = parcels["kind"][0].as_py()
    seeds = _SEED_MESSAGES[kind].unpack(parcels)
    _, inverse = distinct(seeds["seed"])
    seeds = seeds[np.bincount(inverse)[inverse] > 1]
    seeds = seeds[np.lexsort([seeds["document"], seeds["id"], seeds["seed"]])]
    starts, counts = find_runs(seeds["seed"])
    later = np.delete(seeds, starts)
    first = seeds[starts].repeat(counts - 1)
    return _SOURCE_MESSAGES[kind].to(
        later["document"] >> _ROW_BITS,
        row=later["document"] % 2**_ROW_BITS,
        place=later["place"],
        id=first["id"],
        source=first["document"],
        source_place=first["place"],
    )


class _BlockDedupState:
    """A tokenized block and the messages it has received. Word positions are block-relative."""

    def __init__(
        self, block: Block, mail: pa.Table | None, rules: PassageRules, num_buckets: int
    ):
        self._block = block
        self._mail = mail
        self._rules = rules
        self._buckets = num_buckets
        self._words = block.texts.words()
        self._offsets = self._words.offsets
        self._rows = np.repeat(np.arange(len(block.ids)), np.diff(self._offsets))
        self._hashes = block.texts.lower().hashes(self._words.starts, self._words.ends)

    def seeds(self, kind: str) -> Letters:
        """Send each seed's first occurrence in this block to the seed's hash bucket."""
        positions, seeds = self._seeds(kind)
        first_idx, _ = distinct(seeds)
        ids, doc_keys, doc_positions = self._located(positions[first_idx])
        seeds = seeds[first_idx]
        return _SEED_MESSAGES[kind].to(
            seeds % self._buckets,
            seed=seeds,
            id=ids,
            document=doc_keys,
            place=doc_positions,
        )

    def chains(self) -> pa.Table:
        """Return the chains worth aligning, each with the source word range it needs."""
        margin, records = self._rules.min_words, []
        for row, source, source_id, is_decisive in self._matches():
            for full_chain in find_collinear_chains(
                list(is_decisive), self._rules.gap_cost
            ):
                for chain in split_at_gaps(full_chain, margin):
                    first, last = chain[0], chain[-1]
                    span_length = last.own + last.length - first.own
                    if self._is_promising(
                        span_length, any(map(is_decisive.get, chain))
                    ):
                        source_range = (
                            max(first.other - margin, 0),
                            last.other + last.length + margin,
                        )
                        flat_matches = [value for match in chain for value in match]
                        records.append(
                            (
                                self._block.number,
                                row,
                                source,
                                source_id,
                                *source_range,
                                flat_matches,
                            )
                        )
        return pa.Table.from_struct_array(pa.array(records, pa.struct(_CHAINS_SCHEMA)))

    def kmers(self) -> Letters:
        """Emit the first, last and last open occurrence of each k-mer in this block."""
        positions, seeds, is_open = self._all_kmers()
        order = stable_argsort(seeds)
        sorted_seeds = seeds[order]
        open_idx = is_open[order].nonzero()[0][::-1]
        should_emit = np.empty(len(seeds), bool)
        should_emit[order] = (
            run_start_mask(sorted_seeds) | run_start_mask(sorted_seeds[::-1])[::-1]
        )
        should_emit[order[open_idx[run_start_mask(sorted_seeds[open_idx])]]] = True
        seeds = seeds[should_emit]
        ids = self._block.ids[self._rows[positions[should_emit]]]
        return _KMERS_MESSAGE.to(
            seeds >> 32,
            name=seeds,
            id=ids,
            block=self._block.number,
            is_open=is_open[should_emit],
        )

    def surroundings(self) -> Letters:
        """Emit each candidate k-mer's context, merging occurrences per ``min_words`` segment."""
        margin = self._rules.min_words
        length = self._rules.sure_words
        positions, seeds, is_open = self._wanted_kmers()
        rows = self._rows[positions]
        first_idx, counts = find_runs(
            seeds, rows, (positions - self._offsets[rows]) // margin
        )
        rows = rows[first_idx]
        last_idx = first_idx + counts - 1
        starts = positions[first_idx] - margin
        ends = np.minimum(
            positions[last_idx] + length + margin, self._offsets[rows + 1]
        )

        message_type = _build_context_message_type(self._rules)
        (width,) = message_type.dtype["around"].shape
        codes = np.pad(np.maximum(self._hashes.astype(np.uint16), 1), (margin, width))
        contexts = np.lib.stride_tricks.sliding_window_view(codes, width)[
            starts + margin
        ]
        contexts *= np.arange(width) >= (self._offsets[rows] - starts)[:, None]
        contexts *= np.arange(width) < (ends - starts)[:, None]
        ids, doc_keys, _ = self._located(positions[first_idx])
        seeds = seeds[first_idx]
        is_open = np.maximum.reduceat(is_open, first_idx)
        is_neighbor_open = np.pad(self._open_words(), 1)[
            positions[first_idx, None] + [0, length + 1]
        ]
        flags = {"is_open": is_open, "is_open_beside": is_neighbor_open}
        return message_type.to(
            seeds >> 32, seed=seeds, id=ids, document=doc_keys, **flags, around=contexts
        )

    def cut(self) -> pa.Table:
        passages = [[] for _ in self._block.ids]
        removed_counts = np.zeros(len(passages), np.int64)
        spans = []
        for row, passage, source_id in sorted(
            self._all_passages(), key=_match_sort_key
        ):
            prev_end = passages[row][-1][1] if passages[row] else 0
            if passage.end > prev_end:
                passages[row].append((*passage, source_id))
                removed_counts[row] += passage.end - max(passage.start, prev_end)
                spans.append((row, max(passage.start, prev_end), passage.end))
        rows, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
        # Remove each passage together with its trailing whitespace.
        texts = self._block.texts
        byte_offsets = np.append(self._words.starts, len(texts.data))
        ends = np.minimum(
            byte_offsets[self._offsets[rows] + ends], texts.offsets[rows + 1]
        )
        deduped_texts = texts.without(
            byte_offsets[self._offsets[rows] + starts], ends
        ).to_arrow()
        counts = [np.diff(self._offsets), removed_counts, list(map(len, passages))]
        return pa.table(
            [self._block.rows["doc_id"], *counts, passages, deduped_texts],
            schema=_RESULT_SCHEMA,
        )

    def _mail_with(self, column: str) -> pa.Table:
        return self._mail.filter(self._mail[column].is_valid())

    def _open_words(self) -> np.ndarray:
        """Return a mask of the words not covered by a first-pass passage."""
        passages = self._mail_with("identity")
        is_open = np.ones(len(self._hashes), bool)
        for row, start, end in zip(
            *(passages[name].to_pylist() for name in ("row", "start", "end"))
        ):
            is_open[self._offsets[row] + start : self._offsets[row] + end] = False
        return is_open

    def _all_kmers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, key and open flag of every k-mer of ``sure_words`` words."""
        length = self._rules.sure_words
        positions = valid_window_mask(self._offsets, length).nonzero()[0]
        seeds = mix64(rolling_hashes(self._hashes, length)[positions]) % (
            self._buckets << 32
        )
        return (
            positions,
            seeds.view(np.int64),
            sliding_minimum(self._open_words(), length)[positions],
        )

    def _wanted_kmers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate k-mers with enough shared k-mers nearby for a passage, sorted by key."""
        rules = self._rules
        repeats = _REPEATS_MESSAGE.unpack(self._mail_with("kind"))
        positions, seeds, is_open = self._all_kmers()
        repeat_idx = (
            pc.index_in(seeds, value_set=pa.array(repeats["seed"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        shared_idx = (repeat_idx >= 0).nonzero()[0]
        shared_positions = positions[shared_idx]
        is_dense = np.zeros(len(shared_idx), bool)
        max_length_by_count = {
            max(
                length + 1 - rules.sure_words * (rules.most_edits(length) + 1), 1
            ): length
            for length in range(rules.min_words, 2 * rules.min_words)
        }
        for min_shared, length in max_length_by_count.items():
            last_positions = shared_positions[min_shared - 1 :]
            starts = (
                last_positions - shared_positions[: len(last_positions)]
                <= length - rules.sure_words
            ).nonzero()[0]
            merged_idx, ends = merge_spans(starts, starts + min_shared)
            is_dense[concat_ranges(starts[merged_idx], ends - starts[merged_idx])] = (
                True
            )
        candidate_idx = shared_idx[
            is_dense & repeats["is_wanted"][repeat_idx[shared_idx]]
        ]
        candidate_idx = candidate_idx[np.argsort(seeds[candidate_idx], kind="stable")]
        return positions[candidate_idx], seeds[candidate_idx], is_open[candidate_idx]

    def _all_passages(self) -> Iterator[tuple]:
        """Yield the first-pass passages, then any additional ones from each candidate source."""
        first_pass = self._mail_with("identity")
        for row, *passage, source_id in zip(
            *(first_pass[name].to_pylist() for name in _FOUND_PASSAGES_SCHEMA.names[1:])
        ):
            yield row, Passage(*passage), source_id
        codes = self._hashes.astype(_WORD_CODE_DTYPE)
        is_open = self._open_words()
        sources = self._mail_with("words")
        sources = sources.sort_by([("source_id", "ascending"), ("words", "ascending")])
        rules = self._rules
        finished_rows = set()
        seen_attempts = set()
        text_ids = {}
        for rows_column, align in (
            ("rows", aligned_passages),
            ("crowded_rows", passages_through),
        ):
            for source_id, words, rows in zip(
                *sources.select(["source_id", "words", rows_column])
            ):
                text_id = text_ids.setdefault(words.as_py(), len(text_ids))
                for row in set(rows.as_py()) - finished_rows:
                    doc_slice = slice(*self._offsets[row : row + 2])
                    # Skip duplicates of a source that removed nothing from the same open words.
                    if (
                        attempt := (
                            rows_column,
                            row,
                            text_id,
                            np.count_nonzero(is_open[doc_slice]),
                        )
                    ) in seen_attempts:
                        continue
                    seen_attempts.add(attempt)
                    source_codes = np.frombuffer(words.as_buffer(), _WORD_CODE_DTYPE)
                    for passage in _find_additional_passages(
                        codes[doc_slice], source_codes, is_open[doc_slice], rules, align
                    ):
                        yield row, passage, source_id.as_py()
                    if not sliding_minimum(is_open[doc_slice], rules.sure_words).any():
                        finished_rows.add(row)

    @cached_property
    def _kmers(self) -> np.ndarray:
        return mix64(rolling_hashes(self._hashes, self._rules.seed_words))

    @cached_property
    def _picks(self) -> np.ndarray:
        """Position of the minimizer (the k-mer with the smallest hash) in each window."""
        sort_keys = self._kmers.view(np.int64) >> 32 << 32 | np.arange(len(self._kmers))
        return sliding_minimum(sort_keys, self._rules.seed_window) & 0xFFFFFFFF

    @cached_property
    def _stale_windows(self) -> np.ndarray:
        """Start positions of passage-length windows where no short seed is a first occurrence."""
        hits = self._short_hits
        _, doc_keys, doc_positions = self._located(hits["place"])
        is_stale = np.zeros(len(self._hashes), bool)
        is_stale[hits["place"]] = (hits["source"] != doc_keys) | (
            hits["source_place"] != doc_positions
        )
        length = self._rules.min_words
        all_stale = sliding_minimum(
            is_stale[self._picks], length - self._rules.seed_reach + 1
        )
        return (
            all_stale & valid_window_mask(self._offsets, length)[: len(all_stale)]
        ).nonzero()[0]

    def _seeds(self, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all seeds of the given kind."""
        if kind == "long":
            hashes = rolling_hashes(self._hashes, self._rules.min_words)
            return self._stale_windows, mix64(hashes[self._stale_windows])
        is_valid = valid_window_mask(self._offsets, self._rules.seed_reach)
        minimizers = self._picks[is_valid[: len(self._picks)]]
        positions = minimizers[run_start_mask(minimizers)]
        return positions, self._kmers[positions]

    def _located(self, positions: np.ndarray) -> np.ndarray:
        """Map block positions to document ids, document keys and document-relative positions."""
        rows = self._rows[positions]
        doc_keys = self._block.number << _ROW_BITS | rows
        return np.stack(
            [self._block.ids[rows], doc_keys, positions - self._offsets[rows]]
        )

    @cached_property
    def _short_hits(self) -> np.ndarray:
        return self._hits("short", self._rules.seed_words)

    def _hits(self, kind: str, length: int) -> np.ndarray:
        """Pair each seed of ``kind`` with its first occurrence in the corpus, possibly itself."""
        positions, seeds = self._seeds(kind)
        first_idx, inverse = distinct(seeds)
        origins = self._located(positions[first_idx])
        remote = _SOURCE_MESSAGES[kind].unpack(self._mail)
        origin_idx = np.searchsorted(
            positions[first_idx], self._offsets[remote["row"]] + remote["place"]
        )
        origins[:, origin_idx] = remote["id"], remote["source"], remote["source_place"]
        hits = np.empty(len(positions), _HIT_DTYPE)
        hits["id"], hits["source"], hits["source_place"] = origins[:, inverse]
        hits["place"], hits["row"] = positions, self._rows[positions]
        hits["length"], hits["is_decisive"] = length, length >= self._rules.min_words
        return hits

    def _decisive_hits(self, windows: np.ndarray) -> np.ndarray:
        """Return the index of the short hit with the latest source in each given stale window.

        A window's first occurrence contains all of its seeds, so it cannot precede any of their
        sources. If it is one of those sources, it must be the latest.
        """
        hits = self._short_hits
        length = self._rules.min_words
        positions = hits["place"]
        in_window = (
            windows.searchsorted(positions + 1)
            > windows.searchsorted(positions - length)
        ).nonzero()
        latest_first = [positions, ~hits["source_place"], ~hits["source"], ~hits["id"]]
        order = in_window[0][np.lexsort([key[in_window] for key in latest_first])]
        ranks = np.zeros(len(self._hashes), np.int32)
        ranks[positions[order]] = np.arange(len(order))
        best_ranks = sliding_minimum(
            ranks[self._picks], length - self._rules.seed_reach + 1
        )
        return order[best_ranks[windows]]

    def _borrowed_hits(self) -> np.ndarray:
        """Return the deduplicated hits whose source is an earlier document.

        In repetitive text, every position is a hit on a separate diagonal. So within each
        passage-length segment, keep only the first and last occurrence of a long seed, which cover
        those in between. For a short seed, keep the first occurrence and any decisive hits.
        """

        def has_earlier_source(hits: np.ndarray) -> np.ndarray:
            return hits["id"] < self._block.ids[hits["row"]]

        def is_first_in_segment(hits: np.ndarray) -> np.ndarray:
            segments = hits["place"] // self._rules.min_words + hits["row"]
            dedup_keys = np.column_stack(
                [segments, hits["source"], hits["source_place"]]
            )
            return (
                np.bincount(
                    distinct(rows_to_binary(dedup_keys))[0], minlength=len(hits)
                )
                > 0
            )

        short = self._short_hits.copy()
        long = self._hits("long", self._rules.min_words)
        long = long[is_first_in_segment(long) | is_first_in_segment(long[::-1])[::-1]]
        short["is_decisive"][
            self._decisive_hits(long["place"][~has_earlier_source(long)])
        ] = True
        short = short[has_earlier_source(short)]
        short = short[is_first_in_segment(short) | short["is_decisive"]]
        return np.concatenate([short, long[has_earlier_source(long)]])

    def _matches(self) -> Iterator[tuple[int, int, int, dict[Match, bool]]]:
        """Yield the matches for each row and earlier source, flagging those with a decisive seed.

        Nearby seeds on the same diagonal are merged into one match.
        """
        hits = self._borrowed_hits()
        max_gap = self._rules.seed_window
        diagonals = hits["place"] - hits["source_place"]
        order = np.lexsort([hits["place"], diagonals, hits["source"], hits["row"]])
        hits = hits[order]
        diagonal_ids = np.cumsum(
            run_start_mask(hits["row"], hits["source"], diagonals[order])
        )
        packed_starts = hits["place"] + (diagonal_ids << 32)
        merged_idx, ends = merge_spans(
            packed_starts, packed_starts + hits["length"] + max_gap
        )
        is_decisive = np.maximum.reduceat(hits["is_decisive"], merged_idx)
        hits = hits[merged_idx]
        rows = hits["row"]
        ids = hits["id"]
        sources = hits["source"]
        query_starts = hits["place"] - self._offsets[rows]
        lengths = ends - max_gap - packed_starts[merged_idx]
        matches = np.column_stack([query_starts, hits["source_place"], lengths])

        starts, counts = find_runs(rows, sources)
        span_lengths = np.maximum.reduceat(
            query_starts + lengths, starts
        ) - np.minimum.reduceat(query_starts, starts)
        is_candidate = self._is_promising(
            span_lengths, np.maximum.reduceat(is_decisive, starts)
        )
        for start, end in zip(starts[is_candidate], (starts + counts)[is_candidate]):
            flagged_matches = zip(
                map(Match._make, matches[start:end].tolist()),
                is_decisive[start:end].tolist(),
            )
            yield int(rows[start]), int(sources[start]), int(ids[start]), dict(
                flagged_matches
            )

    def _is_promising(self, span_length, has_decisive_seed):
        """Check for a decisive seed or a span of at least a third of ``min_words``.

        Shorter spans are mostly chance matches.
        """
        return (3 * span_length >= self._rules.min_words) | has_decisive_seed


def _find_additional_passages(
    query: np.ndarray,
    other: np.ndarray,
    is_open: np.ndarray,
    rules: PassageRules,
    align: Callable,
) -> Iterator[Passage]:
    """Yield shared passages that cover open words, clearing those words in ``is_open`` in place."""
    margin = 2 * rules.min_words
    max_edits = rules.most_edits(rules.min_words)
    thresholds = rules.min_words, rules.min_identity, max_edits
    query_mask, source_mask = _candidate_word_masks(query, other, rules)
    if not (query_mask & is_open).any():
        return
    matches = _find_exact_matches(
        query, other, query_mask & is_open, source_mask, rules.sure_words
    )
    if len(matches) > _MATCHES_PER_BATCH:
        matches = list(_filter_spurious_matches(query, other, matches, rules))
    chains = find_collinear_chains(matches, rules.gap_cost)
    subchains = [
        subchain
        for chain in chains
        for subchain in split_at_gaps(chain, rules.min_words)
    ]
    isolated = _find_isolated_matches(query, other, matches, rules)

    def align_chain(
        query_bytes: bytes, source_bytes: bytes, *chain: Match
    ) -> list[Passage]:
        texts = (
            np.frombuffer(text, query.dtype).tolist()
            for text in (query_bytes, source_bytes)
        )
        return align(*texts, list(chain), *thresholds)

    # Cache alignments: repeated lines produce the same few matches in the same context many times.
    align_cached = lru_cache(_ALIGNMENT_CACHE_SIZE)(align_chain)
    # A chain can diverge from a passage, so retry the matches it leaves open individually.
    for chain in subchains + [
        [match] for subchain in subchains if len(subchain) > 1 for match in subchain
    ]:
        if len(chain) == 1 and chain[0] in isolated:
            continue
        if not any(
            is_open[match.own : match.own + match.length].any() for match in chain
        ):
            continue
        first, last = chain[0], chain[-1]
        start, source_start = max(first.own - margin, 0), max(first.other - margin, 0)
        query_bytes = query[start : last.own + last.length + margin].tobytes()
        source_bytes = other[source_start : last.other + last.length + margin].tobytes()
        relative_chain = [
            Match(i - start, j - source_start, length) for i, j, length in chain
        ]
        for passage in (align_chain if len(chain) > 1 else align_cached)(
            query_bytes, source_bytes, *relative_chain
        ):
            bounds = (
                np.array(passage[:4]) + [start, start, source_start, source_start]
            ).tolist()
            if is_open[bounds[0] : bounds[1]].any():
                is_open[bounds[0] : bounds[1]] = False
                yield Passage(*bounds, passage.identity)


def _filter_spurious_matches(
    query: np.ndarray, other: np.ndarray, matches: list[Match], rules: PassageRules
) -> Iterator[Match]:
    """Keep matches whose context may contain a passage. Long tables produce many spurious ones."""
    margin = rules.min_words
    width = 2 * rules.min_words + rules.sure_words
    sides = []
    for text, starts in zip((query, other), np.array(matches).T):
        positions, inverse = np.unique(starts, return_inverse=True)
        contexts = np.lib.stride_tricks.sliding_window_view(
            np.pad(text | 1, margin), width
        )[positions]
        first_idx, context_ids = distinct(rows_to_binary(contexts))
        sides.append((contexts[first_idx], context_ids[inverse].astype(np.int64)))
    (query_contexts, query_idx), (source_contexts, source_idx) = sides
    first_idx, inverse = distinct(query_idx << 32 | source_idx)
    batch_masks = [
        may_align(
            query_contexts[query_idx[batch]],
            source_contexts[source_idx[batch]],
            rules.likeness.score,
        )
        for batch in np.array_split(
            first_idx, math.ceil(len(first_idx) / _MATCHES_PER_BATCH)
        )
    ]
    return compress(matches, np.concatenate(batch_masks)[inverse])


def _find_isolated_matches(
    query: np.ndarray, other: np.ndarray, matches: list[Match], rules: PassageRules
) -> set[Match]:
    """Find matches under ``min_words`` with no shared word within the lookahead of either end."""
    lookahead = max_lookahead_words(
        rules.min_identity, rules.most_edits(rules.min_words)
    )
    *positions, lengths = np.array(matches, np.int64).reshape(-1, 3).T
    sketches = []
    for text, starts in zip((query, other), positions):
        bits = np.zeros(len(text) + 2 * lookahead, np.uint64)
        bits[lookahead:-lookahead] = np.uint64(1) << (text & 63)
        flank_starts = np.stack([starts, starts + lengths + lookahead])
        sketches.append(
            np.bitwise_or.reduce(bits[np.add.outer(np.arange(lookahead), flank_starts)])
        )
    may_extend = np.bitwise_and(*sketches).any(0)
    return set(compress(matches, ~may_extend & (lengths < rules.min_words)))


def _candidate_word_masks(
    query: np.ndarray, other: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each text of the words that could be part of a passage.

    A word missing from the other text always counts as an edit.
    """
    first_idx, word_ids = distinct(np.concatenate([query, other]))
    texts = np.split(word_ids, [len(query)])
    masks = [np.ones(len(text), bool) for text in texts]
    min_lengths = rules.min_words, rules.min_words - rules.most_edits(rules.min_words)
    while prev_count := sum(map(np.count_nonzero, masks)):
        for side in (0, 1):
            is_shared = np.zeros(len(first_idx), bool)
            is_shared[texts[1 - side][masks[1 - side]]] = True
            masks[side] &= _dense_span_mask(
                is_shared[texts[side]], min_lengths[side], rules.min_identity
            )
        if prev_count == sum(map(np.count_nonzero, masks)):
            break
    return masks[0], masks[1]


def _dense_span_mask(
    is_shared: np.ndarray, min_length: int, min_density: float
) -> np.ndarray:
    """Return a mask of the words that fall in a dense span of shared words.

    A dense span has at least ``min_length`` words and a shared fraction of at least
    ``min_density``. Like a passage, it starts and ends with a shared word.
    """
    positions = np.arange(len(is_shared))
    scores = lengths_to_offsets(is_shared) - min_density * np.arange(len(is_shared) + 1)
    suffix_max = np.maximum.accumulate(np.where(is_shared, scores[1:], -np.inf)[::-1])
    ends = len(is_shared) - suffix_max.searchsorted(scores[:-1] - 1e-6)
    return (
        np.maximum.accumulate(ends * (is_shared & (ends - positions >= min_length)))
        > positions
    )


def _find_exact_matches(
    query: np.ndarray,
    other: np.ndarray,
    is_open: np.ndarray,
    source_mask: np.ndarray,
    length: int,
) -> list[Match]:
    """Find all runs of matching k-mers in two texts, using only k-mers with an open word."""
    positions = (~sliding_minimum(~is_open, length)).nonzero()[0]
    query_hashes, source_hashes = (
        rolling_hashes(text.astype(np.uint64), length) for text in (query, other)
    )
    order = np.argsort(source_hashes)
    order = order[source_mask[order]]
    query_hashes = query_hashes[positions]
    source_hashes = source_hashes[order]
    first_idx = source_hashes.searchsorted(query_hashes)
    counts = source_hashes.searchsorted(query_hashes, "right") - first_idx
    batch_spans = [np.empty((2, 0), np.int64)]
    for batch in slice_by_size(counts, _HITS_AT_ONCE):
        query_starts = positions[batch].repeat(counts[batch])
        hits = np.sort(
            order[concat_ranges(first_idx[batch], counts[batch])] - query_starts << 32
            | query_starts
        )
        starts, ends = merge_spans(hits, hits + 1)
        batch_spans.append(np.stack([hits[starts], ends]))
    starts, ends = np.sort(np.concatenate(batch_spans, axis=1))
    merged_idx, ends = merge_spans(starts, ends)
    diagonals, query_starts = np.divmod(starts[merged_idx], 2**32)
    matches = np.column_stack(
        [query_starts, query_starts + diagonals, ends - starts[merged_idx] + length - 1]
    )
    return list(map(Match._make, matches.tolist()))


def _match_sort_key(located: tuple) -> tuple:
    row, passage, source_id = located
    return row, passage.start, -passage.end, source_id, passage.source_start
