"""Find occurrences of a seed whose contexts are similar enough to be alignment candidates.

A context is a zero-padded row of two-byte word codes, with the seed at a fixed position. Contexts
are compared first as bags of bigrams, then by local alignment. Code collisions can only
overestimate similarity. Each *query* (a row flagged ``is_open``) is compared with its *sources*
(rows of earlier documents with the same seed).

Among near-duplicates, or around a long common line, all rows are similar. In such hot groups, a
*representative* source replaces another if it has, at roughly the same positions as the query,
every bigram that the other shares with the query. Sources that match additional bigrams are still
returned.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from moodtape.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    slice_by_size,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from moodtape.llm.seed_extension import ExtensionConfig

_ROWS_PER_BATCH = 2**11
_CANDIDATE_PAIRS_PER_BATCH = 2**20
_RARE_PAIRS = 4
_PADDING = np.uint32(2**32 - 1)

# A row with more sources than this is in a hot group, where finding representatives pays off.
_HOT_GROUP_THRESHOLD = 64
# Ties go to the earliest source, so the first few are never replaced by a representative.
_NUM_EARLIEST = 8
# Maximum shift of a bigram's position in a representative due to word insertions and deletions.
_MAX_DRIFT = 5


class SimilarityThresholds(NamedTuple):
    """Thresholds that a matching passage must meet.

    It must match ``least`` of ``span`` consecutive bigrams, plus a fraction ``share`` of any
    additional ones, and reach ``score`` in ``may_align``.
    """

    least: int
    span: int
    share: float
    score: int


def find_similar_documents(
    occurrences: np.ndarray,
    thresholds: SimilarityThresholds,
    extension: ExtensionConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of query and source rows that share a seed and enough bigrams.

    ``occurrences`` must be sorted by ``seed`` and ``id``. Every document pair with such rows that
    ``extension`` reports is yielded at least once, unless a representative replaces the earlier
    document. A third array flags the representatives.
    """
    starts, counts = find_runs(occurrences["seed"])
    for batch in slice_by_size(counts, _ROWS_PER_BATCH):
        offset = starts[batch.start]
        index = _SeedContextIndex(
            occurrences[offset : offset + counts[batch].sum()], thresholds, extension
        )
        for queries, sources, is_representative in index.similar():
            yield queries + offset, sources + offset, is_representative


def may_align(left: np.ndarray, right: np.ndarray, min_score: int) -> np.ndarray:
    """Flag row pairs whose local alignment reaches ``min_score`` (+1 per match, -2 per edit)."""
    sums = np.cumsum(
        np.where((left == right) & (left != 0), 1, -2), axis=1, dtype=np.int32
    )
    is_match = (sums - np.minimum.accumulate(sums, axis=1)).max(1) >= min_score
    if not is_match.all():
        is_match[~is_match] = (
            _smith_waterman_scores(left[~is_match], right[~is_match]) >= min_score
        )
    return is_match


def _smith_waterman_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Smith-Waterman scores for all row pairs at once, one antidiagonal at a time."""
    unpadded_width = len(np.trim_zeros((left | right).any(0), "b"))
    left = left.T[:unpadded_width].copy()
    right_reversed = right.T[:unpadded_width][::-1].copy()
    width = len(left)
    gains = 3 * (left != 0).astype(np.min_scalar_type(len(left) + 3))
    best, prev2, prev1 = np.zeros((3, width + 1, left.shape[1]), gains.dtype)
    for diag in range(2 * width - 1):
        start = max(diag - width + 1, 0)
        end = min(diag + 1, width)
        shift = width - 1 - diag
        above = slice(start, end)
        current = slice(start + 1, end + 1)
        is_equal = left[above] == right_reversed[start + shift : end + shift]
        scores = np.maximum(prev2[above] + gains[above] * is_equal, prev1[above])
        prev2[current] = np.maximum(np.maximum(scores, prev1[current]), 2) - 2
        np.maximum(best[current], prev2[current], out=best[current])
        prev2, prev1 = prev1, prev2
    return best.max(0)


class _SeedContextIndex:
    """Inverted index from (seed, bigram) to rows, for a batch of seed occurrences."""

    def __init__(
        self,
        occurrences: np.ndarray,
        thresholds: SimilarityThresholds,
        extension: ExtensionConfig,
    ):
        self._found = occurrences
        self._likeness = thresholds
        self._needed = thresholds.least + 1
        self._extension = extension
        self._repeats_seed = extension.repeats_seed(occurrences["around"])
        self._pairs = _pairs(occurrences["around"])
        self._bags = _bags(self._pairs)
        self._bits = len(occurrences).bit_length()
        # The sources of row i are the rows in the range [_firsts[i], _peers[i]).
        self._firsts = np.repeat(*find_runs(occurrences["seed"]))
        self._peers = np.repeat(*find_runs(occurrences["seed"], occurrences["id"]))
        self._seeds = np.cumsum(run_start_mask(occurrences["seed"]))
        rows = np.arange(len(occurrences))
        self._index = np.sort(
            self._keys(rows, self._bags, rows)[self._bags != _PADDING]
        )

    def similar(self) -> Iterator[tuple[np.ndarray, ...]]:
        min_overlap = min(_RARE_PAIRS, self._needed)
        rows, starts, num_sources = self._prefixes(min_overlap)
        is_hot = (
            np.bincount(
                rows[num_sources > _HOT_GROUP_THRESHOLD], minlength=len(self._found)
            )
            > 0
        )
        probes = ((num_sources > 0) & ~is_hot[rows]).nonzero()[0]
        probes = probes[np.argsort(rows[probes], kind="stable")]
        for queries, postings in _iter_candidate_pairs(
            rows[probes], starts[probes], num_sources[probes]
        ):
            candidates, overlaps = np.unique(
                queries << 32 | rows[postings], return_counts=True
            )
            queries, sources = np.divmod(candidates[overlaps >= min_overlap], 2**32)
            is_reported = self._is_reported(queries, sources)
            queries, sources = self._one_for_each_couple(
                queries[is_reported], sources[is_reported]
            )
            yield queries, sources, np.zeros(len(queries), bool)
        hot_rows = is_hot.nonzero()[0]
        for offset in range(0, len(hot_rows), _ROWS_PER_BATCH):
            yield from self._similar_in_crowds(
                hot_rows[offset : offset + _ROWS_PER_BATCH]
            )

    def _keys(
        self, rows: np.ndarray, bigrams: np.ndarray, posting_rows: np.ndarray
    ) -> np.ndarray:
        keys = np.left_shift(bigrams, self._bits, dtype=np.int64)
        keys |= (self._seeds[rows] << 32 + self._bits | posting_rows)[:, None]
        return keys

    def _prefixes(self, min_overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply prefix filtering, keeping only the postings of each row's rarest bigrams.

        Returns each posting's row, the start of its posting list and its number of sources in that
        list. If two rows share ``min_shared`` bigrams, the rarest ``min_overlap`` of those remain
        in both after each row drops its ``min_shared - min_overlap`` most frequent bigrams.
        """
        keys = self._index
        bits = self._bits
        min_shared = self._needed
        is_run_start = np.append(run_start_mask(keys >> bits), True)
        keys = keys[~(is_run_start[:-1] & is_run_start[1:])]
        rows = keys & 2**bits - 1
        keys = keys[(np.bincount(rows) >= min_shared)[rows]]

        rows, (_, frequencies) = keys & 2**bits - 1, find_runs(keys >> bits)
        rarest_first = stable_argsort(frequencies.repeat(frequencies))
        rarest_first = rarest_first[stable_argsort(rows[rarest_first])]
        starts, sizes = find_runs(rows[rarest_first])
        keys = keys[
            np.sort(
                rarest_first[concat_ranges(starts, sizes - min_shared + min_overlap)]
            )
        ]

        rows = keys & 2**bits - 1
        list_starts = np.repeat(*find_runs(keys >> bits))
        doc_starts = np.repeat(*find_runs(keys >> bits, self._peers[rows]))
        return (
            rows,
            list_starts,
            (doc_starts - list_starts) * self._found["is_open"][rows],
        )

    def _one_for_each_couple(
        self, queries: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep one similar row pair per document pair.

        The first row pair usually passes, so the rest are only checked when it fails.
        """
        _, doc_idx = np.unique(self._found["document"], return_inverse=True)
        doc_pairs = doc_idx[queries] << 32 | doc_idx[sources]
        unique_pairs, first_idx, inverse = np.unique(
            doc_pairs, return_index=True, return_inverse=True
        )
        is_similar = _apply_in_batches(
            self._shares_enough, queries[first_idx], sources[first_idx]
        )
        rest = np.setdiff1d(
            (~is_similar[inverse]).nonzero()[0], first_idx, assume_unique=True
        )
        rest = rest[
            _apply_in_batches(self._shares_enough, queries[rest], sources[rest])
        ]
        rest = rest[np.unique(unique_pairs[inverse[rest]], return_index=True)[1]]
        selected = np.concatenate([first_idx[is_similar], rest])
        return queries[selected], sources[selected]

    def _similar_in_crowds(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare each row with its earliest sources, a representative and any that may beat it."""
        seed_starts = self._firsts[rows]
        bigrams = self._pairs[rows]
        starts = self._index.searchsorted(self._keys(rows, bigrams, seed_starts))
        counts = (
            self._index.searchsorted(self._keys(rows, bigrams, self._peers[rows]))
            - starts
        )
        representatives, needs_lookup = self._stand_ins(rows, counts)
        num_earliest = np.minimum(self._peers[rows] - seed_starts, _NUM_EARLIEST)
        base_pairs = rows.repeat(num_earliest) << 32 | concat_ranges(
            seed_starts, num_earliest
        )
        base_pairs = np.concatenate([base_pairs, representatives])

        # Deduplicate lookups for bigrams that occur more than once in a row.
        lookups = np.sort(starts << 32 | counts * needs_lookup)
        lookups[:, 1:] *= lookups[:, 1:] != lookups[:, :-1]
        starts, counts = np.divmod(lookups, 2**32)
        for batch in slice_by_size(counts.sum(1), _CANDIDATE_PAIRS_PER_BATCH):
            queries = rows[batch]
            postings = concat_ranges(starts[batch].ravel(), counts[batch].ravel())
            pairs = (
                queries.repeat(counts[batch].sum(1)) << 32
                | self._index[postings] & 2**self._bits - 1
            )
            pairs = np.sort(
                np.concatenate([pairs, base_pairs[np.isin(base_pairs >> 32, queries)]])
            )
            yield self._without_replaceable(
                *np.divmod(pairs[run_start_mask(pairs)], 2**32), representatives
            )

    def _stand_ins(
        self, rows: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed (row, representative) pairs and a mask of the bigrams to look up.

        Any better source contains at least one of those bigrams. Sources are tried in growing
        batches until the number tried reaches the number of postings left to look up.
        """
        seed_starts = self._firsts[rows]
        num_sources = self._peers[rows] - self._firsts[rows]
        representatives = np.full(len(rows), -1)
        needs_lookup = self._indispensable(frequencies)
        keys = rows[:, None] << 32 | self._pairs[rows]
        _, inverse, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        weights = (frequencies / key_counts[inverse]).astype(np.float32)
        costs = (weights * needs_lookup).sum(1)
        num_tried = 0
        costs[(frequencies * needs_lookup).max(1) <= _HOT_GROUP_THRESHOLD] = 0

        def compute_lookup_cost(idx: np.ndarray, sources: np.ndarray) -> np.ndarray:
            return (weights[idx] * ~self._in_place(rows[idx], sources)).sum(1)

        while len(active := (np.minimum(costs, num_sources) > num_tried).nonzero()[0]):
            counts = np.minimum(
                num_sources[active] - num_tried, num_tried + _NUM_EARLIEST
            )
            for idx, sources in _iter_candidate_pairs(
                active, seed_starts[active] + num_tried, counts
            ):
                new_costs = _apply_in_batches(compute_lookup_cost, idx, sources)
                best = np.lexsort([new_costs, idx])[run_start_mask(idx)]
                best = best[new_costs[best] < costs[idx[best]]]
                idx, sources = idx[best], sources[best]
                costs[idx], representatives[idx] = new_costs[best], sources
                needs_lookup[idx] = ~self._in_place(rows[idx], sources)
            num_tried += num_tried + _NUM_EARLIEST
        return (rows << 32 | representatives)[representatives >= 0], needs_lookup

    def _indispensable(self, frequencies: np.ndarray) -> np.ndarray:
        """Flag enough of each row's rarest bigrams that the rest cannot form a matching passage."""
        is_rare = np.ones(frequencies.shape, bool)
        active = np.arange(len(frequencies))
        cutoff = 0
        while len(active) and cutoff <= frequencies.max():
            is_common = frequencies[active] > cutoff
            is_done = ~self._is_dense(is_common)
            is_rare[active[is_done]] = ~is_common[is_done]
            active, cutoff = active[~is_done], 2 * cutoff + 1
        return is_rare

    def _without_replaceable(
        self, queries: np.ndarray, sources: np.ndarray, representatives: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Filter sorted candidates by similarity and drop those covered by a representative."""
        is_similar = _apply_in_batches(self._shares_enough, queries, sources)
        queries = queries[is_similar]
        sources = sources[is_similar]
        shared_bits = _apply_in_batches(self._offered, queries, sources)
        overlaps = np.bitwise_count(shared_bits).sum(1, np.int64)
        is_representative, (_, counts) = np.isin(
            queries << 32 | sources, representatives
        ), find_runs(queries)
        is_hot = (counts > _HOT_GROUP_THRESHOLD).repeat(counts) | np.isin(
            queries, representatives >> 32
        )
        keep_mask = ~is_hot | (concat_ranges(0, counts) < _NUM_EARLIEST)
        remaining = np.lexsort([-overlaps, queries])
        remaining = remaining[is_hot[remaining] & (overlaps[remaining] > 0)]
        while len(remaining):
            starts, counts = find_runs(queries[remaining])
            best = remaining[starts]
            is_representative[best] = True
            uncovered_bits = np.packbits(
                ~self._in_place(queries[best], sources[best]), axis=1
            )
            adds_coverage = (
                shared_bits[remaining] & uncovered_bits.repeat(counts, axis=0)
            ).any(1)
            adds_coverage[starts] = False
            remaining = remaining[adds_coverage]
        regular_idx = (keep_mask & ~is_representative).nonzero()[0]
        keep_mask[regular_idx] = self._is_reported(
            queries[regular_idx], sources[regular_idx]
        )
        keep_mask |= is_representative
        return queries[keep_mask], sources[keep_mask], is_representative[keep_mask]

    def _is_reported(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag the row pairs that seed extension reports.

        A row that repeats its seed has no unique position to extend from, so it is always reported.
        """
        contexts = self._found["around"]
        is_open_beside = self._found["is_open_beside"]

        def check_extension(queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
            return self._extension.reports(
                contexts[queries], contexts[sources], is_open_beside[queries]
            )

        is_reported = self._repeats_seed[queries] | self._repeats_seed[sources]
        if len(rest := (~is_reported).nonzero()[0]):
            is_reported[rest] = _apply_in_batches(
                check_extension, queries[rest], sources[rest]
            )
        return is_reported

    def _shares_enough(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        merged = np.sort(np.hstack([self._bags[queries], self._bags[sources]]))
        overlaps = (
            (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING)
        ).sum(1)
        is_similar = overlaps >= self._needed
        contexts = self._found["around"]
        left = contexts[queries[is_similar]]
        right = contexts[sources[is_similar]]
        is_similar[is_similar.copy()] = may_align(left, right, self._likeness.score)
        return is_similar

    def _offered(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return bitmasks of the query bigrams found anywhere in the source.

        A mask is all zeros if those bigrams are too sparse to form a matching passage.
        """
        pair_ids = np.arange(len(queries))[:, None] << 32
        left = pair_ids | self._pairs[queries]
        right = (pair_ids | np.sort(self._pairs[sources])).ravel()
        is_matched = right.take(right.searchsorted(left), mode="clip") == left
        is_matched &= self._pairs[queries] != _PADDING
        return np.packbits(is_matched & self._is_dense(is_matched)[:, None], axis=1)

    def _in_place(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag the query bigrams found in the source within ``_MAX_DRIFT`` positions.

        Nothing is flagged if the matches use fewer source positions than query positions.
        """
        query_bigrams = self._pairs[queries].T.copy()
        width = self._pairs.shape[1]
        source_bigrams = np.full((width + 2 * _MAX_DRIFT, len(sources)), _PADDING)
        source_bigrams[_MAX_DRIFT:-_MAX_DRIFT] = self._pairs[sources].T
        query_bigrams[query_bigrams == _PADDING] = _PADDING - 1
        is_matched = np.zeros(query_bigrams.shape, bool)
        is_used = np.zeros(source_bigrams.shape, bool)
        for shift in range(2 * _MAX_DRIFT + 1):
            is_equal = query_bigrams == source_bigrams[shift : shift + width]
            is_matched |= is_equal
            is_used[shift : shift + width] |= is_equal
        return (is_matched & (is_used.sum(0) >= is_matched.sum(0))).T

    def _is_dense(self, is_matched: np.ndarray) -> np.ndarray:
        """Flag the rows that have a span with enough matched bigrams to form a matching passage."""
        min_matches, span, min_ratio, _ = self._likeness
        scores = np.pad(
            np.cumsum(is_matched - np.float32(min_ratio), axis=1), [(0, 0), (1, 0)]
        )
        gains = scores[:, span:] - np.minimum.accumulate(
            scores[:, : -span or None], axis=1
        )
        return (gains.max(1) >= min_matches - min_ratio * span - 1e-2) | (
            min_matches == 0
        )


def _pairs(contexts: np.ndarray) -> np.ndarray:
    """Return each row's bigram hashes in order, preceded by a zero that all rows share."""
    bigrams = np.zeros(contexts.shape, np.uint32)
    packed = contexts[:, :-1].astype(np.uint32) << 16 | contexts[:, 1:]
    bigrams[:, 1:] = packed * np.uint32(GOLDEN_RATIO_64 % 2**32) >> 1
    bigrams[:, 1:][(contexts[:, :-1] == 0) | (contexts[:, 1:] == 0)] = _PADDING
    return bigrams


def _bags(bigrams: np.ndarray) -> np.ndarray:
    """Sort each row's bigrams and add an occurrence index to duplicates to distinguish them."""
    bags = np.sort(bigrams)
    flat = bags.reshape(-1)
    duplicate_idx = (~run_start_mask(flat) & (flat != _PADDING)).nonzero()[0]
    _, lengths = find_runs(duplicate_idx - np.arange(len(duplicate_idx)))
    flat[duplicate_idx] += concat_ranges(1, lengths).astype(np.uint32)
    return bags


def _iter_candidate_pairs(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode the ranges of sorted rows into (row, index) pairs, keeping each row in one batch."""
    run_starts, run_lengths = find_runs(rows)
    for batch in slice_by_size(
        np.add.reduceat(counts, run_starts), _CANDIDATE_PAIRS_PER_BATCH
    ):
        idx = concat_ranges(run_starts[batch], run_lengths[batch])
        yield rows[idx].repeat(counts[idx]), concat_ranges(starts[idx], counts[idx])


def _apply_in_batches(
    func: Callable, queries: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    batches = (
        slice(i, i + _ROWS_PER_BATCH)
        for i in range(0, max(len(queries), 1), _ROWS_PER_BATCH)
    )
    return np.concatenate([func(queries[batch], sources[batch]) for batch in batches])
