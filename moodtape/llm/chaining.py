"""Collinear chaining of seed matches between two texts, and alignment along a chain.

Chaining uses the sparse dynamic programming of Abouelhoda and Ohlebusch, "Chaining Algorithms for
Multiple Genome Comparison" (2005). Alignment follows furthest-reaching diagonals (Ukkonen, 1985).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# X-drop threshold: extension stops once the score falls over this many edits below its best.
_EDIT_CUTOFF = 3

_EPSILON = 1e-9


class Match(NamedTuple):
    """A match of ``length`` words starting at ``own`` in one text and ``other`` in the other."""

    own: int
    other: int
    length: int


class Passage(NamedTuple):
    """Aligned word spans of two texts (end-exclusive) and the fraction of positions that match."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def greatest(self, count: int):
        best = self._least
        while count:
            best = max(best, self._nodes[count])
            count &= count - 1
        return best


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Partition the matches into collinear chains, highest-scoring first.

    A chain's score is its total match length minus ``gap_cost`` per word skipped in either text.
    The gap penalty splits into one term per endpoint, so a match's best predecessor is a prefix
    maximum over the end positions of completed matches in the other text.
    """
    if len(matches) == 1:
        return [list(matches)]
    ends = sorted({match.other + match.length for match in matches})
    completed = PrefixMaxTree(len(ends), (-math.inf, -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [(match.own, True, index) for index, match in enumerate(matches)]
    events += [
        (match.own + match.length, False, index) for index, match in enumerate(matches)
    ]
    for position, is_start, index in sorted(events):
        _, other, length = matches[index]
        if is_start:
            value, previous = completed.greatest(bisect_right(ends, other))
            gain = value - gap_cost * (position + other)
            scores[index], predecessors[index] = (
                (length + gain, previous) if gain > 0 else (length, -1)
            )
        else:
            value = scores[index] + gap_cost * (position + other + length)
            completed.offer(bisect_left(ends, other + length), (value, index))

    chains, used = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in used:
            used.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_gaps(chain: list[Match], max_gap: int) -> list[list[Match]]:
    """Split a chain at gaps longer than ``max_gap`` words in either text."""
    parts = [[chain[0]]]
    for previous, match in pairwise(chain):
        if _gap_length(previous, match) > max_gap:
            parts.append([])
        parts[-1].append(match)
    return parts


def aligned_passages(
    own: list,
    other: list,
    chain: list[Match],
    min_words: int,
    min_identity: float,
    patience: int = _EDIT_CUTOFF,
) -> list[Passage]:
    """Align and extend a chain, returning passages that meet the length and identity thresholds.

    An exact passage of ``min_words`` around any match is included, even if the rest of the chain
    moves the alignment off that match's diagonal.
    """
    runs = _align_chain(own, other, chain, min_identity, patience)
    passages = _find_best_segments(runs, min_words, min_identity)

    if len({match.own - match.other for match in chain}) > 1:
        for match in chain:
            start = max(match.own - min_words, 0)
            end = min(match.own + match.length + min_words, len(own))
            if not any(
                passage.start <= start and end <= passage.end for passage in passages
            ):
                passages += _find_exact_passages(
                    own, other, start, end, match.other - match.own, min_words
                )
    return passages


def passages_through(
    own: list,
    other: list,
    chain: list[Match],
    min_words: int,
    min_identity: float,
    patience: int,
) -> list[Passage]:
    """Return the best passage covering the whole chain, if any, even if a subspan scores higher."""
    runs = _align_chain(own, other, chain, min_identity, patience)
    required_span = chain[0].own, chain[-1].own + chain[-1].length
    segment = find_best_segment(runs, min_words, min_identity, required_span)
    return [_build_passage(runs[segment])] if segment else []


def max_lookahead_words(min_identity: float, patience: int) -> int:
    """Return how many words without a match it takes to exceed the ``patience`` cutoff."""
    return math.floor(patience / min_identity) + 2


def _align_chain(
    own: list, other: list, chain: list[Match], min_identity: float, patience: int
) -> list[Match]:
    """Return the runs of matching words along a chain, extended in both directions."""
    first, last = chain[0], chain[-1]
    anchors = [match[:2] for match in chain] + [
        (last.own + last.length, last.other + last.length)
    ]
    reversed_prefixes = own[: first.own][::-1], other[: first.other][::-1]
    left_runs = _extension(*reversed_prefixes, 0, 0, min_identity, patience)
    runs = [
        Match(first.own - i - n, first.other - j - n, n)
        for i, j, n in reversed(left_runs)
    ]
    for start, stop in pairwise(anchors):
        runs += _align_gap(own, other, start, stop)
    return runs + _extension(own, other, *anchors[-1], min_identity, patience)


def _gap_length(before: Match, after: Match) -> int:
    return max(after.own - before.own, after.other - before.other) - before.length


def _iter_wavefronts(
    own: list, other: list, start: tuple[int, int], stop: tuple[int, int]
) -> Iterator[list]:
    """Yield each diagonal's furthest positions and traceback path for 0, 1, 2, ... edits."""
    own_stop, other_stop = stop
    furthest = {0: (*start, None)}
    while furthest:
        wavefront = []
        for point in furthest.values():
            i, j, path = point
            a, b = i, j
            while a < own_stop and b < other_stop and own[a] == other[b]:
                a, b = a + 1, b + 1
            wavefront.append((a, b, (Match(i, j, a - i), path)) if a > i else point)
        yield wavefront
        furthest = {}
        for i, j, path in wavefront:
            diag = i - j
            if (
                i < own_stop
                and j < other_stop
                and (diag not in furthest or i >= furthest[diag][0])
            ):
                furthest[diag] = i + 1, j + 1, path
            if i < own_stop and (
                diag + 1 not in furthest or i >= furthest[diag + 1][0]
            ):
                furthest[diag + 1] = i + 1, j, path
            if j < other_stop and (
                diag - 1 not in furthest or i > furthest[diag - 1][0]
            ):
                furthest[diag - 1] = i, j + 1, path


def _traceback(path: tuple | None) -> list[Match]:
    runs = []
    while path:
        match, path = path
        runs.append(match)
    return runs[::-1]


def _align_gap(
    own: list, other: list, start: tuple[int, int], stop: tuple[int, int]
) -> list[Match]:
    """Return the runs of matching words on a minimum-edit path from ``start`` to ``stop``."""
    if (words := own[start[0] : stop[0]]) and words == other[start[1] : stop[1]]:
        return [Match(*start, len(words))]
    points = (
        point
        for wavefront in _iter_wavefronts(own, other, start, stop)
        for point in wavefront
    )
    return _traceback(next(point[2] for point in points if point[:2] == stop))


def _extension(
    own: list, other: list, i: int, j: int, min_identity: float, patience: int
) -> list[Match]:
    """Extend an alignment from ``(i, j)`` until the X-drop cutoff and return its matching runs.

    Runs that do not offset their own edit cost are kept, since the rest of the passage may make up
    for it. The exception is a trailing single word, which is usually a chance match.
    """
    best_score = 0.0
    accepted_path = None
    lookahead = max_lookahead_words(min_identity, patience)
    for edits, wavefront in enumerate(
        _iter_wavefronts(own, other, (i, j), (len(own), len(other)))
    ):
        a, b, path = max(wavefront, key=lambda point: point[0] + point[1])
        score = (1 - min_identity) * (a - i + b - j) / 2 - edits
        if score < best_score - patience:
            break
        if score >= best_score or (path and path[0].length > 1):
            best_score = max(best_score, score)
            accepted_path = path
        if not edits and set(own[a : a + lookahead]).isdisjoint(
            other[b : b + lookahead]
        ):
            break
    return _traceback(accepted_path)


def _find_best_segments(
    runs: list[Match], min_words: int, min_identity: float
) -> list[Passage]:
    """Extract an alignment's best segment, then repeat on the runs to either side of it."""
    passages, pending = [], [runs]
    while pending:
        part = pending.pop()
        if segment := find_best_segment(part, min_words, min_identity):
            pending += [part[: segment.start], part[segment.stop :]]
            passages.append(_build_passage(part[segment]))
    return passages


def _build_passage(runs: list[Match]) -> Passage:
    first, last = runs[0], runs[-1]
    matched_words = sum(match.length for match in runs)
    edits = sum(_gap_length(*pair) for pair in pairwise(runs))
    bounds = first.own, last.own + last.length, first.other, last.other + last.length
    return Passage(*bounds, matched_words / (matched_words + edits))


def find_best_segment(
    runs: list[Match],
    min_words: int,
    min_identity: float,
    required_span: tuple = (math.inf, 0),
) -> slice | None:
    """Return the best slice of ``runs`` spanning ``min_words`` with a non-negative score, if any.

    Matches and edits are weighted so a segment scores zero at exactly ``min_identity``. Its score
    is a difference of prefix sums, so each end is paired with the minimum prefix far enough back.
    ``required_span`` gives the latest allowed start and the earliest allowed end.
    """
    best = (-_EPSILON, 0, 0)
    min_prefix = (math.inf, 0)
    score, prefix_scores, next_start = 0.0, [], 0
    for index, match in enumerate(runs):
        score -= min_identity * _gap_length(runs[index - 1], match) if index else 0
        prefix_scores.append(score)
        score += (1 - min_identity) * match.length
        while (
            next_start <= index
            and runs[next_start].own + min_words <= match.own + match.length
        ):
            if runs[next_start].own <= required_span[0]:
                min_prefix = min(min_prefix, (prefix_scores[next_start], next_start))
            next_start += 1
        if match.own + match.length >= required_span[1]:
            best = max(
                best, (score - min_prefix[0], index + 1 - min_prefix[1], min_prefix[1])
            )
    _, count, start = best
    return slice(start, start + count) if count else None


def _find_exact_passages(
    own: list, other: list, start: int, end: int, shift: int, min_words: int
) -> list[Passage]:
    """Return the exact matches of at least ``min_words`` words on one diagonal."""
    start, end = max(start, -shift), min(end, len(other) - shift)
    mismatches = [i for i in range(start, end) if own[i] != other[i + shift]]
    return [
        Passage(before + 1, after, before + 1 + shift, after + shift, 1.0)
        for before, after in pairwise([start - 1, *mismatches, end])
        if after - before > min_words
    ]
