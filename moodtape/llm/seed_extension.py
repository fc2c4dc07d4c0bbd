"""Seed-and-extend filter that selects which shared seeds report a candidate passage.

Texts that share a line share all of its seeds, but usually not a full passage. Each seed is
therefore extended in both directions, vectorized over many text pairs. A passage found this way is
reported by the first eligible seed in a run of matching words. A passage that may continue beyond
the context window is reported by the run's outermost eligible seed, whose window extends furthest
in that direction.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from moodtape.llm.arrays import rolling_hashes
from moodtape.llm.chaining import max_lookahead_words


class ExtensionConfig(NamedTuple):
    """Passage thresholds, seed length, and the edit limit (``patience``) that ends an alignment."""

    min_words: int
    min_identity: float
    seed_words: int
    patience: int

    def repeats_seed(self, rows: np.ndarray) -> np.ndarray:
        """Flag rows in which the seed recurs, as these may represent several occurrences."""
        window = rows[:, self.min_words : 2 * self.min_words + self.seed_words - 1]
        seed_hashes = rolling_hashes(
            window.T.astype(np.uint32, order="C"), self.seed_words
        )
        return (seed_hashes[1:] == seed_hashes[0]).any(0)

    def reports(
        self,
        query_rows: np.ndarray,
        target_rows: np.ndarray,
        is_neighbor_eligible: np.ndarray,
    ) -> np.ndarray:
        """Flag row pairs whose seed may lie in a passage that no neighboring seed reports.

        Rows are zero-padded word codes, with ``min_words`` words before the seed.
        ``is_neighbor_eligible`` indicates whether the query words immediately before and after the
        seed are eligible for seeding.
        """
        query = self._sides(query_rows)
        target = self._sides(target_rows)
        has_neighbor = (
            is_neighbor_eligible.T.ravel() & (query[0] == target[0]) & (query[0] != 0)
        )
        end_scores, may_continue = self._extended(query, target)
        may_continue[has_neighbor] = False
        outermost = (~has_neighbor).nonzero()[0]
        may_continue[outermost] |= self._meet_again(
            query.take(outermost, axis=1), target.take(outermost, axis=1)
        )

        left_scores, right_scores = np.hsplit(end_scores, 2)
        # The previous seed's window covers one word fewer on the right.
        is_redundant = has_neighbor[: len(query_rows)] & self._make_passage(
            left_scores, right_scores[:-1]
        )
        return may_continue.reshape(2, -1).any(0) | (
            self._make_passage(left_scores, right_scores) & ~is_redundant
        )

    @property
    def _weights(self) -> tuple[int, int]:
        """The integer match reward and edit penalty, rounded in favor of accepting a passage."""
        identity = Fraction(math.floor(self.min_identity * 100), 100)
        return identity.denominator - identity.numerator, identity.numerator

    def _sides(self, rows: np.ndarray) -> np.ndarray:
        """Return all left contexts, then all right contexts, as columns read from the seed out."""
        right_context = rows[:, self.min_words + self.seed_words :][:, : self.min_words]
        return np.vstack([rows[:, self.min_words - 1 :: -1], right_context]).T.copy()

    def _extended(
        self, query: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align pairs of columns from their first words, one antidiagonal at a time.

        Return the best scores of alignments ending in a match after 0, 1, 2, ... query words, and
        whether an alignment reaches the end of either column within the ``patience`` limit.
        """
        width, (reward, penalty), reversed_target = (
            len(query),
            self._weights,
            target[::-1].copy(),
        )
        # Bias the scores to keep them unsigned, so they usually fit in one byte.
        bias = width * penalty
        rewards = (query != 0).astype(
            np.min_scalar_type(bias + width * reward + penalty)
        ) * (reward + penalty)
        end_scores, prev2, prev1 = np.zeros(
            (3, width + 1, query.shape[1]), rewards.dtype
        )
        end_scores[0], prev2[0], prev1[:2] = bias, bias, bias - penalty
        boundary_scores = np.zeros_like(end_scores[0])
        for diag in range(2 * width - 1):
            start = max(diag - width + 1, 0)
            end = min(diag + 1, width)
            shift = width - 1 - diag
            above = slice(start, end)
            current = slice(start + 1, end + 1)
            is_match = (
                query[above] == reversed_target[start + shift : end + shift]
            ).view(np.uint8)
            match_bonus = rewards[above] * is_match
            pair_scores = prev2[above] + match_bonus
            np.maximum(
                end_scores[current],
                (pair_scores - penalty) * (match_bonus > 0).view(np.uint8),
                out=end_scores[current],
            )
            prev2[current] = (
                np.maximum(np.maximum(pair_scores, prev1[above]), prev1[current])
                - penalty
            )
            prev2[0] = prev2[diag + 2 : diag + 3] = max(bias - penalty * (diag + 2), 0)
            if end == width:
                boundary_scores = np.maximum(
                    boundary_scores, np.maximum(prev2[start + 1], prev2[end])
                )
            prev2, prev1 = prev1, prev2
        return end_scores.astype(
            np.int32
        ) - bias, boundary_scores >= bias - self.patience * (reward + penalty)

    def _meet_again(self, query: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Flag column pairs sharing a seed near the end of either, which could extend a chain."""
        lookahead = max_lookahead_words(self.min_identity, self.patience)
        hashes = [
            rolling_hashes(words.astype(np.uint32), self.seed_words)
            for words in (query, target)
        ]
        query_tail_hit = (hashes[0][-lookahead:, None] == hashes[1]).any((0, 1)) & (
            query[-1] != 0
        )
        target_tail_hit = (hashes[1][-lookahead:, None] == hashes[0]).any((0, 1)) & (
            target[-1] != 0
        )
        return query_tail_hit | target_tail_hit

    def _make_passage(
        self, left_scores: np.ndarray, right_scores: np.ndarray
    ) -> np.ndarray:
        """Flag seeds that extend to at least ``min_words`` with a non-negative total score."""
        right_suffix_max = np.maximum.accumulate(right_scores[::-1])[::-1]
        min_right_words = (
            self.min_words - self.seed_words - np.arange(len(left_scores))
        ).clip(0)
        scores = (left_scores + right_suffix_max[min_right_words]).max(0)
        return scores + self.seed_words * self._weights[0] >= 0
