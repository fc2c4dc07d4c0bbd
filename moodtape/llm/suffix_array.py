"""Non-recursive suffix array construction by greedy grouping.

Implements Baier's GSACA, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (2016). The first phase groups suffixes by longest Lyndon prefix, and the second sorts
within each group. Both process the groups strictly in order; consecutive independent groups are
batched into one vectorized operation.
"""

import numpy as np

from moodtape.llm.arrays import lengths_to_offsets, find_runs

_MIN_STRIDE = 64
_LOW_32_BITS_MASK = 2**32 - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order for an array of small non-negative integers."""
    if len(symbols) == 0:
        return np.empty(0, np.int32)
    groups = _SuffixGroups(symbols)
    groups.refine_descending()
    groups.order_ascending()
    return groups.order[1:]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys below 2**31.

    Sorting packed (key, index) values is several times faster than calling ``argsort``.
    """
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & _LOW_32_BITS_MASK


class _SuffixGroups:
    """All suffixes, including the empty suffix, stored in ``order`` and grouped by common prefix.

    ``group`` maps a suffix to its group id (the group's first slot), ``size`` is indexed by group
    id, and ``slot`` is the inverse of ``order``. ``previous`` and ``following`` form a doubly
    linked list of the suffixes in unprocessed groups. When a suffix is processed, all higher ones
    have been unlinked, so ``previous`` is its previous smaller suffix and its Lyndon prefix extends
    to ``following``.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int32) + 1, np.int32(0))
        positions = np.arange(len(text), dtype=np.int32)
        counts = np.bincount(text)
        group_starts = lengths_to_offsets(counts)[:-1].astype(np.int32)
        self.order = _stable_argsort(text).astype(np.int32)
        self.group = group_starts[text]
        self.slot, self.size, self.repeats = np.zeros((3, len(text)), np.int32)
        self.slot[self.order] = positions
        self.size[group_starts[counts > 0]] = counts[counts > 0]
        # The list is circular, so the empty suffix is also the first one's previous smaller suffix.
        self.previous = np.roll(positions, 1)
        self.following = np.roll(positions, -1)

    def refine_descending(self) -> None:
        """Append each group's prefix to its previous smaller suffixes, highest group first."""
        end, stride = len(self.order), _MIN_STRIDE
        while end > 1:
            start = int(self.group[self.order[max(end - stride, 1)]])
            members = self.order[start:end].astype(np.intp)
            groups = self.group.take(members)
            prev_suffixes = self.previous.take(members).astype(np.intp)
            prev_groups = self.group.take(prev_suffixes)
            # If adjacent list nodes are in different groups, defer the lower group to a later batch.
            blocked_group = int(
                (np.minimum(groups, prev_groups) * (groups != prev_groups)).max()
            )
            batch = slice(
                max(blocked_group + int(self.size[blocked_group]) - start, 0), None
            )
            heads = batch.start + (groups[batch] != prev_groups[batch]).nonzero()[0]

            parents = prev_suffixes.take(heads)
            groups = groups.take(heads)
            repeat_counts = self._unlink(members.take(heads), parents, groups)
            to_promote = (self.size.take(prev_groups.take(heads)) > 1).nonzero()[0]
            if len(to_promote):
                self._promote(
                    parents[to_promote],
                    prev_groups[heads[to_promote]],
                    (groups + repeat_counts)[to_promote],
                )
            stride = max(3 * (end - start - batch.start) // 2, _MIN_STRIDE, stride // 2)
            end = start + batch.start

    def _unlink(
        self, heads: np.ndarray, parents: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Unlink runs of adjacent suffixes in the same group and return each run's repeat count.

        Afterwards, each member's ``following`` points to the suffix after its run, and ``repeats``
        counts the repetitions of its prefix in between.
        """
        next_suffixes = self.following.take(heads).astype(np.intp)
        repeat_counts = np.zeros(len(heads), np.int32)
        active_runs = (self.group.take(next_suffixes) == groups).nonzero()[0]
        tails, visited = heads[active_runs], []
        while len(active_runs):
            visited.append((active_runs, tails))
            repeat_counts[active_runs] += 1
            tails = next_suffixes[active_runs]
            next_suffixes[active_runs] = self.following[tails]
            in_same_group = (
                self.group[next_suffixes[active_runs]] == groups[active_runs]
            )
            active_runs = active_runs[in_same_group]
            tails = tails[in_same_group]
        for offset, (runs, members) in enumerate(visited):
            self.following[members], self.repeats[members] = (
                next_suffixes[runs],
                repeat_counts[runs] - offset,
            )
        self.following[parents], self.previous[next_suffixes] = next_suffixes, parents
        return repeat_counts

    def _promote(
        self, parents: np.ndarray, old_groups: np.ndarray, extension: np.ndarray
    ) -> None:
        """Move suffixes into new groups at the end of their old groups, ordered by extension."""
        by_extension = extension.argsort(kind="stable")
        sort_order = by_extension.take(_stable_argsort(old_groups.take(by_extension)))
        parents = parents.take(sort_order)
        old_groups = old_groups.take(sort_order)
        extension = extension.take(sort_order)

        starts, counts = find_runs(old_groups)
        group_ids = old_groups.take(starts)
        self.size[group_ids] = remaining_sizes = self.size.take(group_ids) - counts
        boundaries = (group_ids + remaining_sizes).repeat(counts)
        target_slots = boundaries - starts.repeat(counts) + np.arange(len(parents))
        starts, counts = find_runs(old_groups, extension)
        group_ids = target_slots.take(starts)
        self.size[group_ids], self.group[parents] = counts, group_ids.repeat(counts)

        # Swap unpromoted suffixes out of the target slots and into the freed slots.
        target_suffixes = self.order.take(target_slots)
        freed_slots = self.slot.take(parents)
        displaced = target_suffixes.compress(
            self.group.take(target_suffixes) < boundaries
        )
        freed_slots = np.sort(freed_slots.compress(freed_slots < boundaries))
        self.order[freed_slots], self.slot[displaced] = displaced, freed_slots
        self.order[target_slots], self.slot[parents] = parents, target_slots

    def order_ascending(self) -> None:
        """Sort each group's members by what follows their common prefix, lowest group first.

        The prefix is followed by zero or more repeats of itself, then by a suffix from a lower
        group whose rank is already final. Members with fewer repeats sort first.
        """
        is_unsorted = self.size[self.group] > 1
        slots = is_unsorted[self.order].nonzero()[0]
        num_sorted, stride = 0, _MIN_STRIDE
        while num_sorted < len(slots):
            last_index = min(num_sorted + stride, len(slots)) - 1
            last_group = self.group[self.order[slots[last_index]]]
            batch_slots = slots[
                num_sorted : last_index
                + last_group
                + self.size[last_group]
                - slots[last_index]
            ]
            members = self.order.take(batch_slots).astype(np.intp)
            groups = self.group.take(members)
            next_suffixes = self.following.take(members).astype(np.intp)
            is_blocked = is_unsorted.take(next_suffixes)
            num_ready = (
                groups.searchsorted(groups[is_blocked.argmax()])
                if is_blocked.any()
                else len(groups)
            )

            members = members[:num_ready]
            batch_slots = batch_slots[:num_ready]
            prefix_keys = (groups[:num_ready] + self.repeats.take(members)).astype(
                np.int64
            )
            members = members.take(
                (
                    prefix_keys << 32 | self.slot.take(next_suffixes[:num_ready])
                ).argsort()
            )
            self.order[batch_slots], self.slot[members], is_unsorted[members] = (
                members,
                batch_slots,
                False,
            )
            num_sorted = num_sorted + num_ready
            stride = max(3 * num_ready // 2, _MIN_STRIDE, stride // 2)
