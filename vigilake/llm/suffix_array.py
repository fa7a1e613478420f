"""Suffix array construction by grouping, without recursion or renaming (Baier, 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. Phase one groups suffixes by that
prefix, processing groups in descending order. Phase two induces the order within each group, in
ascending order. Each phase processes a suffix a constant number of times.

Multiple shards are sorted in lockstep, one group per shard per step, so that each step benefits
from NumPy vectorization. A group's ID is its first slot in the suffix array.
"""

import numpy as np

from vigilake.llm.arrays import sizes_to_offsets, concat_ranges, runs

SENTINEL = 0
_ALPHABET_SIZE = 257


def sort_suffixes(symbols: np.ndarray, shard_offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all shards.

    Shard `i` is `symbols[shard_offsets[i]:shard_offsets[i + 1]]` and holds one or more strings of
    symbols from 1 to 256, each terminated by `SENTINEL`. Suffixes end at their `SENTINEL`, and ties
    are broken by position.
    """
    shard_ids = np.arange(len(shard_offsets) - 1).repeat(np.diff(shard_offsets))
    symbol_order = np.argsort(symbols, kind="stable")
    group_ids, prefix_end = _group_by_lyndon_prefix(
        symbols,
        symbol_order,
        (shard_ids * _ALPHABET_SIZE + symbols)[symbol_order],
        shard_offsets,
    )
    return _induce_suffix_order(symbols, group_ids, prefix_end, shard_offsets)


class _SuffixGroups:
    """An ordered partition of the suffixes, refined by promoting members into new groups.

    Member lists are append-only; stale entries are filtered out on read.
    """

    def __init__(self, members: np.ndarray, ranks: np.ndarray):
        """Initialize one group per run of equal `ranks`, ordered by rank."""
        self.of, self.holding_slot, self._stop, self._first_listed, self._listed = (
            np.empty(len(members), np.int32) for _ in range(5)
        )
        self._lists = np.empty(2 * len(members), np.int32)
        self._used = 0
        starts, sizes = runs(ranks)
        rank_order = np.argsort(ranks[starts])
        group_ids = np.empty_like(starts)
        group_ids[rank_order] = sizes_to_offsets(sizes[rank_order])[:-1]
        self._create(group_ids, members, starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups, ordered by position within each group."""
        sizes = self._listed[group_ids]
        entries = self._lists[
            concat_ranges(self._first_listed[group_ids], sizes)
        ].astype(np.intp)
        return entries[self.of[entries] == group_ids.repeat(sizes)]

    def promote(self, members: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move `members` to the top of their groups, creating one new group per chain length."""
        keys = self.of[members].astype(np.int64) << 32 | chain_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, moved_counts = runs(keys >> 32)
        old_ids = keys[starts] >> 32
        stops = self._stop[old_ids] - moved_counts
        self._stop[old_ids] = stops
        is_nonempty = stops > old_ids
        self.holding_slot[stops[is_nonempty] - 1] = old_ids[is_nonempty]
        new_starts, sizes = runs(keys)
        self._create(
            concat_ranges(stops, moved_counts)[new_starts],
            members[order],
            new_starts,
            sizes,
        )

    def _create(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        stops = group_ids + sizes
        self.of[members] = group_ids.repeat(sizes)
        self._stop[group_ids] = stops
        self.holding_slot[stops - 1] = group_ids
        self._first_listed[group_ids] = self._used + starts
        self._listed[group_ids] = sizes
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def _group_by_lyndon_prefix(
    symbols: np.ndarray,
    members: np.ndarray,
    ranks: np.ndarray,
    shard_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group ID and the end position of its Lyndon prefix.

    The prefixes of the unprocessed suffixes partition the text, and `prev` links each to its left
    neighbor. Adjacent members of the highest group form a chain, and the suffix preceding a chain
    is their previous smaller suffix. Its prefix is extended over the chain, which ranks it above
    the rest of its group; longer chains rank higher.
    """
    groups = _SuffixGroups(members, ranks)
    prev = np.arange(-1, len(symbols), dtype=np.int32)
    prefix_end = np.arange(1, len(symbols) + 1, dtype=np.int32)
    shard_starts = shard_offsets[:-1]
    cursors = shard_offsets[1:]
    while True:
        cursors = groups.holding_slot[cursors - 1].astype(np.intp)
        is_active = cursors > shard_starts
        shard_starts = shard_starts[is_active]
        cursors = cursors[is_active]
        if not len(cursors):
            return groups.of, prefix_end
        suffixes = groups.members(cursors)
        left = prev[suffixes]
        is_head = np.ones(len(suffixes) + 1, bool)
        np.not_equal(left[1:], suffixes[:-1], out=is_head[1:-1])
        (heads,) = is_head.nonzero()
        prev_smaller = left[heads[:-1]].astype(np.intp)
        ends = prefix_end[suffixes[heads[1:] - 1]]
        prev[ends] = prev_smaller
        (non_sentinel_idx,) = (symbols[prev_smaller] != SENTINEL).nonzero()
        prev_smaller = prev_smaller[non_sentinel_idx]
        prefix_end[prev_smaller] = ends[non_sentinel_idx]
        groups.promote(
            prev_smaller, heads[non_sentinel_idx + 1] - heads[non_sentinel_idx]
        )


def _induce_suffix_order(
    symbols: np.ndarray,
    group_ids: np.ndarray,
    prefix_end: np.ndarray,
    shard_offsets: np.ndarray,
) -> np.ndarray:
    """Fill each suffix array by induced sorting in a single ascending scan.

    Members of a group share a prefix, so their order is that of the suffixes following it. Those
    suffixes are smaller, and scanning one assigns its dependents to their groups' next free slots.
    """
    (dependents,) = (symbols != SENTINEL).nonzero()
    dependent_offsets = sizes_to_offsets(
        np.bincount(prefix_end[dependents], minlength=len(symbols))
    )
    dependents = dependents[prefix_end[dependents].argsort(kind="stable")]
    suffix_array = np.empty(len(symbols), np.intp)
    next_free = np.arange(len(symbols), dtype=np.int32)
    cursors = shard_offsets[:-1]
    shard_ends = shard_offsets[1:]
    (ready,) = (symbols == SENTINEL).nonzero()
    while len(cursors):
        target_groups = group_ids[ready].astype(np.intp)
        order = target_groups.argsort(kind="stable")
        run_starts, sizes = runs(target_groups[order])
        target_groups = target_groups[order[run_starts]]
        slots = next_free[target_groups]
        suffix_array[concat_ranges(slots, sizes)] = ready[order]
        next_free[target_groups] = slots + sizes

        scan_ends = next_free[group_ids[suffix_array[cursors]]].astype(np.intp)
        scanned = suffix_array[concat_ranges(cursors, scan_ends - cursors)]
        starts = dependent_offsets[scanned]
        ready = dependents[
            concat_ranges(starts, dependent_offsets[scanned + 1] - starts)
        ]
        is_active = scan_ends < shard_ends
        cursors = scan_ends[is_active]
        shard_ends = shard_ends[is_active]
    return suffix_array
