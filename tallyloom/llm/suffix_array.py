"""Non-recursive suffix array construction by grouping (GSACA; Baier, CPM 2016).

The first phase sorts the suffixes into groups with equal Lyndon prefixes: the text up to the next smaller suffix.
It processes the groups in descending order and appends each group's prefix to the prefixes of its members'
previous smaller suffixes. The second phase sorts each group by the suffixes that follow the common prefix.
Each phase processes every suffix a constant number of times.

Both phases are sequential within a string, so they are vectorized across many strings that advance in lockstep.
"""

import numpy as np

from tallyloom.llm.batches import concat_ranges, find_run_starts


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each string ``data[offsets[i]:offsets[i + 1]]`` in that same range, as indices into ``data``."""
    # A sentinel before and after every string acts as the root of its pointers and as its empty suffix.
    sentinels = offsets + np.arange(len(offsets))
    is_sentinel = np.zeros(len(data) + len(offsets), bool)
    is_sentinel[sentinels] = True
    string_ids = np.cumsum(is_sentinel, dtype=np.int32)
    symbols = string_ids.astype(np.int64) * 257
    symbols[~is_sentinel] += data.astype(np.int16) + 1
    order = _order_groups(
        *_group_by_lyndon_prefix(symbols, sentinels, is_sentinel),
        sentinels,
        is_sentinel,
    )[~is_sentinel]
    return order - string_ids[order]


class _SuffixGroups:
    """Groups of suffixes, each identified by the first of the consecutive slots it will occupy in the suffix array."""

    def __init__(self, symbols: np.ndarray):
        count = len(symbols)
        (
            self.of_suffix,
            self.ending_at,
            self._size,
            self._list_start,
            self._list_size,
        ) = np.zeros((5, count), np.int32)
        self._lists = np.zeros(2 * count, np.int32)
        self._listed = 0
        sorted_symbols, suffixes = np.divmod(
            np.sort(symbols * count + np.arange(count)), count
        )
        starts = find_run_starts(sorted_symbols)
        self._create(starts, suffixes, starts)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return each group's members in text order, skipping stale entries for suffixes that have since moved."""
        sizes = self._list_size[groups]
        entries = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return entries[self.of_suffix[entries] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move ``suffixes`` into new groups in the highest slots of their old groups, in ascending order of rank."""
        old_groups = self.of_suffix[suffixes]
        order = (old_groups.astype(np.int64) << 32 | ranks).argsort(kind="stable")
        old_groups = old_groups[order]
        starts = find_run_starts(old_groups, ranks[order])
        sources = old_groups[starts]
        new_groups = (
            sources
            + self._size[sources]
            - (old_groups.searchsorted(sources, "right") - starts)
        )
        lowest = find_run_starts(sources)
        lowest = lowest[new_groups[lowest] > sources[lowest]]
        self._size[sources[lowest]] = new_groups[lowest] - sources[lowest]
        self.ending_at[new_groups[lowest] - 1] = sources[lowest]
        self._create(new_groups, suffixes[order], starts)

    def _create(
        self, groups: np.ndarray, suffixes: np.ndarray, starts: np.ndarray
    ) -> None:
        sizes = _run_lengths(starts, len(suffixes))
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._list_size[groups] = sizes
        self._list_start[groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, sentinels: np.ndarray, is_sentinel: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's group, its previous smaller suffix, and the end of its Lyndon prefix."""
    groups = _SuffixGroups(symbols)
    # Until a suffix is processed, these are its pointers in a doubly linked list of the unprocessed suffixes.
    previous = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    end = np.arange(1, len(symbols) + 1, dtype=np.int32)
    slots = sentinels[1:] - 1
    while len(slots := slots[~is_sentinel[slots]]):
        current_groups = groups.ending_at[slots]
        members = groups.members(current_groups)
        # Contiguous members repeat the same prefix and share their previous smaller suffix.
        run_starts = np.concatenate(
            [[True], end[members[:-1]] != members[1:]]
        ).nonzero()[0]
        run_lengths = _run_lengths(run_starts, len(members))
        parents = previous[members[run_starts]]
        stops = end[members[run_starts + run_lengths - 1]]
        previous[members] = parents.repeat(run_lengths)
        end[parents], previous[stops] = stops, parents
        has_parent = ~is_sentinel[parents]
        groups.promote(parents[has_parent], run_lengths[has_parent])
        slots = current_groups - 1
    end[sentinels] = -1
    return groups.of_suffix, previous, end


def _order_groups(
    suffix_groups: np.ndarray,
    previous: np.ndarray,
    end: np.ndarray,
    sentinels: np.ndarray,
    is_sentinel: np.ndarray,
) -> np.ndarray:
    """Visit suffixes in ascending order, placing those whose prefix ends at each one in their group's next free slot."""
    order = np.zeros(len(suffix_groups), np.int32)
    free_slot = np.arange(len(suffix_groups), dtype=np.int32)
    slots = sentinels[:-1]
    order[slots] = sentinels[1:]
    while len(slots):
        current = order[slots]
        suffixes = current - 1
        while len(suffixes := suffixes[ends_at_current := end[suffixes] == current]):
            group_ids = suffix_groups[suffixes]
            order[free_slot[group_ids]] = suffixes
            free_slot[group_ids] += 1
            suffixes = previous[suffixes]
            current = current[ends_at_current]
        slots = slots[~is_sentinel[slots + 1]] + 1
    return order


def _run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts, [total]])[1:] - starts
