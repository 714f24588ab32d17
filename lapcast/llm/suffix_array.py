"""Suffix array and LCP array construction for a shard's bytes, using two-stage sorting (Itoh and Tanaka, 1999).

A suffix is *S-type* if it sorts before its successor, the suffix that starts one byte later, and *L-type* otherwise.
Only S-type suffixes are sorted by comparison. A single scan over the first-byte buckets then induces the order of
the L-type suffixes.
"""

import numpy as np

from lapcast.llm.arrays import run_start_mask, uint64_prefixes


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``data`` must be non-empty."""
    # A run of equal bytes is S-type if it is followed by a larger byte.
    run_starts = np.flatnonzero(run_start_mask(data))
    run_is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    is_s_type = np.repeat(run_is_s_type, np.diff(run_starts, append=len(data)))
    return _induced_sort(
        data, is_s_type, _sort_s_type_suffixes(data, np.flatnonzero(is_s_type))
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each suffix array entry and the previous entry.

    A suffix's LCP is one less than that of the suffix starting one byte earlier in the text, unless it and the
    previous entry are preceded by different bytes. Only these irreducible LCP values are computed by comparison
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prefixes = uint64_prefixes(data).astype(np.uint64)
    preceding_byte = np.append(np.int16(-1), data)[suffixes]
    irreducible = np.flatnonzero(run_start_mask(preceding_byte))[1:]
    start = pos = suffixes[irreducible]
    prev_pos = suffixes[irreducible - 1]
    match_end = np.arange(size)
    while len(start):
        diff_bits = prefixes[pos] ^ prefixes[prev_pos]
        remaining = size - np.maximum(pos, prev_pos)
        active = (diff_bits == 0) & (remaining > 8)
        finished = np.flatnonzero(~active)
        equal_bytes = 8 - np.searchsorted(
            256 ** np.arange(8, dtype=np.uint64), diff_bits[finished], "right"
        )
        match_end[start[finished]] = pos[finished] + np.minimum(
            equal_bytes, remaining[finished]
        )
        start = start[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_end)[suffixes] - suffixes


class _Ranking:
    """Order and ranks of partially sorted items. Tied items share the rank of their group's first slot."""

    def __init__(self, count: int):
        self.order = np.arange(count)
        self.rank = np.zeros(count, np.int64)

    def settle(
        self, slots: np.ndarray, items: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Assign sorted ``items`` to ``slots``, update their ranks and return the slots that are still tied."""
        self.order[slots] = items
        self.rank[items] = np.maximum.accumulate(slots * is_group_start)
        return slots[~(is_group_start & np.roll(is_group_start, -1))]


def _sort_s_type_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Stage 1: sort S-type suffixes by their bytes up to the next S-type suffix, then by prefix doubling."""
    count = len(starts)
    prefixes = uint64_prefixes(data).astype(np.uint64)
    gaps = np.diff(starts, append=2 * len(data) + 8)
    ranking = _Ranking(count)

    slots, depth = np.arange(count), 0
    while len(slots):
        items = ranking.order[slots]
        group = ranking.rank[items]
        key = prefixes[np.minimum(starts[items] + depth, len(data))]
        order = np.lexsort((key, group)) if depth else np.argsort(key)
        slots = ranking.settle(
            slots, items[order], run_start_mask(group) | run_start_mask(key[order])
        )
        depth = depth + 8
        # Stop comparing a group once all its members have reached their next S-type suffix after the same bytes.
        items = ranking.order[slots]
        group, gap = ranking.rank[items], gaps[items]
        needs_more_bytes = np.zeros(count, bool)
        needs_more_bytes[
            group[(gap > depth) | (run_start_mask(gap) & ~run_start_mask(group))]
        ] = True
        slots = slots[needs_more_bytes[group]]

    slots = ranking.settle(
        np.arange(count), ranking.order, run_start_mask(ranking.rank[ranking.order])
    )
    step = 1
    while len(slots):
        items = ranking.order[slots]
        key = ranking.rank[items] * count + ranking.rank[items + step]
        order = np.argsort(key, kind="stable")
        slots = ranking.settle(slots, items[order], run_start_mask(key[order]))
        step = 2 * step
    return starts[ranking.order]


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Stage 2: place the L-type suffixes at the start of each bucket, in the order of their successors."""
    sizes = np.bincount(data, minlength=256)
    l_type_sizes = sizes - np.bincount(data[sorted_s_type], minlength=256)
    bucket_ends = np.cumsum(sizes)
    next_free = bucket_ends - sizes
    suffixes = np.empty(len(data), np.int64)
    suffixes[
        np.arange(len(sorted_s_type))
        + np.repeat(np.cumsum(l_type_sizes), sizes - l_type_sizes)
    ] = sorted_s_type
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(successors: np.ndarray) -> None:
        l_type_starts = successors[follows_l_type[successors]] - 1
        first_bytes = data[l_type_starts]
        counts = np.bincount(first_bytes, minlength=256)
        next_free[:] += counts
        targets = np.arange(len(l_type_starts)) + np.repeat(
            next_free - np.cumsum(counts), counts
        )
        suffixes[targets] = l_type_starts[np.argsort(first_bytes, kind="stable")]

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(sizes):
        scan_start = bucket_ends[byte] - sizes[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(suffixes[scan_start : bucket_ends[byte]])
    return suffixes
