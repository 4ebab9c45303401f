"""Build the suffix array and longest previous factor (LPF) array for a single shard."""

import numpy as np

from tillhouse.llm.arrays import sliding_uint64

_BYTE_LIMITS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the sort order and each suffix's
    longest common prefix (LCP) length with its predecessor, capped at ``depth``. Each pass extends
    the ranks by as many bytes as fit alongside a rank in a 64-bit key.
    """
    uint64_view = sliding_uint64(data, ">")
    step = min((64 - len(starts).bit_length()) // 8, 7)
    order = np.arange(len(starts))
    rank = np.zeros(len(starts), np.uint64)
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    for offset in range(0, depth, step):
        width = min(step, depth - offset)
        keys = rank << 8 * width | uint64_view[offset:][starts] >> 64 - 8 * width
        permutation = np.argsort(keys, kind="stable")
        keys = keys[permutation]
        order = order[permutation]
        starts = starts[permutation]
        diff_bits = keys[1:] ^ keys[:-1]
        new_mismatches = np.flatnonzero((diff_bits != 0) & (lcp[1:] == depth))
        unmatched_bytes = np.searchsorted(
            _BYTE_LIMITS, diff_bits[new_mismatches], "right"
        )
        lcp[new_mismatches + 1] = offset + width - unmatched_bytes
        np.cumsum(diff_bits != 0, out=rank[1:], dtype=np.uint64)
    return order, lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each sorted suffix's longest match with one at a smaller position.

    The longest match is with the previous or next smaller position in suffix array order
    (Crochemore and Ilie, "Computing Longest Previous Factor in linear time", 2008).
    """
    left_matches = _match_with_previous_smaller(positions, lcp)
    right_matches = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1]
    )
    return np.maximum(left_matches, right_matches[::-1])


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position by vectorized pointer jumping."""
    previous = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
