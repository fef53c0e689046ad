"""Suffix array construction by induced sorting, and longest common prefix (LCP) arrays.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). Its scans are sequential in principle, but all
slots up to the first empty one can be processed together, so they are vectorized with NumPy.
LCP values are computed in text order (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from clicktide.llm.arrays import lengths_to_offsets

_EMPTY = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols are small non-negative integers."""
    text = np.zeros(len(symbols) + 1, np.int32)
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    if np.bincount(text).max() == 1:
        return np.argsort(text)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Inducing from leftmost S-type (LMS) positions in any order sorts the LMS substrings. Their
    # ranks form a text of at most half the length, whose suffix array orders the LMS suffixes.
    approximate_order = buckets.induce(lms_positions)
    reduced_text = _rank_lms_substrings(
        text, lms_positions, approximate_order[is_lms[approximate_order]]
    )
    return buckets.induce(lms_positions[_sort_suffixes(reduced_text)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix), based on the next differing symbol."""
    diffs = np.diff(text)
    change_positions = np.flatnonzero(diffs)
    return np.append(
        np.repeat(diffs[change_positions] > 0, np.diff(change_positions, prepend=-1)),
        True,
    )


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type before S-type in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        alphabet_size = int(text.max()) + 1
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * alphabet_size)
        offsets = lengths_to_offsets(sizes)[::2]
        self.fronts = offsets[:-1]
        self.backs = len(text) - offsets[1:]
        self.for_smaller = np.repeat(np.tile([False, True], alphabet_size), sizes)
        # NumPy uses radix sort for 16-bit keys.
        self.text = (
            text.astype(np.int16) if alphabet_size <= np.iinfo(np.int16).max else text
        )
        # Bucket of the preceding suffix if it is L-type or S-type, respectively; otherwise 0.
        self.larger_before = np.roll(self.text * ~is_s_type, 1)
        self.smaller_before = np.roll(self.text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes, then induce L-types left to right and S-types right to left."""
        # Unused slots hold suffix 0, which has no preceding suffix and so induces nothing.
        slots = np.where(self.for_smaller, 0, _EMPTY)
        _append_to_buckets(
            slots[::-1],
            self.backs.copy(),
            lms_positions[::-1],
            self.text[lms_positions[::-1]],
        )
        _induce_sort(slots, self.fronts.copy(), self.larger_before)
        slots[1:][self.for_smaller[1:]] = _EMPTY
        reversed_slots = slots[::-1].copy()
        _induce_sort(reversed_slots, self.backs.copy(), self.smaller_before)
        return reversed_slots[::-1]


def _induce_sort(
    slots: np.ndarray, next_free: np.ndarray, preceding_buckets: np.ndarray
) -> None:
    """Scan the slots, appending each entry's preceding suffix to its bucket later in the array."""
    cursor, batch_size = 0, 1
    while cursor < len(slots):
        batch = slots[cursor : cursor + batch_size]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        buckets = preceding_buckets.take(batch)
        inducing_indices = (buckets != 0).nonzero()[0]
        _append_to_buckets(
            slots,
            next_free,
            batch.take(inducing_indices) - 1,
            buckets.take(inducing_indices),
        )
        cursor = cursor + len(batch)
        batch_size = max(4 * len(batch), batch_size // 2)


def _append_to_buckets(
    slots: np.ndarray, next_free: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write suffixes to the next free slots of their buckets, preserving their order."""
    order = buckets.argsort(kind="stable")
    buckets = buckets.take(order).astype(np.intp)
    indices = np.arange(len(buckets))
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    target_slots = next_free.take(buckets) + indices - np.maximum.accumulate(run_starts)
    slots[target_slots] = suffixes.take(order)
    next_free[buckets] = target_slots + 1


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, sorted_starts: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given the starts sorted by substring."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[starts] = np.arange(len(starts))
    lms_indices = lms_indices[sorted_starts]
    lengths = np.diff(starts, append=starts[-1])[lms_indices]
    is_new_rank = np.ones(len(sorted_starts), bool)
    pending = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(pending):
        pending = pending[
            text[offset:][sorted_starts[pending]]
            == text[offset:][sorted_starts[pending - 1]]
        ]
        at_end = lengths[pending] == offset
        is_new_rank[pending[at_end]] = False
        pending, offset = pending[~at_end], offset + 1
    ranks = np.empty(len(sorted_starts), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks


def predecessors(suffix_array: np.ndarray) -> np.ndarray:
    """Return the start of each suffix's lexicographic predecessor, or the text length if none."""
    prev_starts = np.empty_like(suffix_array)
    prev_starts[suffix_array] = np.append(len(suffix_array), suffix_array)[:-1]
    return prev_starts


def permuted_lcp(
    data: np.ndarray, prev_starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, in text order, up to ``max_length`` bytes.

    Where a suffix and its predecessor match and remain paired at the next position, the LCP is
    the next value plus 1. Bytes are thus only compared at the ends of such chains, eight at a time.
    """
    size = len(data)
    padded = np.append(data, np.zeros(max_length + 8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    is_reducible = (padded[prev_starts] == data) & (
        np.roll(prev_starts, -1) == prev_starts + 1
    )
    is_reducible[-1:] = False
    chain_ends = np.flatnonzero(~is_reducible)

    lcp = np.full(len(chain_ends), max_length)
    pending = np.arange(len(chain_ends))
    left = chain_ends
    right = prev_starts[chain_ends]
    for offset in range(0, max_length, 8):
        diff_bits = uint64_view[offset:][left] ^ uint64_view[offset:][right]
        is_equal = diff_bits == 0
        lowest_bit = diff_bits[~is_equal] & -diff_bits[~is_equal]
        lcp[pending[~is_equal]] = (
            np.bitwise_count(lowest_bit - 1).astype(np.int64) // 8 + offset
        )
        pending = pending[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    lcp = np.minimum(lcp, size - np.maximum(chain_ends, prev_starts[chain_ends]))
    return np.minimum(
        np.repeat(chain_ends + lcp, np.diff(chain_ends, prepend=-1)) - np.arange(size),
        max_length,
    )


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Flag positions where the substring of the given length also occurs elsewhere."""
    prev_starts = predecessors(build_suffix_array(data))
    is_repeated = permuted_lcp(data, prev_starts, length) == length
    is_repeated[prev_starts[is_repeated]] = True
    return is_repeated
