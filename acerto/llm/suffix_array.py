"""NumPy suffix array and hashing routines that a task runs on one shard of text.

A shard is a concatenation of passages, each followed by a separator byte. `remaining` holds the
number of bytes left in the passage at each position, so comparisons never cross a passage boundary.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A symbol is the byte value plus one, or 0 past the end of a passage.
_SYMBOL_BITS = 9
_WORD_BYTES = 8
# Avoid a power-of-two stride, which would make lanes compete for the same cache lines.
_LANE_BYTES = 251
_SEARCH_BLOCK = 16_384
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(text: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return all positions sorted by suffix, breaking ties by position.

    Uses the prefix doubling of Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that
    share their first `depth` bytes form a group. Sorting a group by the ranks `depth` bytes ahead
    doubles the depth, and singleton groups are skipped in later rounds.
    """
    size = len(text)
    unsorted, is_group_start, depth = _sort_by_prefix(text, remaining)
    slots = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    while len(slots):
        ranks[unsorted] = group_ids = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, unsorted = slots[tied], unsorted[tied]
        keys = group_ids[tied] * np.int64(size) + ranks[depth:][unsorted]
        key_order = np.argsort(keys, kind="stable")
        unsorted = unsorted[key_order]
        is_group_start = _mark_group_starts(keys[key_order])
        depth = 2 * depth
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


def build_lcp_array(
    text: np.ndarray, remaining: np.ndarray, suffix_array: np.ndarray, most: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at `most`.

    As in Kasai et al. (2001), positions are visited in text order, each starting from the previous
    length minus one. The text is split into lanes, which advance in parallel and compare one
    machine word at a time.
    """
    size = len(text)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    limits = np.minimum(np.minimum(remaining, remaining[predecessors]), most)
    limits[suffix_array[:1]] = 0
    padded = np.append(text, np.zeros(_WORD_BYTES - 1, np.uint8))
    words = sliding_window_view(padded, _WORD_BYTES).view("<u8")[:, 0]
    lcp = np.zeros(size, np.int64)
    positions = np.arange(0, size, _LANE_BYTES)
    lane_ends = np.minimum(positions + _LANE_BYTES, size)
    matched = np.zeros_like(positions)
    while len(positions):
        diff_bits = (
            words[positions + matched] ^ words[predecessors[positions] + matched]
        )
        limit = limits[positions]
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        lcp[positions] = matched = np.minimum(matched + equal_bytes, limit)
        is_final = (equal_bytes < _WORD_BYTES) | (matched == limit)
        positions = positions + is_final
        matched = np.maximum(matched - is_final, 0)
        if not (is_active := positions < lane_ends).all():
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
            matched = matched[is_active]
    return lcp[suffix_array]


def contains_windows(
    text: np.ndarray,
    suffix_array: np.ndarray,
    query_text: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> np.ndarray:
    """Check which `width`-byte windows of `query_text` at `positions` occur in `suffix_array`."""

    def extract_windows(source: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sliding_window_view(source, width)[starts].view(f"S{width}").ravel()

    found = np.zeros(len(positions), bool)
    for block_start in range(0, len(positions), _SEARCH_BLOCK):
        block = slice(block_start, block_start + _SEARCH_BLOCK)
        queries = extract_windows(query_text, positions[block])
        low = np.zeros(len(queries), np.int64)
        count = len(suffix_array)
        while count > 1:
            half = count // 2
            low += half * (extract_windows(text, suffix_array[low + half]) <= queries)
            count -= half
        found[block] = extract_windows(text, suffix_array[low]) == queries
    return found


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every full `width`-byte sliding window."""

    def mix(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        mixed = head * _ODD_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += tail
        mixed *= _ODD_MULTIPLIER
        return mixed

    return _rolling_reduce(text.astype(np.uint64) + np.uint64(1), width, mix).view(
        np.int64
    )


def compute_window_anchors(
    text: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (its minimum n-gram hash) and whether the window starts a run.

    An n-gram is a third of a window long. A run ends where the anchor changes or occurs again, so
    two equal windows, even overlapping ones, fall in different runs with the same anchor
    (winnowing, Schleimer et al., 2003).
    """
    ngram_size = max(width // 3, 1)
    hashes = window_hashes(text, ngram_size)
    anchors = _rolling_reduce(hashes, width - ngram_size + 1, np.minimum)
    is_run_start = hashes[width - ngram_size :] == anchors
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    is_run_start[:1] = True
    return anchors, is_run_start


def _sort_by_prefix(
    text: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort all positions by the longest prefix that packs into an int64 along with the position.

    Returns:
        The sorted positions, whether each starts a group, and the prefix length in bytes shared
        within a group. A suffix shorter than that forms a singleton group.
    """
    size = len(text)
    position_bits = len(text).bit_length()
    depth = (63 - position_bits) // _SYMBOL_BITS
    symbols = np.append(text, np.zeros(depth, np.int16)) + 1
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= symbols[offset : offset + size] * (remaining > offset)
    keys = np.sort(keys << position_bits | np.arange(size))
    positions = keys & (2**position_bits - 1)
    return (
        positions,
        _mark_group_starts(keys >> position_bits) | (remaining < depth)[positions],
        depth,
    )


def _mark_group_starts(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two halves that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
