"""Maximal repeat detection using an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004): longest common prefix (LCP) intervals form a tree, which is traversed bottom-up with a
stack. An interval is a maximal repeat unless all its suffixes are preceded by the same byte.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from floorwise.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from floorwise.llm.texts import END_BYTE, TextBuffer
from floorwise.llm.windows import HASH_BASE, LOW_32_BITS_MASK

# Number of 8-byte words hashed from the start of a suffix to distinguish it from most others.
HASHED_WORDS = 5


class Occurrences(NamedTuple):
    """All occurrences of all maximal repeats, sorted by `group`."""

    group: np.ndarray
    length: np.ndarray
    owner: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(texts: TextBuffer, min_length: int) -> Occurrences:
    """Find repeats of at least `min_length` bytes that cannot be extended left or right.

    Intended for short texts. Text boundaries never match anything, including each other.
    """
    positions, lcp = _build_enhanced_suffix_array(texts, min_length)
    group_ids, lengths, suffix_indices = find_left_diverse_intervals(
        lcp, texts.data[positions - 1], min_length
    )
    text_indices = texts.owner(positions)[suffix_indices]
    return Occurrences(
        group_ids,
        lengths,
        text_indices,
        positions[suffix_indices] - texts.offsets[text_indices],
    )


def find_left_diverse_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, length and suffix index of each occurrence of each maximal repeat.

    For each suffix in sorted order, `lcp` holds the length of its common prefix with the next
    suffix, and `prev_bytes` holds the preceding byte (`END_BYTE` at the start of a text).
    """
    lengths, left_bounds, right_bounds = _find_lcp_intervals(
        np.where(lcp >= min_length, lcp, 0)
    )
    change_counts = lengths_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == END_BYTE)
    )
    left_diverse = change_counts[right_bounds] > change_counts[left_bounds]
    lengths = lengths[left_diverse]
    left_bounds = left_bounds[left_diverse]
    right_bounds = right_bounds[left_diverse]
    sizes = right_bounds - left_bounds + 1
    group_ids = lengths_to_parent_indices(sizes)
    return group_ids, lengths[group_ids], ranges(left_bounds, sizes)


def _find_branching_suffixes(texts: TextBuffer, min_length: int) -> np.ndarray:
    """Return the positions of all suffixes that start a maximal repeat, plus a few false positives.

    Suffixes are bucketed by a hash of bytes sampled from their first `min_length` bytes, so each
    interval falls in one bucket. A bucket whose suffixes are all preceded by the same byte has no
    maximal repeat. This prunes the interior of every duplicated passage, which accounts for most
    of a repetitive corpus.
    """
    positions = ranges(
        texts.offsets[:-1], np.maximum(texts.lengths - min_length + 1, 0)
    )
    if not len(positions):
        return positions
    padded = np.r_[texts.data, np.zeros(7, np.uint8)]
    words = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))
    hashes = np.zeros(len(positions), np.uint64)
    for offset in np.linspace(0, max(min_length - 8, 0), HASHED_WORDS, dtype=int):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset:][positions] << np.uint64(8 * max(8 - min_length, 0))
        hashes *= np.uint64(HASH_BASE)
    sorted_keys = np.sort(hashes & ~LOW_32_BITS_MASK | positions.view(np.uint64))
    positions = (sorted_keys & LOW_32_BITS_MASK).view(np.int64)
    prev_bytes = texts.data[positions - 1]
    same_bucket = sorted_keys[1:] ^ sorted_keys[:-1] <= LOW_32_BITS_MASK
    bucket_ids = lengths_to_offsets(~same_bucket)
    is_branching = np.zeros(len(positions), bool)
    is_branching[
        bucket_ids[1:][
            same_bucket
            & ((prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == END_BYTE))
        ]
    ] = True
    return np.sort(positions[is_branching[bucket_ids]])


def _build_enhanced_suffix_array(
    texts: TextBuffer, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the suffixes from `_find_branching_suffixes`."""
    positions = _find_branching_suffixes(texts, min_length)
    lengths = (texts.offsets[texts.owner(positions) + 1] - 1 - positions).astype(
        np.int32
    )
    width = int(texts.lengths.max(initial=0)) + 1
    # Add one to every byte so that zero is free to pad the suffixes to a fixed width.
    shifted = np.r_[texts.data + np.uint8(1), np.zeros(width, np.uint8)]
    suffixes = sliding_window_view(shifted, width)[positions]
    suffixes *= np.arange(width, dtype=np.int32) < lengths[:, None]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    mismatch_or_end = (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)
    return positions[order], mismatch_or_end.argmax(axis=1)


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return each interval's prefix length and inclusive bounds; `lcp[i]` compares i with i+1."""
    lcp = np.r_[lcp, 0]
    change_points = np.flatnonzero(np.diff(lcp, prepend=0))
    intervals, stack = [], [(0, 0)]
    for suffix_index, length in zip(
        change_points.tolist(), lcp[change_points].tolist()
    ):
        left_bound = suffix_index
        while length < stack[-1][0]:
            interval_lcp, left_bound = stack.pop()
            intervals += (interval_lcp, left_bound, suffix_index)
        if length > stack[-1][0]:
            stack.append((length, left_bound))
    return np.array(intervals, np.int64).reshape(-1, 3).T
