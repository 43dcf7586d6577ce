"""Rabin-Karp hashes of sliding windows, and anchors (minimizers) for grouping equal windows.

A window's anchor is the minimum hash among its substrings of a shorter, fixed length (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's content, so equal windows
have equal anchors regardless of position. Adjacent windows usually share an anchor, so a whole run
of them can be shuffled as a single row.
"""

from typing import NamedTuple

import numpy as np

from floorwise.llm.arrays import find_equal_runs, ranges

HASH_BASE = 0x9E3779B97F4A7C15
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2**64, of each sliding window of `width` 64-bit symbols."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, current_width = symbols, 1
    for bit in bin(width)[3:]:
        combined = hashes[:-current_width] * np.uint64(
            pow(HASH_BASE, current_width, 2**64)
        )
        combined += hashes[current_width:]
        hashes = combined
        current_width = 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + symbols[current_width:]
            current_width += 1
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class AnchorRuns(NamedTuple):
    """Runs of `count` consecutive windows, starting at `place`, that share one anchor occurrence.

    The anchor is at a different offset in each window of a run, so those windows are all distinct.
    """

    anchor: np.ndarray
    place: np.ndarray
    count: np.ndarray


def find_anchor_runs(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    window: int,
    anchor_width: int,
) -> AnchorRuns:
    """Group the windows of the sequences at `starts` into runs by anchors of `anchor_width`."""
    hashes = rolling_hashes(symbols, anchor_width)
    packed_keys = hashes & ~LOW_32_BITS_MASK
    packed_keys |= np.arange(len(hashes), dtype=np.uint64)
    window_starts = ranges(starts, np.maximum(lengths - window + 1, 0))
    minimizers = sliding_minima(packed_keys, window - anchor_width + 1)[window_starts]
    run_starts, counts = find_equal_runs(minimizers)
    return AnchorRuns(
        hashes[minimizers[run_starts] & LOW_32_BITS_MASK].view(np.int64),
        window_starts[run_starts],
        counts,
    )
