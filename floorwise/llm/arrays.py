"""Vectorized NumPy and Arrow helpers for processing batches of short sequences within a task."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# One odd hash multiplier per byte position; longer strings wrap around.
POSITION_MULTIPLIERS = np.random.default_rng(1).integers(
    0, 2**64, 256, np.uint64
) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each item in the concatenated sequences."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def records(**fields) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists. The values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class StringIndex:
    """A hash index over a fixed set of distinct strings, to avoid rehashing them on each lookup."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        hashes, indices = np.unique(self._hashes(strings), return_index=True)
        self._by_hash = pd.Index(hashes)
        self._places = indices.astype(np.int32)

    def __len__(self) -> int:
        return len(self.strings)

    def find(self, queries: pa.Array) -> np.ndarray:
        """Return each query string's index, or -1. Hash matches are checked for collisions."""
        indices = self._by_hash.get_indexer(self._hashes(queries))
        hits = np.flatnonzero(indices >= 0)
        indices[hits] = self._places[indices[hits]]
        is_collision = pc.not_equal(
            self.strings.take(indices[hits]), queries.take(hits)
        )
        if len(collisions := hits[is_collision.to_numpy(zero_copy_only=False)]):
            indices[collisions] = pc.index_in(
                queries.take(collisions), self.strings
            ).fill_null(-1)
        return indices

    @staticmethod
    def _hashes(strings: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(strings)
        starts = np.repeat(offsets[:-1].astype(np.uint8), np.diff(offsets))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        positions = np.arange(len(data)).astype(np.uint8) - starts
        np.cumsum(POSITION_MULTIPLIERS[positions] * data, out=prefix_sums[1:])
        return np.diff(prefix_sums[offsets])


class Spans(NamedTuple):
    """Half-open intervals, each relative to the start of its parent text (index `owner`)."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_arrow(cls, spans: pa.ListArray) -> "Spans":
        """Build spans from one list of (start, end) per text, treating null lists as empty."""
        columns = (spans.value_parent_indices(), *spans.flatten().flatten())
        return cls(*(column.to_numpy() for column in columns))

    def without(self, other: "Spans", text_lengths: np.ndarray) -> "Spans":
        """Subtract `other` from these spans and return the remainder as maximal intervals."""
        offsets = lengths_to_offsets(text_lengths + 1)
        mask = np.zeros(offsets[-1], bool)
        for (owner, start, end), value in ((self, True), (other, False)):
            mask[ranges(offsets[owner] + start, end - start)] = value
        starts, ends = find_true_runs(mask)
        owner = np.searchsorted(offsets, starts, "right") - 1
        return Spans(owner, starts - offsets[owner], ends - offsets[owner])

    def merged(self) -> "Spans":
        """Return sorted spans, with overlapping and adjacent intervals merged."""
        base = self.owner.astype(np.int64) << 32
        starts = np.sort(base + self.start)
        ends = np.sort(base + self.end)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def totals(self, num_rows: int) -> np.ndarray:
        """Return the total interval length for each text."""
        return np.bincount(self.owner, self.end - self.start, num_rows).astype(np.int64)

    def to_arrow(self, num_rows: int) -> pa.ListArray:
        """Return one list of (start, end) per text. The intervals must be sorted by `owner`."""
        return to_list_array(
            records(start=self.start, end=self.end), self.owner, num_rows
        )
