"""Store a chunk of texts in one contiguous byte buffer for vectorized processing within a task."""

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from floorwise.llm.arrays import (
    Spans,
    to_binary_array,
    find_equal_runs,
    flatten_to_bytes,
    lengths_to_offsets,
    ranges,
    find_true_runs,
)

# Terminates every text in the buffer. This byte never occurs in valid UTF-8.
END_BYTE = 0xFF

SURROGATES = range(0xD800, 0xE000)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes. Texts are never split, so slices may be larger."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts, counts = find_equal_runs(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    return map(slice, starts.tolist(), (starts + counts).tolist())


@cache
def character_table(*classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of its regex character class, or 0 if none matches.

    Classes are evaluated by the tokenizers library, whose Unicode version may differ from Python's.
    """
    code_points = np.r_[
        : SURROGATES.start, SURROGATES.stop : sys.maxunicode + 1
    ].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, char_class in enumerate(classes, 1):
        matched_chars = normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str(all_chars)
        table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = class_id
    return table


class Words(NamedTuple):
    """The dictionary-encoded words of a chunk, with their byte positions in its buffer."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


class TextBuffer:
    """UTF-8 texts concatenated in `data`, each terminated by `END_BYTE`. Nulls become empty texts."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", bytes([END_BYTE])
        )
        self.data, self.offsets = flatten_to_bytes(terminated)
        self.lengths = np.diff(self.offsets) - 1

    def __len__(self) -> int:
        return len(self.lengths)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert buffer positions to code point offsets from the start of their text."""
        if not len(positions):
            return positions
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[self.owner(positions)]
        continuation_counts = np.searchsorted(
            continuations, positions
        ) - np.searchsorted(continuations, text_starts)
        return positions - text_starts - continuation_counts

    def classes(self, table: np.ndarray) -> np.ndarray:
        """Look up each byte's character class in a `character_table`; `END_BYTE` maps to 0."""
        ascii_classes = table[:128].tobytes() + bytes(128)
        byte_classes = np.frombuffer(
            bytearray(self.data).translate(ascii_classes), np.uint8
        )
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        for n_bytes, min_lead, max_lead in (
            (2, 0xC0, 0xDF),
            (3, 0xE0, 0xEF),
            (4, 0xF0, 0xF4),
        ):
            starts = lead_positions[
                (self.data[lead_positions] >= min_lead)
                & (self.data[lead_positions] <= max_lead)
            ]
            code_points = self.data[starts].astype(np.int32) - min_lead
            for i in range(1, n_bytes):
                code_points = code_points << 6 | self.data[starts + i] & 0x3F
            for i in range(n_bytes):
                byte_classes[starts + i] = table[code_points]
        return byte_classes

    def words(self, word_mask: np.ndarray) -> Words:
        """Extract the runs of bytes where `word_mask` is true. It must be false at `END_BYTE`."""
        start, end = find_true_runs(word_mask)
        words_and_gaps = to_binary_array(
            self.data, np.r_[np.c_[start, end].ravel(), len(self.data)]
        )
        return self._coded(
            start, end, words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )

    def split(self, start_mask: np.ndarray) -> Words:
        """Split the whole buffer before each byte where `start_mask` is true."""
        boundaries = np.r_[np.flatnonzero(start_mask), len(self.data)]
        return self._coded(
            boundaries[:-1], boundaries[1:], to_binary_array(self.data, boundaries)
        )

    def without(self, spans: Spans) -> pa.Array:
        """Return the bytes of each text with the given disjoint byte spans removed."""
        keep_mask = self.data != END_BYTE
        keep_mask[
            ranges(self.offsets[spans.owner] + spans.start, spans.end - spans.start)
        ] = False
        return to_binary_array(
            self.data[keep_mask],
            lengths_to_offsets(self.lengths - spans.totals(len(self))),
        )

    def _coded(self, start: np.ndarray, end: np.ndarray, words: pa.Array) -> Words:
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(start, self.offsets)
        return Words(
            start, end, offsets, encoded.indices.to_numpy(), encoded.dictionary
        )
