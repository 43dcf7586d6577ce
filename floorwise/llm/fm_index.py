"""An FM-index over an integer sequence, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

from floorwise.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

# Terminates the indexed sequence and left-pads phrases. All other symbols are larger.
SENTINEL = 0


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.r_[packed, np.zeros(8 - len(packed) % 8, np.uint8)].view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Stores symbols as one bit vector per level, each stably partitioned by the previous bit.

    Levels start at the least significant bit, so the last level is sorted by symbol. Tracing a
    position through the levels gives the number of smaller symbols plus the symbol's rank at that
    position, which is the LF mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels: list[tuple[RankBitVector, int]] = []
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        for level in range((alphabet_size - 1).bit_length()):
            is_set = symbols & 1 << level != 0
            zero_symbols = symbols.compress(~is_set)
            self.levels.append((RankBitVector(is_set), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_set)])

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to `positions`, using `symbols` if given or else the stored symbols."""
        for level, (bits, num_zeros) in enumerate(self.levels):
            is_set = (
                bits.at(positions) if symbols is None else symbols >> level & 1 != 0
            )
            rank = bits.rank(positions)
            positions = np.where(is_set, num_zeros + rank, positions - rank)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of `symbols` (1 to `alphabet_size` - 1) and a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_interval: int = 16
    ):
        text = np.r_[symbols, SENTINEL]
        suffix_array = build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % sample_interval == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match; `phrases` has one per row."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            active = active[(column[active] != SENTINEL) & (low[active] < high[active])]
            bounds = np.stack([low[active], high[active]])
            low[active], high[active] = self.transform.sorted_places(
                bounds, column[active]
            )
        return lengths_to_parent_indices(high - low), self._locate(
            ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying the LF mapping until a sampled row is reached."""
        starts = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_places(rows[~is_sampled])
            steps += 1
        return starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a `SENTINEL`-terminated text by prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    keys = np.zeros(len(text), np.int64)
    for offset in range(min(prefix_length, len(text))):
        keys <<= bits_per_symbol
        keys[: len(text) - offset] |= text[offset:]
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    while True:
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied[sort_order]]
        run_starts, run_lengths = find_equal_runs(keys[sort_order])
        rank[suffixes] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        if not len(tied):
            return suffix_array
        keys = rank[suffix_array[tied]] << 32 | rank[suffix_array[tied] + prefix_length]
        prefix_length *= 2
