"""An array-backed byte-level BPE vocabulary with speculate-and-verify word encoding.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A cheap greedy tokenization can therefore be verified pair by pair, and only words that fail
verification need the merge loop.
"""

import heapq
import json
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from floorwise.errors import UsageError
from floorwise.llm.arrays import (
    find_equal_runs,
    flatten_to_bytes,
    lengths_to_parent_indices,
    ranges,
)

NO_TOKEN = -1
NO_MERGE_RANK = 2**31 - 1

# Vectorized loops run one iteration per token of the longest word. Words above this length are
# speculated and verified too, but their match selection and fallback merge run sequentially.
SHORT_WORD_LENGTH = 64

# Number of bytes of long words matched per batch, which bounds memory usage.
MATCH_BLOCK = 1 << 15


class BytePairVocabulary:
    """Tokens indexed by id, merges indexed by rank, and added tokens, which are matched first."""

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, added: dict[bytes, int]
    ):
        """`merges` holds one (left id, right id, merged id) row per rank."""
        self.tokens = pa.array(tokens, pa.binary())
        self.added = added
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])

        left, right, self.merged = merges.T
        self.pairs = pd.Index(left << 32 | right)
        self.born, self.left, self.right = np.full((3, len(tokens)), -1)
        self.born[self.merged] = np.arange(len(merges))
        self.left[self.merged], self.right[self.merged] = left, right

        # A token is a valid candidate only if BPE encodes its bytes as that same token.
        reachable = set(self.byte_ids.tolist())
        for left_id, right_id, token in merges[
            self.compatible(left, right, self.merged)
        ].tolist():
            if left_id in reachable and right_id in reachable:
                reachable.add(token)
        self.edges, self.token_at = _build_trie(
            {tokens[token]: token for token in reachable} | added
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty byte strings."""
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LENGTH
        token_ids = np.full(len(data), NO_TOKEN)
        self._propose_short(data, starts[is_short], ends[is_short], token_ids)
        self._propose_long(data, starts[~is_short], ends[~is_short], token_ids)

        positions = np.flatnonzero(token_ids != NO_TOKEN)
        word_idx = lengths_to_parent_indices(lengths)[positions]
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_compatible = self.compatible(
            token_ids[positions[pairs]], token_ids[positions[pairs + 1]]
        )
        failed = np.zeros(len(lengths), bool)
        failed[word_idx[pairs[~is_compatible]]] = True
        self._merge_short(
            data, starts[failed & is_short], lengths[failed & is_short], token_ids
        )
        for start, end in zip(starts[failed & ~is_short], ends[failed & ~is_short]):
            token_ids[start:end] = self._merge_long(data[start:end])

        positions = np.flatnonzero(token_ids != NO_TOKEN)
        list_offsets = np.searchsorted(positions, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, token_ids[positions].astype(np.int32)
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge.

        If `before` is given, only merges applied before that token is created are considered.
        The merges that built the two tokens are undone in reverse order. At each step, the two
        tokens at the boundary must not have a merge that would have been applied earlier.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = (
            np.full(len(left), NO_MERGE_RANK) if before is None else self.born[before]
        )
        while len(pair_idx):
            crossed = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crossed]] = False
            active = ~crossed & (np.maximum(self.born[left], self.born[right]) >= 0)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self.born[left] > self.born[right]
            # Merges of equal rank are applied left to right.
            rank_limit = np.where(undo_left, self.born[left], self.born[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, NO_MERGE_RANK, ranks)

    def _longest_matches(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each of `starts`, bounded by `ends`, and its end offset."""
        tokens = np.full(len(starts), NO_TOKEN)
        match_ends = starts.copy()
        match_idx = np.arange(len(starts))
        node = np.zeros_like(starts)
        pos = starts
        while len(match_idx):
            node = self.edges.get_indexer(node << 8 | data[pos]) + 1
            pos = pos + 1
            terminal = np.flatnonzero(self.token_at[node] != NO_TOKEN)
            tokens[match_idx[terminal]], match_ends[match_idx[terminal]] = (
                self.token_at[node[terminal]],
                pos[terminal],
            )
            active = np.flatnonzero((node > 0) & (pos < ends[match_idx]))
            match_idx = match_idx[active]
            node = node[active]
            pos = pos[active]
        return tokens, match_ends

    def _propose_short(self, data, starts, ends, token_ids) -> None:
        """Write greedy longest matches into `token_ids`, each at the offset of its first byte."""
        while len(starts):
            token_ids[starts], match_ends = self._longest_matches(data, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _propose_long(self, data, starts, ends, token_ids) -> None:
        """Like `_propose_short`, but match at every byte and then select consecutive matches."""
        positions = ranges(starts, ends - starts)
        while len(block := positions[:MATCH_BLOCK]):
            word_ends = ends[np.searchsorted(ends, block, "right")]
            tokens, match_ends = self._longest_matches(data, block, word_ends)
            match_lengths = (match_ends - block).tolist()
            selected = []
            cursor = 0
            while cursor < len(match_lengths):
                selected.append(cursor)
                cursor += match_lengths[cursor]
            token_ids[block[selected]] = tokens[selected]
            positions = positions[cursor:]

    def _merge_short(self, data, starts, lengths, token_ids) -> None:
        """Run the merge loop vectorized across words, applying one merge per word per iteration."""
        pos = ranges(starts, lengths)
        word_idx = lengths_to_parent_indices(lengths)
        token_ids[pos] = self.byte_ids[data[pos]]
        rank = np.full(len(pos), NO_MERGE_RANK)
        stale = np.arange(len(pos))
        while len(pos):
            rank[stale] = NO_MERGE_RANK
            stale = stale[stale < len(pos) - 1]
            stale = stale[word_idx[stale] == word_idx[stale + 1]]
            rank[stale] = self._ranks(token_ids[pos[stale]], token_ids[pos[stale + 1]])
            run_starts, run_lengths = find_equal_runs(word_idx)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), run_starts)
            has_merge = best >> 32 != NO_MERGE_RANK
            merge_idx = best[has_merge] & 0xFFFFFFFF
            token_ids[pos[merge_idx]], token_ids[pos[merge_idx + 1]] = (
                self.merged[rank[merge_idx]],
                NO_TOKEN,
            )
            active = np.repeat(has_merge, run_lengths)
            active[merge_idx + 1] = False
            active = np.flatnonzero(active)
            pos = pos[active]
            word_idx = word_idx[active]
            rank = rank[active]
            merge_idx = np.searchsorted(active, merge_idx)
            stale = np.r_[merge_idx[merge_idx > 0] - 1, merge_idx]

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Run the merge loop on a single word in O(n log n), returning one entry per byte."""
        ids = self.byte_ids[word]
        ranks = self._ranks(ids[:-1], ids[1:]).tolist()
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE_RANK
        )
        tokens = [*ids.tolist(), NO_TOKEN]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))

        def get_rank(pos: int) -> int:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]] if pos >= 0 else NO_TOKEN
            return self._rank_of.get(pair, NO_MERGE_RANK)

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self.merged[rank]), NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) != NO_MERGE_RANK:
                    heapq.heappush(heap, (rank, neighbour))
        return tokens[:-1]


def load_vocabulary(path: str | Path) -> BytePairVocabulary:
    """Load a byte-level BPE file from the tokenizers library, ignoring truncation and padding."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise UsageError(f"{path} is not a plain byte-level BPE tokenizer")
    added = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    return build_vocabulary(spec["model"]["vocab"], parse_merge_pairs(spec), added)


def parse_merge_pairs(spec: dict) -> list[Sequence[str]]:
    """Return the pair of token strings for each merge in a tokenizer file, in rank order."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]


def build_vocabulary(
    ids: dict[str, int], merge_pairs: list[Sequence[str]], added: dict[bytes, int]
) -> BytePairVocabulary:
    """Build a vocabulary from token ids and merges that use a tokenizer file's token strings."""
    byte_decoder = _unicode_to_byte_map()
    id_to_token = {
        token_id: name.translate(byte_decoder).encode("latin-1")
        for name, token_id in ids.items()
    }
    id_to_token |= {token_id: content for content, token_id in added.items()}
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs]

    defined_ids = {
        token_id for token_id, token in id_to_token.items() if len(token) == 1
    }
    for left, right, token in merges:
        if token in defined_ids or left not in defined_ids or right not in defined_ids:
            raise UsageError(
                "every merge of a tokenizer must make a new token from earlier ones"
            )
        defined_ids.add(token)
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    return BytePairVocabulary(tokens, np.array(merges, np.int64).reshape(-1, 3), added)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the non-printable Latin-1 bytes they encode in the file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate((byte for byte in range(256) if byte not in printable), 256))


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges and the token id at each node.

    Edges are encoded as `node << 8 | byte`, and edge n leads to node n + 1.
    """
    edges, token_at = {}, [NO_TOKEN]
    for token, token_id in tokens.items():
        node = 0
        for byte in token:
            node = edges.setdefault(node << 8 | byte, len(token_at))
            if node == len(token_at):
                token_at.append(NO_TOKEN)
        token_at[node] = token_id
    return pd.Index(np.fromiter(edges, np.int64)), np.array(token_at)
