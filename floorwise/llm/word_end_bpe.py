"""Encoding for BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix.

The suffix is treated as an extra byte that merges with the preceding byte before any other merge.
This reduces the vocabulary to plain byte-level BPE, which `bpe_vocabulary` can encode. The token
ids match those of the tokenizers library, which takes several times as long to compute them.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from floorwise.errors import UsageError
from floorwise.llm.bpe import (
    BORDER,
    CHAR_CLASSES,
    NUMBER,
    WHITE_SPACE,
    split_contractions,
)
from floorwise.llm.bpe_vocabulary import (
    BytePairVocabulary,
    build_vocabulary,
    parse_merge_pairs,
)
from floorwise.llm.texts import END_BYTE, TextBuffer, Words, character_table

# Normalizer and pre-tokenizer configuration expected in a supported tokenizer file.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Runs of this byte, which never occurs in valid UTF-8, are placeholders for added tokens.
PLACEHOLDER_BYTE = b"\xfe"

IS_SEGMENT_BYTE = np.isin(np.arange(256), [*b" \t\n\v\f\r", END_BYTE], invert=True)


@dataclass(frozen=True)
class WordEndTokenizer:
    """A BPE vocabulary with its normalization and pre-tokenization data. `plain` flags characters
    that need at most ASCII lowercasing; `added` maps each added token to its placeholder.
    """

    vocabulary: BytePairVocabulary
    normalizer: normalizers.Normalizer
    added: dict[str, bytes]
    classes: np.ndarray
    plain: np.ndarray

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        """Return the token ids of each text.

        Tokenization never crosses ASCII whitespace, so each distinct segment is encoded only once.
        """
        segments = texts.words(IS_SEGMENT_BYTE[texts.data])
        normalized = TextBuffer(self._normalized(segments.distinct))
        classes = normalized.classes(self.classes)
        classes[normalized.offsets[1:] - 1] = BORDER
        words = normalized.split(_word_start_mask(normalized.data, classes))
        suffixed_words = pc.binary_join_element_wise(
            words.distinct, b"", bytes([END_BYTE])
        )
        is_separator = classes[words.start] >= WHITE_SPACE
        return _assemble_token_ids(
            _assemble_token_ids(
                self.vocabulary.encode_words(suffixed_words), words, is_separator
            ),
            segments,
        )

    def _normalized(self, segments: pa.Array) -> pa.Array:
        texts = TextBuffer(segments)
        needs_normalizer = np.zeros(len(texts), bool)
        non_plain_positions = np.flatnonzero(
            (texts.classes(self.plain) == 0) & (texts.data != END_BYTE)
        )
        needs_normalizer[texts.owner(non_plain_positions)] = True
        for token in self.added:
            needs_normalizer |= pc.match_substring(segments, token).to_numpy(
                zero_copy_only=False
            )
        normalized = pa.array(
            map(self._normalize, segments.filter(needs_normalizer).to_pylist()),
            pa.binary(),
        )
        lowercased = pc.ascii_lower(segments.view(pa.string())).view(pa.binary())
        return pc.replace_with_mask(lowercased, needs_normalizer, normalized)

    def _normalize(self, segment: bytes) -> bytes:
        added_pattern = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        pieces = re.split(f"({added_pattern})", segment.decode(errors="replace"))
        normalize = self.normalizer.normalize_str
        return b" ".join(
            self.added.get(piece) or normalize(piece).encode() for piece in pieces
        )


def load_tokenizer(path: str | Path) -> WordEndTokenizer:
    """Load an end-of-word BPE file in the tokenizers format, ignoring truncation and padding."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    if not _is_word_end_bpe(spec):
        raise UsageError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    suffix = spec["model"]["end_of_word_suffix"]
    end_marker = chr(END_BYTE)
    token_ids = {
        token.replace(suffix, end_marker): token_id
        for token, token_id in spec["model"]["vocab"].items()
    }
    merges = [(token, end_marker) for token in token_ids if len(token) == 1]
    merges += [
        (left, right.replace(suffix, end_marker))
        for left, right in parse_merge_pairs(spec)
    ]
    placeholders = {
        token["content"]: PLACEHOLDER_BYTE * n
        for n, token in enumerate(spec["added_tokens"], 2)
    }
    added_ids = {
        placeholders[token["content"]] + bytes([END_BYTE]): token["id"]
        for token in spec["added_tokens"]
    }
    normalizer = Tokenizer.from_str(text).normalizer
    vocabulary = build_vocabulary(token_ids, merges, added_ids)
    classes = character_table(*CHAR_CLASSES)
    return WordEndTokenizer(
        vocabulary,
        normalizer,
        placeholders,
        classes,
        _build_plain_char_mask(normalizer),
    )


def _is_word_end_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "normalized")
    return (
        bool(model.get("end_of_word_suffix"))
        and (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0] == WORD_SPLIT
        and not (
            pre_tokenizers[1].get("add_prefix_space")
            or pre_tokenizers[1].get("use_regex", True)
        )
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _build_plain_char_mask(normalizer: normalizers.Normalizer) -> np.ndarray:
    """Flag ASCII and already-normalized lowercase letters; none combines with adjacent ones."""
    table = character_table(r"\p{Ll}").copy()
    for code_point in np.flatnonzero(table):
        table[code_point] = normalizer.normalize_str(chr(code_point)) == chr(code_point)
    table[:128] = 1
    return table


def _word_start_mask(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Flag bytes that start a contraction, a single numeral, or a run of any other class."""
    start_mask = (classes == NUMBER) & (data & 0xC0 != 0x80)
    start_mask |= classes != np.roll(classes, 1)
    split_contractions(data, classes, start_mask)
    return start_mask


def _assemble_token_ids(
    distinct_word_ids: pa.ListArray, words: Words, skip_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Assemble the token ids of each text from the token ids of the distinct words."""
    ids_per_word = distinct_word_ids.take(pa.array(words.code, mask=skip_mask))
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )
