"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds every piece that occurs in a word. A Viterbi pass then tracks the
best score and that path's token count at each position, so no backtracking is needed. The counts
match those of the tokenizers library's Unigram model with its Metaspace pre-tokenizer.
"""

import heapq
import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from floorwise.errors import UsageError
from floorwise.llm.frames import make_text_udf
from floorwise.llm.texts import END_BYTE, TextBuffer

# Unigram vocabularies represent a space with this marker, and score an unknown character as the
# lowest piece score minus this penalty.
WORD_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# A task clears its cache of per-word token counts once it exceeds this many entries.
WORD_CACHE_SIZE = 500_000


class UnigramVocabulary:
    """Scored pieces. An out-of-vocabulary run is one token, or one per byte with byte fallback."""

    def __init__(
        self, pieces: Sequence[tuple[str, float]], unknown_id: int, byte_fallback: bool
    ):
        self.unknown_piece = pieces[unknown_id][0]
        self.byte_fallback = byte_fallback
        self.alphabet = frozenset(piece for piece, _ in pieces if len(piece) == 1)
        self.unknown_score = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece_id, (piece, score) in enumerate(pieces):
            self.automaton.add_word(piece, (len(piece), score, piece_id == unknown_id))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of `word`."""
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        # For paths ending in unknown text, the token count if it is fused with more unknown text.
        fused_counts: list[int | None] = [None] * len(best_scores)
        for last_index, (length, score, is_unknown) in self._matches(word):
            end = last_index + 1
            start = end - length
            # Matches arrive longest first, and the tokenizer keeps the first one on a tie.
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], counts[end], fused_counts[end] = (
                    path_score,
                    counts[start] + 1,
                    None,
                )
                if is_unknown:
                    text = word[start:end]
                    fused_counts[end] = self._count_with_unknown(
                        text, counts[start], fused_counts[start]
                    )
                    if fused_counts[start] is not None or text != self.unknown_piece:
                        counts[end] = fused_counts[end]
        return counts[-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Yield all piece matches and unknown characters in `word`, ordered by end position."""
        piece_matches = self.automaton.iter(word)
        if self.alphabet.issuperset(word):
            return piece_matches
        unknown_entry = (1, self.unknown_score, True)
        unknown_matches = (
            (i, unknown_entry)
            for i, char in enumerate(word)
            if char not in self.alphabet
        )
        return heapq.merge(piece_matches, unknown_matches, key=itemgetter(0))

    def _count_with_unknown(
        self, text: str, count: int, fused_count: int | None
    ) -> int:
        if self.byte_fallback:
            return (count if fused_count is None else fused_count) + len(text.encode())
        return count + 1 if fused_count is None else fused_count


def load_vocabulary(path: str | Path) -> UnigramVocabulary:
    """Load pieces and scores from a SentencePiece `.model` or a Unigram tokenizer's `.json`.

    The rest of the file is ignored, so normalize texts beforehand if the tokenizer would do so.
    SentencePiece BPE models are also accepted, but words are then segmented by piece score, which
    yields somewhat more tokens than applying the merges.
    """
    if Path(path).suffix == ".json":
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model.get("type") != "Unigram" or model["unk_id"] is None:
            raise UsageError(f"{path} is not a Unigram tokenizer with an unknown token")
        return UnigramVocabulary(
            model["vocab"], model["unk_id"], model.get("byte_fallback", False)
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    piece_ids = range(model.get_piece_size())
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in piece_ids
    ]
    return UnigramVocabulary(pieces, model.unk_id(), any(map(model.is_byte, piece_ids)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each full `text` as `output`, replacing any column of that name.

    Null or empty text has zero tokens. Rows are processed independently, with no shuffle.
    Empty input produces empty output.
    """
    count_udf = make_text_udf(
        docs.sparkSession, partial(_count_tokens, vocabulary, {}), "long"
    )
    return docs.withColumn(output, count_udf("text"))


def _count_tokens(
    vocabulary: UnigramVocabulary, remembered: dict[bytes, int], texts: TextBuffer
) -> pa.Array:
    data = texts.data
    start_mask = (data == ord(" ")) | (data == END_BYTE)
    start_mask[texts.offsets[:-1]] = True
    byte0, byte1, byte2 = WORD_MARKER.encode()
    start_mask[:-2] |= (
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    words = texts.split(start_mask)

    if len(remembered) > WORD_CACHE_SIZE:
        remembered.clear()
    distinct_words = words.distinct.to_numpy(zero_copy_only=False)
    for word in set(distinct_words).difference(remembered):
        decoded = word.rstrip(bytes([END_BYTE])).decode()
        prefixed = WORD_MARKER + decoded.lstrip(" " + WORD_MARKER)
        remembered[word] = vocabulary.count(prefixed) if decoded else 0
    counts = np.fromiter(map(remembered.get, distinct_words), np.int64)
    return pa.array(np.add.reduceat(counts[words.code], words.offsets[:-1]))
