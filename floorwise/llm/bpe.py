"""Byte-level BPE encoding and decoding that produces the same ids as the tokenizers library.

Both are row-wise transformations with no shuffle. Each task pre-tokenizes a chunk of texts with
vectorized operations and encodes each distinct word once, as described in `bpe_vocabulary`.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    records,
)
from floorwise.llm.bpe_vocabulary import BytePairVocabulary
from floorwise.llm.frames import CHUNK_BYTES, limit_arrow_batch_bytes, make_text_udf
from floorwise.llm.texts import END_BYTE, TextBuffer, character_table

# Character classes and English contractions used for byte-level pre-tokenization.
CHAR_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
NUMBER, WHITE_SPACE, BORDER = 2, 3, 4


def encode(
    docs: DataFrame, vocabulary: BytePairVocabulary, output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each full `text` as `output`, replacing any column of that name.

    Null or empty text yields no tokens. No truncation, padding or special tokens are applied, but
    an added token that appears in the text is encoded as its id. Rows are processed independently,
    and empty input returns an empty DataFrame.
    """
    kernel = partial(_encode, vocabulary, character_table(*CHAR_CLASSES))
    return docs.withColumn(
        output, make_text_udf(docs.sparkSession, kernel, "array<int>")("text")
    )


def decode(
    df: DataFrame,
    vocabulary: BytePairVocabulary,
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode the `ids` column to text as `output`, replacing any column of that name.

    Added tokens are included in the output. A null list decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    tokens = vocabulary.tokens

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(tokens, id_lists)

    return df.withColumn(output, decode_udf(ids))


def round_trip(
    docs: DataFrame, vocabulary: BytePairVocabulary, output: str = "coded"
) -> DataFrame:
    """Add an `output` struct with the encoded `token_ids` and the `text` decoded from them.

    Both steps run in one Python worker, whereas chaining `encode` and `decode` would use two.
    """
    kernel = partial(_round_trip, vocabulary, character_table(*CHAR_CLASSES))
    result_schema = "struct<token_ids: array<int>, text: string>"
    round_trip_udf = make_text_udf(
        docs.sparkSession, kernel, result_schema, CHUNK_BYTES // 2
    )
    return docs.withColumn(output, round_trip_udf("text"))


def _round_trip(
    vocabulary: BytePairVocabulary, table: np.ndarray, texts: TextBuffer
) -> pa.Array:
    token_ids = _encode(vocabulary, table, texts)
    return records(token_ids=token_ids, text=_decode(vocabulary.tokens, token_ids))


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    data, offsets = flatten_to_bytes(tokens.take(valid_ids).fill_null(b""))
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = to_binary_array(data, offsets[list_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode(
    vocabulary: BytePairVocabulary, table: np.ndarray, texts: TextBuffer
) -> pa.ListArray:
    words = texts.split(_find_word_starts(texts, table, list(vocabulary.added)))
    is_terminator = np.zeros(len(words.code), bool)
    is_terminator[words.offsets[1:] - 1] = True
    encoded = pc.take(
        vocabulary.encode_words(words.distinct),
        pa.array(words.code, mask=is_terminator),
    )
    return pa.ListArray.from_arrays(encoded.offsets.take(words.offsets), encoded.values)


def _find_word_starts(
    texts: TextBuffer, table: np.ndarray, added_tokens: list[bytes]
) -> np.ndarray:
    """Return a mask of the bytes that start a word.

    A word is a contraction, a run of one character class with at most one leading space, or
    whitespace. Each added token and each text's `END_BYTE` also counts as a word.
    """
    data, classes = texts.data, texts.classes(table)
    classes[texts.offsets[1:] - 1] = BORDER
    is_word_start = data == END_BYTE
    if added_tokens:
        pattern = b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        for match in re.finditer(pattern, data.data):
            classes[match.start() : match.end()] = BORDER
            is_word_start[match.start()] = True
    is_word_start[0] = True
    is_word_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; an ASCII space becomes its prefix.
    is_last_space = (classes[:-1] == WHITE_SPACE) & (classes[1:] < WHITE_SPACE)
    is_word_start[1:] &= ~(is_last_space & (data[:-1] == 0x20))
    is_word_start[:-1] |= is_last_space & (data[:-1] < 0x80)
    multibyte_positions = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    for _ in range(3):
        multibyte_positions -= data[multibyte_positions] & 0xC0 == 0x80
    is_word_start[multibyte_positions] = True
    split_contractions(data, classes, is_word_start)
    return is_word_start


def split_contractions(
    data: np.ndarray, classes: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Update `is_word_start` in place so that word-initial `CONTRACTIONS` are separate words."""
    apostrophes = np.flatnonzero(
        is_word_start & (data == ord("'")) & (classes != BORDER)
    )
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction):
            starts = starts[
                (data[starts + offset] == byte) & (classes[starts + offset] != BORDER)
            ]
        is_word_start[starts + 1], is_word_start[starts + len(contraction)] = (
            False,
            True,
        )
