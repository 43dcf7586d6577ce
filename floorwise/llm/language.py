"""Word-based language identification with backoff to progressively shorter character n-grams.

The method is from Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). A word in any language's vocabulary is scored by its log frequency
in each language. An out-of-vocabulary word gets the mean score of its known n-grams, using the
largest n with at least one match.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.llm.arrays import (
    StringIndex,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    records,
)
from floorwise.llm.frames import limit_arrow_batch_bytes, make_text_udf
from floorwise.llm.texts import TextBuffer, Words, character_table, iter_chunk_slices
from floorwise.operators.lookup import Lookup

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Words are runs of letters and combining marks.
CHAR_CLASSES = (r"\p{L}", r"\p{M}")
LETTER_CLASS = 1

# Prefix that distinguishes a whole-word feature from an n-gram with the same letters.
WORD_MARKER = "="

# N-grams need about 20 bytes of memory per byte of text, so chunks are kept small.
CHUNK_BYTES = 1 << 20

# Log probability assigned to a feature that was not seen in a language.
UNSEEN_LOG_PROB = math.log(1e-7)


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram scores for a set of languages, sorted alphabetically.

    The entries for language n span `offsets[n]` to `offsets[n + 1]`. Each entry has a `feature`
    index and a `gain`: how far its log frequency in that language exceeds `UNSEEN_LOG_PROB`.
    """

    languages: list[str]
    longest_ngram: int
    features: StringIndex
    offsets: np.ndarray
    feature: np.ndarray
    gain: np.ndarray

    def word_evidence(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the mean feature gain of each lowercase word, one array per language."""
        word_idx, feature_idx = self._deciding_features(words)
        feature_counts = np.maximum(np.bincount(word_idx, minlength=len(words)), 1)
        gains = np.zeros(len(self.features), np.float32)
        for start, end in pairwise(self.offsets):
            gains[self.feature[start:end]] = self.gain[start:end]
            yield np.bincount(word_idx, gains[feature_idx], len(words)) / feature_counts
            gains[self.feature[start:end]] = 0

    def _deciding_features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, feature) indices, backing off from words to their longest known n-grams."""
        matches, unmatched = [], np.arange(len(words))
        for size in (0, *range(self.longest_ngram, 0, -1)):
            features, word_idx = _extract_features(words.take(unmatched), size)
            feature_idx = self.features.find(features)
            matches.append(
                (unmatched[word_idx[feature_idx >= 0]], feature_idx[feature_idx >= 0])
            )
            unmatched = np.delete(unmatched, word_idx[feature_idx >= 0])
        return tuple(map(np.concatenate, zip(*matches)))


def fit_language_model(
    labelled_df: DataFrame, longest_ngram: int = 5, sample_bytes: int = 8_000_000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows that lack either or are labelled `und`.

    The model stores every word and n-gram from a hash-based sample of whole texts totalling about
    `sample_bytes`, which is the only limit on its size. Each label contributes one text, and the
    remaining byte budget is split evenly across labels. Labels are dropped, with a warning, only
    if one text per label already exceeds the budget. Duplicate texts count once. If there are no
    usable rows, as with an empty table, the model has no languages.
    """
    limit_arrow_batch_bytes(labelled_df.sparkSession)
    df = labelled_df.select(F.col("lang").cast("string"), "text")
    df = df.where((F.col("lang") != UNDETERMINED) & (F.col("text") != ""))
    count_features = partial(
        _count_features, character_table(*CHAR_CLASSES), longest_ngram
    )
    entries = (
        _sample_by_bytes(df, sample_bytes)
        .mapInArrow(
            count_features, "feature string, times long, lang string, size long"
        )
        .groupBy("lang", "size", "feature")
        .agg(F.sum("times").alias("times"))
        .toArrow()
        .sort_by("lang")
    )
    lang, feature = (
        entries[n].combine_chunks().dictionary_encode() for n in ("lang", "feature")
    )
    lang_idx = lang.indices.to_numpy()
    counts = entries["times"].to_numpy()
    group_idx = lang_idx * (longest_ngram + 1) + entries["size"].to_numpy()
    gain = np.log(counts / np.bincount(group_idx, counts)[group_idx]) - UNSEEN_LOG_PROB
    return LanguageModel(
        lang.dictionary.to_pylist(),
        longest_ngram,
        StringIndex(feature.dictionary),
        lengths_to_offsets(np.bincount(lang_idx)),
        feature.indices.to_numpy(),
        np.maximum(gain, 0).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add struct column `output` with the predicted `lang` of each `text` and a `score` in [0, 1].

    The score is the top language's normalized likelihood, damped because the words of a text are
    not independent, multiplied by the fraction of words with a known feature. Text in an unseen
    script scores 0. Ties are broken alphabetically. The result is `und` with score 0 if the text
    is null or has no letters, or if the model has no languages.

    Only `text` is read, always in full, and rows are scored independently. An existing `output`
    column is replaced, and empty input produces empty output.
    """
    kernel = partial(_predict_languages, model, character_table(*CHAR_CLASSES))
    result_type = "struct<lang: string, score: double>"
    identify_udf = make_text_udf(docs.sparkSession, kernel, result_type, CHUNK_BYTES)
    return docs.withColumn(output, identify_udf("text"))


def _sample_by_bytes(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct rows with an expected total text size of at most `sample_bytes`."""
    hashed_df = df.withColumns(
        {"draw": _hash_to_uniform("text"), "bytes": F.octet_length("text")}
    )
    aggs = F.sum("bytes").alias("all_bytes"), F.min(F.struct("draw", "bytes")).alias(
        "first"
    )
    label_stats = Lookup.measured(hashed_df.groupBy("lang").agg(*aggs), ("lang",))
    num_labels, min_bytes = label_stats.rows.agg(
        F.count("*"), F.sum("first.bytes")
    ).first()
    if not num_labels:
        return df
    if min_bytes > sample_bytes:
        log.warning(
            "one text of each of %d labels exceeds sample_bytes; some are left out",
            num_labels,
        )
    is_first = (F.col("draw") == F.col("first.draw")) & (
        _hash_to_uniform("lang") < sample_bytes / min_bytes
    )
    within_budget = (
        F.col("draw") * F.col("all_bytes") < (sample_bytes - min_bytes) / num_labels
    )
    sampled_df = label_stats.attach(hashed_df, spread_by="draw").where(
        is_first | within_budget
    )
    return sampled_df.select(*df.columns).distinct()


def _hash_to_uniform(column: str) -> Column:
    """Hash the column's value to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(column), F.lit(2**52)) / 2**52


def _count_features(
    table: np.ndarray, longest_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk occurrence counts for each word (`size` 0) and each n-gram."""
    for lang, texts in _iter_chunks_by_language(batches):
        words = _split_lowercase_words(texts, texts.classes(table))
        word_counts = np.bincount(words.code)
        for size in range(longest_ngram + 1):
            features, word_idx = _extract_features(words.distinct, size)
            encoded = features.dictionary_encode()
            totals = np.bincount(
                encoded.indices.to_numpy(), word_counts[word_idx]
            ).astype(np.int64)
            group_cols = {
                "lang": pa.repeat(lang, len(totals)),
                "size": pa.repeat(size, len(totals)),
            }
            yield pa.record_batch(
                {"feature": encoded.dictionary, "times": totals, **group_cols}
            )


def _iter_chunks_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, TextBuffer]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang, TextBuffer(texts[chunk]))
                for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
            )


def _split_lowercase_words(texts: TextBuffer, char_classes: np.ndarray) -> Words:
    words = texts.words(char_classes > 0)
    return words._replace(distinct=pc.utf8_lower(words.distinct.view(pa.string())))


def _extract_features(words: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return whole-word features (`size` 0) or n-grams, with the source word index of each.

    Words are padded with a space on both sides, except for unigrams, so that a single space is
    never an n-gram.
    """
    if size == 0:
        return pc.binary_join_element_wise(WORD_MARKER, words, ""), np.arange(
            len(words)
        )
    padded = pc.binary_join_element_wise("", words, "", " ") if size > 1 else words
    data, _ = flatten_to_bytes(padded)
    char_offsets = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - size + 1, 0)
    starts = ranges(lengths_to_offsets(lengths)[:-1], counts)
    widths = char_offsets[starts + size] - char_offsets[starts]
    ngrams = to_binary_array(
        data[ranges(char_offsets[starts], widths)], lengths_to_offsets(widths)
    )
    return ngrams.view(pa.string()), lengths_to_parent_indices(counts)


def _predict_languages(
    model: LanguageModel, table: np.ndarray, texts: TextBuffer
) -> pa.StructArray:
    """Score one language at a time, so memory use does not grow with the number of languages."""
    if not model.languages:
        return records(
            lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    char_classes = texts.classes(table)
    words = _split_lowercase_words(texts, char_classes)
    text_idx = lengths_to_parent_indices(words.counts)
    num_words = np.maximum(words.counts, 1)
    best_lang = np.zeros(len(texts), np.int64)
    is_known = np.zeros(len(words.distinct), bool)
    best_score = log_total = np.full(len(texts), -np.inf)
    for lang_idx, word_scores in enumerate(model.word_evidence(words.distinct)):
        scores = np.bincount(text_idx, word_scores[words.code], len(texts)) / np.sqrt(
            num_words
        )
        best_lang[scores > best_score] = lang_idx
        best_score = np.maximum(best_score, scores)
        log_total = np.logaddexp(log_total, scores)
        is_known |= word_scores > 0
    known_fraction = np.bincount(text_idx, is_known[words.code], len(texts)) / num_words
    has_letter = np.logical_or.reduceat(
        char_classes == LETTER_CLASS, texts.offsets[:-1]
    )
    best_lang[~has_letter] = len(model.languages)
    return records(
        lang=pa.array([*model.languages, UNDETERMINED]).take(best_lang),
        score=has_letter * known_fraction * np.exp(best_score - log_total),
    )
