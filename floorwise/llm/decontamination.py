"""Detect benchmark contamination in training text using a per-shard FM-index.

Each task indexes a few megabytes of documents at a time and searches the index for every benchmark
n-gram. Words are compared as strings, so there are no false positives. The corpus is shuffled only
if the benchmark spans multiple blocks and their matches are too large to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import (
    Spans,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    records,
)
from floorwise.llm.fm_index import SENTINEL, FmIndex
from floorwise.llm.frames import SPANS_SCHEMA, staged, make_text_udf
from floorwise.llm.texts import END_BYTE, TextBuffer, Words
from floorwise.operators.lookup import Lookup

RESULT_SCHEMA = f"struct<n_words: long, n_hit: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>"

# Marks out-of-vocabulary words and separates documents. Benchmark words use higher symbols.
OOV_SYMBOL = SENTINEL + 1
FIRST_WORD_SYMBOL = OOV_SYMBOL + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    output: str = "contamination",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words of each full `text` that match an n-gram from a `benchmark` item's `text`.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    An n-gram is `window` consecutive words of an item, or the entire item if it is shorter. Adds an
    `output` struct, replacing any column of that name, with `n_words`, `n_hit`, `spans` (maximal
    intervals of matched words) and the distinct matching `item_ids`, sorted as strings.

    Null texts have no words, and items without words never match. An item with a null `item_id`
    still flags words but is omitted from `item_ids`. Rows are processed independently. The
    benchmark is sent to tasks in blocks of about `block_bytes`; each block requires one corpus
    scan, which stores only its matches. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise UsageError("a window holds at least one word")
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def make_search_udf(block: int) -> Callable[..., Column]:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        kernel = partial(
            _search_shard, _build_benchmark_ngrams(block_df.toArrow(), window)
        )
        return make_text_udf(docs.sparkSession, kernel, RESULT_SCHEMA)

    if num_blocks == 1:
        return docs.withColumn(output, make_search_udf(0)("text"))
    rows = docs.select(F.sha2("text", 256).alias("digest"), F.struct("*").alias("row"))
    result_dfs = (
        rows.select("digest", make_search_udf(n)("row.text").alias("hit"))
        for n in range(1, num_blocks)
    )
    hits = reduce(
        DataFrame.union, (staged(df.where("hit.n_hit > 0")) for df in result_dfs)
    )
    annotated_row = F.col("row").withField(
        f"`{output}`", make_search_udf(0)("row.text", "hits")
    )
    return _add_hits(rows, hits).select(annotated_row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    annotated_df = find_contamination(rows, benchmark, window)
    return annotated_df.where("contamination.n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, preserving all rows and nulls."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, "string")
    cleaned_text = F.when(
        F.isnotnull("text"), remove_spans_udf("text", "contamination.spans")
    )
    annotated_df = find_contamination(rows, benchmark, window)
    return annotated_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _add_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join `hits` by text digest, salting on the other columns to avoid skew from duplicates."""
    aggregates = (
        F.flatten(F.collect_list(f"hit.{name}")).alias(name)
        for name in ("spans", "item_ids")
    )
    hits_by_digest = (
        hits.distinct().groupBy("digest").agg(F.struct(*aggregates).alias("hits"))
    )
    salt = F.xxhash64(F.to_json(F.col("row").withField("text", F.lit(0))))
    lookup = Lookup.measured(hits_by_digest, ("digest",))
    return lookup.attach(rows.withColumn("rest", salt), how="left", spread_by="rest")


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The distinct n-grams of a benchmark block, as rows of symbols, and the items containing each."""

    vocabulary: pa.Array
    symbols: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _split_words(texts: TextBuffer) -> Words:
    data = texts.data
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    words = texts.words(is_letter | is_digit | ((data >= 0x80) & (data != END_BYTE)))
    return words._replace(distinct=pc.ascii_lower(words.distinct.view(pa.string())))


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = _split_words(TextBuffer(items["text"].combine_chunks()))
    vocabulary = words.distinct.dictionary_encode()
    symbols = vocabulary.indices.to_numpy()[words.code] + FIRST_WORD_SYMBOL
    ngram_lengths = np.minimum(words.counts, window)
    ngram_counts = np.where(ngram_lengths > 0, words.counts - ngram_lengths + 1, 0)
    item_idx = lengths_to_parent_indices(ngram_counts)
    ends = ranges(words.offsets[:-1] + ngram_lengths, ngram_counts)
    ngrams = np.full((len(ends), window), SENTINEL, np.int32)
    for offset in range(1, window + 1):
        in_bounds = ngram_lengths[item_idx] >= offset
        ngrams[in_bounds, -offset] = symbols[ends[in_bounds] - offset]
    ngrams, ngram_idx = np.unique(ngrams, axis=0, return_inverse=True)
    ngram_idx, item_idx = _distinct_pairs(ngram_idx, item_idx)
    item_offsets = lengths_to_offsets(np.bincount(ngram_idx))
    item_ids = items["item_id"].combine_chunks().cast(pa.string())
    return _BenchmarkNgrams(
        vocabulary.dictionary, ngrams, item_offsets, item_idx, item_ids
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _search_shard(
    phrases: _BenchmarkNgrams, texts: TextBuffer, earlier: pa.StructArray | None = None
) -> pa.Array:
    """Index and search a shard, merging its matches with the results of `earlier` blocks."""
    words = _split_words(texts)
    vocab_idx = pc.index_in(words.distinct, phrases.vocabulary).fill_null(
        OOV_SYMBOL - FIRST_WORD_SYMBOL
    )
    symbols = np.insert(
        (vocab_idx.to_numpy() + FIRST_WORD_SYMBOL)[words.code],
        words.offsets[1:],
        OOV_SYMBOL,
    )
    doc_starts = words.offsets + np.arange(len(words.offsets))
    # No n-gram contains the OOV symbol, so each run of it can be collapsed to one.
    indexed_positions = np.flatnonzero(
        (symbols != OOV_SYMBOL) | (np.roll(symbols, 1) != OOV_SYMBOL)
    )
    index = FmIndex(
        symbols[indexed_positions], FIRST_WORD_SYMBOL + len(phrases.vocabulary)
    )
    ngram_idx, positions = index.find(phrases.symbols)

    doc_idx = np.searchsorted(doc_starts, indexed_positions[positions], "right") - 1
    start = indexed_positions[positions] - doc_starts[doc_idx]
    spans = Spans(
        doc_idx, start, start + np.count_nonzero(phrases.symbols[ngram_idx], axis=1)
    )
    doc_idx, ngram_idx = _distinct_pairs(doc_idx, ngram_idx)
    item_counts = phrases.item_offsets[ngram_idx + 1] - phrases.item_offsets[ngram_idx]
    items = phrases.items[ranges(phrases.item_offsets[ngram_idx], item_counts)]
    doc_idx, item_idx = _distinct_pairs(np.repeat(doc_idx, item_counts), items)
    matches = pa.table({"owner": doc_idx, "item_id": phrases.item_ids.take(item_idx)})

    if earlier is not None:
        prev_spans = Spans.from_arrow(earlier.field("spans"))
        prev_ids = earlier.field("item_ids")
        spans = Spans(*map(np.concatenate, zip(spans, prev_spans)))
        prev_columns = [prev_ids.value_parent_indices(), prev_ids.flatten()]
        matches = pa.concat_tables(
            [matches, pa.table(prev_columns, schema=matches.schema)]
        )
    spans = spans.merged()
    matches = (
        matches.drop_null()
        .group_by(matches.column_names, use_threads=False)
        .aggregate([])
    )
    matches = matches.sort_by([(name, "ascending") for name in matches.column_names])
    return records(
        n_words=words.counts,
        n_hit=spans.totals(len(texts)),
        spans=spans.to_arrow(len(texts)),
        item_ids=to_list_array(
            matches["item_id"].combine_chunks(), matches["owner"].to_numpy(), len(texts)
        ),
    )


def _remove_spans(texts: TextBuffer, spans: pa.ListArray) -> pa.Array:
    words = _split_words(texts)
    doc_idx, start, end = Spans.from_arrow(spans)
    word_offset = words.offsets[doc_idx]
    byte_offset = texts.offsets[doc_idx]
    byte_spans = Spans(
        doc_idx,
        words.start[word_offset + start] - byte_offset,
        words.end[word_offset + end - 1] - byte_offset,
    )
    return texts.without(byte_spans).view(pa.string())
