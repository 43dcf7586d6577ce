"""Substring deduplication by counting the Rabin-Karp hash of every sliding window of words.

Emitting one row per window would shuffle several times the size of the corpus. Hashes are therefore
grouped into runs that share an anchor (see `windows`) and counted from coarse to fine: anchors,
then whole runs, then individual windows. Every count uses map-side aggregation, so a passage shared
by a third of the corpus is exploded only once. Two windows are considered equal if both their
64-bit anchors and their 64-bit hashes match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import Spans, lengths_to_offsets, ranges, records
from floorwise.llm.frames import (
    CHUNK_BYTES,
    DOC_KEY,
    SPANS_SCHEMA,
    limit_arrow_batch_bytes,
    doc_key_columns,
    to_keyed_rows,
    staged,
    make_text_udf,
    filter_duplicate_keys,
)
from floorwise.llm.texts import END_BYTE, TextBuffer, Words, iter_chunk_slices
from floorwise.llm.windows import find_anchor_runs, rolling_hashes

RUNS_SCHEMA = "doc long, variant long, anchor long, start long, hashes array<long>"
RESULT_SCHEMA = (
    f"struct<n_words: long, n_removed: long, spans: {SPANS_SCHEMA}, text: string>"
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, output: str = "deduplicated"
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are delimited by ASCII whitespace. All occurrences are removed, including the first, and
    duplicates are detected on the original input. Adds the struct column `output`, replacing any
    column of that name, with fields `n_words`, `n_removed`, `spans` (maximal intervals of removed
    words) and the remaining `text` with its whitespace preserved.

    Null text is treated as empty, and text shorter than a window is unchanged. Every row is a
    separate document, even if its `doc_id` is null or duplicated, so all windows of a duplicate
    row count as duplicates. Empty input produces empty output.
    """
    if window < 1:
        raise UsageError("a window holds at least one word")
    limit_arrow_batch_bytes(docs.sparkSession)
    runs_df = docs.select(*doc_key_columns(), "text").mapInArrow(
        partial(_iter_hashed_runs, window), RUNS_SCHEMA
    )
    # A run with a unique anchor cannot share a window with any other run.
    candidates_df = staged(filter_duplicate_keys(runs_df, "anchor", *DOC_KEY, "start"))
    spans_df = staged(_mark_window_spans(candidates_df))
    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_remove_duplicate_windows, window), RESULT_SCHEMA
    )
    joined_df = to_keyed_rows(docs).join(spans_df, DOC_KEY, "left")
    row = F.col("row").withField(
        f"`{output}`", dedup_udf("row.text", "suspects", "unique")
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _mark_window_spans(runs_df: DataFrame) -> DataFrame:
    """Collect per-document spans of candidate (`suspects`) and `unique` window start positions."""
    span_expr = "struct(start, start + size(hashes) AS end)"
    candidates_df = runs_df.groupBy(*DOC_KEY).agg(
        F.expr(f"collect_set({span_expr}) AS suspects")
    )
    distinct_runs_df = _count_occurrences(
        runs_df.withColumn("times", F.lit(1)), "hashes"
    )
    windows_df = distinct_runs_df.select(
        "*", F.posexplode("hashes").alias("step", "hash")
    )
    unique_df = (
        _count_occurrences(
            windows_df.withColumn("start", F.expr("start + step")), "hash"
        )
        .where("times = 1")
        .groupBy(*DOC_KEY)
        .agg(F.expr("collect_list(struct(start, start + 1 AS end)) AS unique"))
    )
    return candidates_df.join(unique_df, DOC_KEY, "left")


def _count_occurrences(df: DataFrame, hash_col: str) -> DataFrame:
    """Sum `times` per anchor and `hash_col`. The location columns are valid only if the sum is 1."""
    location_aggs = (F.min(name).alias(name) for name in (*DOC_KEY, "start"))
    return df.groupBy("anchor", hash_col).agg(
        F.sum("times").alias("times"), *location_aggs
    )


def _split_words(texts: TextBuffer) -> Words:
    data = texts.data
    return texts.words(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)) & (data != END_BYTE)
    )


def _iter_hashed_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            words = _split_words(TextBuffer(batch["text"][chunk]))
            digests = map(
                xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)
            )
            word_hashes = np.fromiter(digests, np.uint64)[words.code]
            runs = find_anchor_runs(
                word_hashes, words.offsets[:-1], words.counts, window, 1 + window // 5
            )
            hashes = rolling_hashes(word_hashes, window)[ranges(runs.place, runs.count)]
            doc_indices = np.searchsorted(words.offsets, runs.place, "right") - 1
            run_offsets = lengths_to_offsets(runs.count).astype(np.int32)
            yield pa.record_batch(
                {name: batch[name][chunk].take(doc_indices) for name in DOC_KEY}
                | {
                    "anchor": runs.anchor,
                    "start": runs.place - words.offsets[doc_indices],
                    "hashes": pa.ListArray.from_arrays(
                        run_offsets, hashes.view(np.int64)
                    ),
                }
            )


def _remove_duplicate_windows(
    window: int, texts: TextBuffer, suspects: pa.ListArray, unique: pa.ListArray
) -> pa.Array:
    """Merge non-unique candidate windows into maximal intervals and remove them from the texts."""
    words = _split_words(texts)
    duplicate_starts = Spans.from_arrow(suspects).without(
        Spans.from_arrow(unique), words.counts
    )
    spans = duplicate_starts._replace(end=duplicate_starts.end + window - 1).merged()

    first_word = words.offsets[spans.owner]
    first_byte = texts.offsets[spans.owner]
    next_word_start = np.r_[words.start, len(texts.data)][first_word + spans.end]
    byte_spans = Spans(
        spans.owner,
        words.start[first_word + spans.start] - first_byte,
        np.minimum(next_word_start - first_byte, texts.lengths[spans.owner]),
    )
    return records(
        n_words=words.counts,
        n_removed=spans.totals(len(texts)),
        spans=spans.to_arrow(len(texts)),
        text=texts.without(byte_spans).view(pa.string()),
    )
