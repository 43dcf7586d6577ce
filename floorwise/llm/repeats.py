"""Suffix-array deduplication of exact byte repeats across a whole corpus.

A suffix array of the corpus would not fit in one task, so suffixes are partitioned by content:

1. Texts are split into overlapping segments, each holding the windows that share an anchor (see
   `windows`). All occurrences of a string within a segment lie in segments with the same anchor.
2. Segments with a unique anchor contain no repeat, so bytes are fetched only for the others.
3. For hot anchors (those with too many segments), identical segments are deduplicated, keeping the
   earliest position. If an anchor is still hot, its segments are split again by longer anchors,
   down to single windows if needed. This bounds the size of every group without losing a window.
4. An enhanced suffix array is built for each shard of complete groups. Its interval tree yields the
   maximal repeats and all their occurrences (see `suffix_intervals`).

Hashes are used only for partitioning. String equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.functions.numbers import total
from floorwise.llm.arrays import Spans, find_equal_runs, to_list_array, records
from floorwise.llm.frames import (
    DOC_KEY,
    SPANS_SCHEMA,
    limit_arrow_batch_bytes,
    find_hot_keys,
    doc_key_columns,
    to_keyed_rows,
    map_groups,
    staged,
    make_text_udf,
    filter_duplicate_keys,
)
from floorwise.llm.suffix_intervals import Occurrences, find_maximal_repeats
from floorwise.llm.texts import TextBuffer, iter_chunk_slices
from floorwise.llm.windows import AnchorRuns, find_anchor_runs
from floorwise.session import observe_metrics

# Hashing uses about 50 bytes of memory per byte of text; a chunk this size fits in a core's cache.
HASH_CHUNK_BYTES = 64 << 10
BYTE_HASH_TABLE = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)

# Segments overlap, so for a repetitive corpus they total four times its size. Above this size they
# are shuffled in several passes, each of which frees its shuffle files for the next.
PASS_BYTES = 256 << 20
MAX_PASSES = 8

POSITION_KEY = [*DOC_KEY, "start"]
RUN_SCHEMA = "anchor long, start long, windows long"
RESULT_SCHEMA = (
    f"struct<n_bytes: long, n_removed: long, spans: {SPANS_SCHEMA}, kept: binary>"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    output: str = "deduplicated",
    crowd: int = 2048,
) -> DataFrame:
    """Remove every string of `min_length` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means under a smaller `doc_id`, or at a smaller offset in the same text, so the first
    occurrence is kept. Adds the struct column `output`, replacing any column of that name, with
    `n_bytes`, `n_removed`, `spans` (maximal intervals of removed bytes) and the `kept` bytes. `kept`
    is binary because a span boundary may split a character; `make_valid_utf8` converts it to text.

    Null texts are treated as empty. Null ids sort last, different texts with the same id are ordered
    by text hash, and rows with the same id and text count as one document and get the same result.
    `crowd` is the hot-key threshold: it limits how many segments must share a suffix array and does
    not affect the result. Empty input produces empty output.
    """
    candidates = _find_candidate_runs(docs, min_length)
    first_runs = _find_first_runs(docs, candidates, min_length, crowd)
    first_runs = first_runs.groupBy(*DOC_KEY).agg(
        F.expr("collect_list(struct(start, windows)) AS firsts")
    )
    docs_with_runs = (
        to_keyed_rows(docs)
        .join(candidates, DOC_KEY, "left")
        .join(staged(first_runs), DOC_KEY, "left")
    )
    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_remove_duplicate_windows, min_length), RESULT_SCHEMA
    )
    row = F.col("row").withField(f"`{output}`", dedup_udf("row.text", "runs", "firsts"))
    return docs_with_runs.select(row.alias("row")).select("row.*")


def find_segment_repeats(docs: DataFrame, min_length: int, crowd: int) -> DataFrame:
    """Return `DOC_KEY`, `start` and `end` for each occurrence of a repeat maximal within segments.

    A longer passage appears as a chain of such repeats; `find_repeat_groups` returns it in full.
    """
    texts = _get_candidate_texts(docs, _find_candidate_runs(docs, min_length))
    all_segments = _split_into_segments(texts, min_length).distinct()
    all_segments = _split_hot_anchors(
        all_segments, min_length, crowd, lambda segments: segments
    )
    occurrences = map_groups(
        _deduplicate_segments(all_segments),
        "anchor",
        partial(_list_occurrences_by_segment, min_length),
        "anchor long, text binary, offset long, length long",
    )
    return all_segments.join(occurrences, ["anchor", "text"]).selectExpr(
        *DOC_KEY, "start + offset AS start", "start + offset + length AS end"
    )


def _anchor_lengths(min_length: int) -> list[int]:
    return sorted({1 + min_length // 3, min_length - min_length // 6, min_length})


def _find_candidate_runs(docs: DataFrame, min_length: int) -> DataFrame:
    """Collect the `runs` of windows with a duplicated anchor for each document that has any."""
    if min_length < 1:
        raise UsageError("a repeat holds at least one byte")
    limit_arrow_batch_bytes(docs.sparkSession)
    runs = docs.select(*doc_key_columns(), "text").mapInArrow(
        partial(_iter_run_batches, min_length), f"doc long, variant long, {RUN_SCHEMA}"
    )
    return staged(
        filter_duplicate_keys(runs, "anchor", *POSITION_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("runs"))
    )


def _get_candidate_texts(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    texts = docs.select(*doc_key_columns(), F.col("text").cast("binary").alias("text"))
    distinct_texts = texts.join(suspects, DOC_KEY).dropDuplicates(DOC_KEY)
    return distinct_texts.withColumns({"start": F.lit(0), "copies": F.lit(1)})


def _find_first_runs(
    docs: DataFrame, suspects: DataFrame, min_length: int, crowd: int
) -> DataFrame:
    """Return `POSITION_KEY` and `windows` for runs of candidate windows that are first occurrences."""
    texts, size_metrics = observe_metrics(
        _get_candidate_texts(docs, suspects),
        texts=total("length(text)"),
        overlaps=total(f"size(runs) * {min_length}L"),
    )
    segments = _split_into_segments(staged(texts), min_length)
    hot_anchors = find_hot_keys(
        suspects.selectExpr("explode(runs.anchor) AS anchor"), "anchor", crowd
    )
    if not hot_anchors.isEmpty():
        hot_segments = segments.join(F.broadcast(hot_anchors), "anchor", "left_semi")
        cold_segments = segments.join(F.broadcast(hot_anchors), "anchor", "left_anti")
        segments = cold_segments.unionByName(
            _split_hot_anchors(hot_segments, min_length, crowd, _deduplicate_segments)
        )

    pass_bytes = max(PASS_BYTES, size_metrics.get["texts"] // 2)
    num_passes = min(MAX_PASSES, 1 + size_metrics.get["overlaps"] // pass_bytes)
    kernel = partial(_find_first_windows, min_length)
    schema = "doc long, variant long, start long, windows long"
    buckets = (
        segments.where(f"pmod(anchor, {num_passes}) = {pass_idx}")
        for pass_idx in range(num_passes)
    )
    results = [
        staged(map_groups(bucket.drop("copies"), "anchor", kernel, schema))
        for bucket in buckets
    ]
    return reduce(DataFrame.union, results)


def _split_into_segments(texts: DataFrame, min_length: int) -> DataFrame:
    return texts.withColumn("run", F.explode("runs")).selectExpr(
        "run.anchor",
        f"substring(text, int(run.start) + 1, int(run.windows) + {min_length - 1}) AS text",
        *DOC_KEY,
        "start + run.start AS start",
        "bigint(copies) AS copies",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Merge identical segments into one row with their earliest position and total `copies`."""
    return (
        segments.groupBy("anchor", "text")
        .agg(
            F.min(F.struct(*POSITION_KEY)).alias("place"),
            F.sum("copies").alias("copies"),
        )
        .select("anchor", "text", "place.*", "copies")
    )


def _split_hot_anchors(
    segments: DataFrame,
    min_length: int,
    crowd: int,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split the segments of hot anchors again by longer anchors, preserving all windows."""
    cold_parts = []
    segments = staged(deduplicate(segments))
    for anchor_length in _anchor_lengths(min_length)[1:]:
        hot_anchors = find_hot_keys(segments, "anchor", crowd)
        if hot_anchors.isEmpty():
            break
        cold_parts.append(
            segments.join(F.broadcast(hot_anchors), "anchor", "left_anti")
        )
        runs_udf = make_text_udf(
            segments.sparkSession,
            partial(_compute_run_lists, min_length, anchor_length),
            f"array<struct<{RUN_SCHEMA}>>",
        )
        hot_segments = segments.join(F.broadcast(hot_anchors), "anchor", "left_semi")
        subsegments = _split_into_segments(
            hot_segments.withColumn("runs", runs_udf("text")), min_length
        )
        segments = staged(deduplicate(subsegments))
    return reduce(DataFrame.unionByName, cold_parts, segments)


def _compute_anchor_runs(
    min_length: int, anchor: int, texts: TextBuffer
) -> tuple[np.ndarray, pa.StructArray]:
    symbols = BYTE_HASH_TABLE.take(texts.data)
    runs = find_anchor_runs(
        symbols, texts.offsets[:-1], texts.lengths, min_length, anchor
    )
    runs = _merge_adjacent_runs(runs, min_length - anchor + 1)
    text_idx = texts.owner(runs.place)
    start = runs.place - texts.offsets[text_idx]
    return text_idx, records(anchor=runs.anchor, start=start, windows=runs.count)


def _merge_adjacent_runs(runs: AnchorRuns, windows: int) -> AnchorRuns:
    """Merge adjacent runs with the same anchor, as in 'aaaa...', into runs of about `windows` windows.

    A merged run may contain a repeat within itself. The first run of each such sequence is therefore
    left unmerged, so that the anchor is still detected as a duplicate.
    """
    anchor, position, count = runs
    continues_prev = (anchor[1:] == anchor[:-1]) & (
        position[1:] == position[:-1] + count[:-1]
    )
    is_start = np.ones(len(anchor), bool)
    is_start[2:] = ~(
        continues_prev[1:]
        & continues_prev[:-1]
        & (position[2:] // windows == position[1:-1] // windows)
    )
    start_idx = np.flatnonzero(is_start)
    return AnchorRuns(
        anchor[start_idx], position[start_idx], np.add.reduceat(count, start_idx)
    )


def _compute_run_lists(min_length: int, anchor: int, texts: TextBuffer) -> pa.ListArray:
    text_idx, runs = _compute_anchor_runs(min_length, anchor, texts)
    return to_list_array(runs, text_idx, len(texts))


def _iter_run_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_length = _anchor_lengths(min_length)[0]
    column_names = [*DOC_KEY, "anchor", "start", "windows"]
    for batch in batches:
        run_batches = []
        for chunk in iter_chunk_slices(batch["text"], HASH_CHUNK_BYTES):
            text_idx, runs = _compute_anchor_runs(
                min_length, anchor_length, TextBuffer(batch["text"][chunk])
            )
            keys = [batch[name][chunk].take(text_idx) for name in DOC_KEY]
            run_batches.append(pa.record_batch([*keys, *runs.flatten()], column_names))
        yield pa.concat_batches(run_batches)


def _find_occurrences(min_length: int, shard: pa.RecordBatch) -> Occurrences:
    """Find the maximal repeats in a shard's segments, skipping segments with a unique anchor."""
    _, group_sizes = find_equal_runs(shard["anchor"].to_numpy())
    candidate_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    occurrences = find_maximal_repeats(
        TextBuffer(shard["text"].take(candidate_idx)), min_length
    )
    return occurrences._replace(owner=candidate_idx[occurrences.owner])


def _list_occurrences_by_segment(
    min_length: int, shard: pa.RecordBatch
) -> pa.RecordBatch:
    """List the repeat occurrences in each segment. A duplicated segment is itself a repeat."""
    occurrences = _find_occurrences(min_length, shard)
    lengths = TextBuffer(shard["text"]).lengths
    emit_whole = shard["copies"].to_numpy() > 1
    emit_whole[occurrences.owner[occurrences.length == lengths[occurrences.owner]]] = (
        False
    )
    return (
        shard.select(["anchor", "text"])
        .take(np.r_[occurrences.owner, np.flatnonzero(emit_whole)])
        .append_column(
            "offset",
            pa.array(np.r_[occurrences.offset, np.zeros(emit_whole.sum(), np.int64)]),
        )
        .append_column(
            "length", pa.array(np.r_[occurrences.length, lengths[emit_whole]])
        )
    )


def _keep_earliest_copies(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Sort segments by position and deduplicate them by text, keeping the earliest."""
    shard = shard.take(
        np.lexsort([shard[name].to_numpy() for name in reversed(POSITION_KEY)])
    )
    text_codes = shard["text"].dictionary_encode().indices.to_numpy()
    return shard.take(np.sort(np.unique(text_codes, return_index=True)[1]))


def _find_first_windows(min_length: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the runs of windows that are not inside a later occurrence of any repeat group."""
    shard = _keep_earliest_copies(shard)
    doc, variant, start = (shard[name].to_numpy() for name in POSITION_KEY)
    texts = TextBuffer(shard["text"])
    occurrences = find_maximal_repeats(texts, min_length)
    positions = texts.offsets[occurrences.owner] + occurrences.offset
    group_starts, group_sizes = find_equal_runs(occurrences.group)
    is_later = positions > np.repeat(
        np.minimum.reduceat(positions, group_starts), group_sizes
    )
    ends = occurrences.offset + occurrences.length - min_length + 1
    duplicate_windows = Spans(
        occurrences.owner[is_later], occurrences.offset[is_later], ends[is_later]
    ).merged()

    all_windows = Spans(
        np.arange(len(texts)), np.zeros_like(start), texts.lengths - min_length + 1
    )
    first_windows = all_windows.without(duplicate_windows, texts.lengths)
    return pa.record_batch(
        {
            "doc": doc[first_windows.owner],
            "variant": variant[first_windows.owner],
            "start": start[first_windows.owner] + first_windows.start,
            "windows": first_windows.end - first_windows.start,
        }
    )


def _runs_to_spans(runs: pa.ListArray) -> Spans:
    start, windows = (
        runs.flatten().field(name).to_numpy() for name in ("start", "windows")
    )
    return Spans(runs.value_parent_indices().to_numpy(), start, start + windows)


def _remove_duplicate_windows(
    min_length: int, texts: TextBuffer, suspects: pa.ListArray, firsts: pa.ListArray
) -> pa.Array:
    """Remove the candidate windows (`suspects`) that are not first occurrences (`firsts`)."""
    duplicate_windows = _runs_to_spans(suspects).without(
        _runs_to_spans(firsts), texts.lengths
    )
    spans = duplicate_windows._replace(
        end=duplicate_windows.end + min_length - 1
    ).merged()
    return records(
        n_bytes=texts.lengths,
        n_removed=spans.totals(len(texts)),
        spans=spans.to_arrow(len(texts)),
        kept=texts.without(spans),
    )
