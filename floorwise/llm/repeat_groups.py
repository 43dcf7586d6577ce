"""Find full-length maximal repeats and all their occurrences.

`repeats` only finds repeats within short segments, which is enough for removal. A full-length
maximal repeat starts with a left-diverse window (one preceded by different bytes) and ends within
the enclosing repeated region. Only those few suffixes, truncated at the end of their region, are
sorted again, and the interval tree of the resulting sparse suffix array yields the groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.llm.arrays import Spans
from floorwise.llm.frames import (
    DOC_KEY,
    SPANS_SCHEMA,
    doc_key_columns,
    map_groups,
    staged,
    make_text_udf,
)
from floorwise.llm.repeats import find_segment_repeats
from floorwise.llm.suffix_intervals import find_left_diverse_intervals
from floorwise.llm.texts import END_BYTE, TextBuffer
from floorwise.operators.lookup import salted_join

SUFFIX_KEY = ["window", "before", "digest"]


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, crowd: int = 2048
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `repeat` (bytes), `doc_id` and `start`.

    A repeat has at least `min_length` UTF-8 bytes, and is maximal if extending it on either side
    would lose an occurrence. Null texts and empty input produce no rows. Duplicate rows count once,
    and a null id is reported as the maximum long value. `crowd` is the hot-key threshold (see
    `remove_repeats`) and does not affect the result.

    Identical suffixes are deduplicated, but all distinct suffixes starting with the same window are
    sorted in a single task. The result can be far larger than the corpus: a run of n identical
    bytes contains about n * n / 2 occurrences.
    """
    texts = docs.select(
        *doc_key_columns(), F.col("text").cast("binary")
    ).dropDuplicates(DOC_KEY)
    suffixes = staged(
        _extract_suffixes(
            texts, find_segment_repeats(docs, min_length, crowd), min_length
        )
    )
    distinct_suffixes = suffixes.groupBy(*SUFFIX_KEY, "text").agg(
        F.count("*").alias("copies")
    )
    schema = "window long, before int, digest string, length long"
    repeat_lengths = map_groups(
        distinct_suffixes,
        "window",
        partial(_compute_repeat_lengths, min_length),
        schema,
    )
    lengths_by_suffix = repeat_lengths.groupBy(*SUFFIX_KEY).agg(
        F.collect_set("length").alias("lengths")
    )
    return (
        salted_join(
            suffixes,
            lengths_by_suffix,
            SUFFIX_KEY,
            F.struct(*DOC_KEY, "start"),
            "inner",
        )
        .withColumn("length", F.explode("lengths"))
        .selectExpr(
            "substring(text, 1, int(length)) AS repeat", "doc AS doc_id", "start"
        )
    )


def _extract_suffixes(
    texts: DataFrame, marked: DataFrame, min_length: int
) -> DataFrame:
    """Extract the suffix at the start of each `marked` span whose first window is left-diverse."""

    def join_spans_to_texts(spans: DataFrame) -> DataFrame:
        spans_by_doc = spans.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        return texts.join(spans_by_doc, DOC_KEY)

    extend_spans_udf = make_text_udf(
        texts.sparkSession, _extend_to_stretch_end, SPANS_SCHEMA
    )
    prev_byte = f"if(start = 0, {END_BYTE}, int(conv(hex(substring(text, int(start), 1)), 16, 10))) before"
    window_hash = f"xxhash64(substring(text, int(start) + 1, {min_length:d})) window"
    candidates = staged(
        join_spans_to_texts(marked)
        .withColumn("spans", extend_spans_udf("text", "spans"))
        .selectExpr(*DOC_KEY, "text", "inline(array_distinct(spans))")
        .selectExpr(*DOC_KEY, "start", "end", prev_byte, window_hash)
    )
    is_diverse = F.expr(
        f"min(before) < max(before) OR max(before) = {END_BYTE} AS is_diverse"
    )
    diverse_windows = candidates.groupBy("window").agg(is_diverse).where("is_diverse")
    return (
        join_spans_to_texts(
            salted_join(
                candidates,
                diverse_windows,
                ["window"],
                F.struct(*DOC_KEY, "start"),
                "inner",
            )
        )
        .selectExpr(*DOC_KEY, "text", "inline(spans)")
        .selectExpr(
            *(*DOC_KEY, "start", prev_byte, window_hash),
            "substring(text, int(start) + 1, int(end - start)) AS text",
        )
        .withColumn("digest", F.sha2("text", 256))
    )


def _extend_to_stretch_end(texts: TextBuffer, marked: pa.ListArray) -> pa.ListArray:
    spans = Spans.from_arrow(marked)
    regions = spans.merged()
    region_keys = regions.owner << 32 | regions.start
    enclosing_idx = (
        np.searchsorted(region_keys, spans.owner << 32 | spans.start, "right") - 1
    )
    return spans._replace(end=regions.end[enclosing_idx]).to_arrow(len(texts))


def _compute_repeat_lengths(
    min_length: int, suffixes: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the lengths of the maximal repeats that each suffix starts with.

    Two copies of a duplicated suffix are enough to represent all of them.
    """
    texts = suffixes["text"].to_pylist()
    order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
    order = np.repeat(order, np.minimum(suffixes["copies"].to_numpy()[order], 2))
    lcp = np.fromiter(_common_prefix_lengths(texts[row] for row in order), np.int64)
    prev_bytes = suffixes["before"].to_numpy()[order]
    _, lengths, members = find_left_diverse_intervals(lcp, prev_bytes, min_length)
    return (
        suffixes.select(SUFFIX_KEY)
        .take(order[members])
        .append_column("length", pa.array(lengths))
    )


def _common_prefix_lengths(texts: Iterator[bytes]) -> Iterator[int]:
    for left, right in pairwise(np.frombuffer(text, np.uint8) for text in texts):
        limit = min(len(left), len(right))
        yield np.r_[left[:limit] != right[:limit], True].argmax()
