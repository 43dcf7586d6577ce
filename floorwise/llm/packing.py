"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The goal follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The corpus is
packed globally rather than per shard: Spark computes a histogram of piece lengths, `packing_plan`
builds a plan from it, and each piece is joined to the plan by its length and its rank among pieces
of that length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from floorwise.llm.frames import (
    CHUNK_BYTES,
    limit_arrow_batch_bytes,
    get_shuffle_partitions,
    staged,
)
from floorwise.llm.packing_plan import Placement, plan_packing
from floorwise.llm.texts import TextBuffer, iter_chunk_slices
from floorwise.llm.word_end_bpe import WordEndTokenizer

TOKEN_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: WordEndTokenizer, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result only if it exceeds `capacity`.

    Each output row has `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `tokens` (token ids as 4-byte little-endian integers). Every piece but a document's
    last has `capacity` tokens. A null or empty text yields one piece containing only `end_id`.
    Every input row is treated as a document, even if its id is null or duplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise UsageError("a sequence holds at least one token")
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer, capacity, end_id), PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, replacing any such columns.

    Pieces longer than a third of `capacity` are paired, and the rest are packed with best-fit
    decreasing. Sequences are numbered from 0, starting with those that hold the longest pieces,
    and have no gaps between pieces. Rows of equal `length`, including duplicates, each get their
    own position, in unspecified order. Other columns are preserved, and empty input produces empty
    output. Raises `UsageError` if a length is null or not between 1 and `capacity`.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    df = staged(
        pieces.select(F.col("length").cast("long"), row_id, F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UsageError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(plan_packing(histogram, capacity), np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan_df = df.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    sequence_id = F.expr("first_sequence + place DIV per_sequence")
    offset = F.expr("offset + place % per_sequence * length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _rank_within_length(df)
        .join(F.broadcast(plan_df), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .where("place >= 0 AND place < pieces")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def build_packed_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence.

    Each row has `sequence_id`, `tokens`, `length` and `pieces`, which holds the piece boundaries
    needed to build an attention mask. Shuffle the rows before training.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "tokens")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    return grouped_df.select(
        "sequence_id",
        F.expr(
            "aggregate(pieces.tokens, X'', (joined, next) -> concat(joined, next)) AS tokens"
        ),
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("tokens")).alias("pieces"),
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, using hash buckets to avoid skew."""
    num_buckets = F.lit(get_shuffle_partitions(df.sparkSession))
    bucketed_df = df.withColumn("bucket", F.pmod(F.xxhash64("serial"), num_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    counts_df = (
        bucketed_df.groupBy("length", "bucket")
        .count()
        .withColumn("up_to", running_total)
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("serial")
    )
    return bucketed_df.join(counts_df, ["length", "bucket"]).withColumn(
        "rank", F.col("up_to") - row_num
    )


def _tokenize_batches(
    tokenizer: WordEndTokenizer,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
    ):
        encoded = tokenizer.encode(TextBuffer(docs["text"]))
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy().astype(TOKEN_DTYPE),
            np.cumsum(token_counts),
            end_id,
        )
        piece_counts = token_counts // capacity + 1
        doc_idx = lengths_to_parent_indices(piece_counts)
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_counts[doc_idx] + 1 - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "tokens": to_binary_array(
                    token_ids, TOKEN_DTYPE.itemsize * lengths_to_offsets(lengths)
                ),
            }
        )
