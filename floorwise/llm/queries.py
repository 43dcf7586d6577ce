"""Queries that apply the text operators to a folder of Parquet tables and return audit rows.

Large results are reported as SHA-256 digests, so two runs or implementations are cheap to compare.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm import bpe, bpe_vocabulary, token_counts, word_end_bpe
from floorwise.llm.chat import format_conversations, extract_loss_text, parse_turns
from floorwise.llm.decontamination import find_contamination
from floorwise.llm.frames import limit_arrow_batch_bytes, staged
from floorwise.llm.language import fit_language_model, identify_languages
from floorwise.llm.packing import pack_pieces, tokenize_into_pieces
from floorwise.llm.prefix_trie import build_prefix_trie
from floorwise.llm.repeats import remove_repeats
from floorwise.llm.secret_scan import BASE_RULES, find_secrets
from floorwise.llm.simhash import find_near_duplicate_groups
from floorwise.llm.substrings import remove_repeated_windows
from floorwise.llm.vector_codes import compress_vectors
from floorwise.operators.lookup import salted_join

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"
NUM_FOLDS = 5

# Long id lists are serialized in chunks, each covering an id range of this size.
ID_STRETCH = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from a corpus folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str) -> Path:
    """Return the path of `name` in the folder set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise UsageError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return Path(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = bpe_vocabulary.load_vocabulary(
        tokenizer or get_tokenizer_path(BPE_FILE)
    )
    encoded = bpe.round_trip(_read_texts(spark, folder), vocabulary).select(
        "doc_id", "coded.*"
    )
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _digest_list(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the unigram token count and the size in bytes of each document."""
    vocabulary = token_counts.load_vocabulary(
        tokenizer or get_tokenizer_path(PIECES_FILE)
    )
    counts = token_counts.count_tokens(_read_texts(spark, folder), vocabulary)
    return counts.selectExpr(
        "doc_id", "n_tokens", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def substring_dedup(spark: SparkSession, folder: str, window: int = 35) -> DataFrame:
    """Remove word windows that are repeated in the corpus and summarize each document's result."""
    normalized_text = F.trim(
        F.regexp_replace("deduplicated.text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_windows(_read_texts(spark, folder), window).select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(
    spark: SparkSession, folder: str, min_length: int = 100
) -> DataFrame:
    """Remove byte strings seen earlier in the corpus and summarize each document's result."""
    return remove_repeats(_read_texts(spark, folder), min_length).select(
        "doc_id",
        "deduplicated.n_bytes",
        "deduplicated.n_removed",
        _array_size("deduplicated.spans").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` fold (20%).

    A document with a null id belongs to no fold: it is neither trained on nor marked as held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    return identify_languages(docs, fit_language_model(docs.where(fold != 0))).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule findings, plus all findings' spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )

    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest_list(format_findings(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_findings(F.col("secrets")), ",").alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, window: int = 10
) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(_read_texts(spark, folder), benchmark, window).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        _array_size("contamination.item_ids").alias("n_items"),
        _digest_list("contamination.item_ids").alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def chat_round_trip_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss text."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = (
        format_conversations(turns)
        .withColumn("turns", parse_turns("text"))
        .withColumns(
            {"said": F.array_join(lines, ""), "learnt": extract_loss_text("segments")}
        )
        .select(
            "conv_id",
            "valid",
            F.size("turns").alias("n_turns"),
            F.length("learnt").alias("loss_chars"),
            F.length("text").alias("formatted_chars"),
            F.struct("part", _text_or_digest("said"), _text_or_digest("learnt")).alias(
                "piece"
            ),
        )
    )
    conversations = parts.groupBy("conv_id").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_turns", "loss_chars", "formatted_chars")
        ),
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.bool_and("valid").alias("valid"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _digest_parts("said").alias("turns_sha256"),
        "loss_chars",
        _digest_parts("learnt").alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token checksum."""
    encoder = word_end_bpe.load_tokenizer(
        tokenizer or get_tokenizer_path(WORD_BPE_FILE)
    )
    pieces = tokenize_into_pieces(_read_texts(spark, folder), encoder, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity
    )


def trie_node_stats(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """Return statistics for each prefix trie node and a digest of the conversation ids ending there.

    `saved_tokens` counts one token per code point.
    """
    trie = build_prefix_trie(turns, forks)
    key = F.to_json("node")
    end_digests = _digest_ids_by_key(
        trie.ends.select(key.alias("key"), F.col("conv_id").alias("id"))
    )
    nodes = trie.nodes.withColumn("key", key).join(end_digests, "key", "left")
    return nodes.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's code and error, its label's total error, and the codebook digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed, codebooks = compress_vectors(vectors)
    encoded = staged(compressed).withColumn("label", F.struct("label"))
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return salted_join(encoded, label_errors, ["label"], F.col("vec_id")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _text_or_digest(field: str) -> Column:
    """Return a part's text, or only its digest if the conversation has a single part."""
    return (
        F.when(F.col("n_parts") == 1, F.sha2(field, 256))
        .otherwise(F.col(field))
        .alias(field)
    )


def _digest_parts(field: str) -> Column:
    """Return the digest of a conversation's text from the `_text_or_digest` values of its parts."""
    joined = F.array_join(f"pieces.{field}", "")
    return F.when(F.size("pieces") == 1, joined).otherwise(F.sha2(joined, 256))


def _digest_ids_by_key(rows: DataFrame) -> DataFrame:
    """Compute a `digest` per `key` of its distinct `id`s, sorted ascending and comma-separated.

    The ids are sorted and serialized in parallel chunks. SHA-256 itself cannot be parallelized, so
    each key's chunks then stream through a single task, which holds one batch of them at a time.
    """
    limit_arrow_batch_bytes(rows.sparkSession)
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("id")).cast("array<string>"), ","
    )
    chunk_index = F.floor(F.col("id") / ID_STRETCH).alias("stretch")
    chunks = rows.groupBy("key", chunk_index).agg(serialized_ids.alias("ids"))
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "stretch")
    return sorted_chunks.mapInArrow(_stream_digests, "key string, digest string")


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_chunks(key: str, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        return {"key": key, "digest": digest.hexdigest()}

    sorted_rows = (row for batch in batches for row in batch.to_pylist())
    by_key = groupby(sorted_rows, lambda row: row["key"])
    for rows in batched((digest_chunks(*group) for group in by_key), ID_STRETCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _digest_list(strings: Column | str) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
