"""Test sequence packing against the tokenizers library and a sequential bin-packing reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from floorwise.errors import UsageError
from floorwise.llm import queries
from floorwise.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_into_pieces,
)
from floorwise.llm.packing_plan import plan_packing
from floorwise.llm.texts import SURROGATES, TextBuffer
from floorwise.llm.word_end_bpe import load_tokenizer
from floorwise.session import temporary_setting
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashes


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.get_tokenizer_path(queries.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.WORD_BPE_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def reference_packing_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence loads after pairing large pieces and packing the rest best-fit."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            other for other in large_lengths if loads[-1] + other <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_loads(placements) -> list[int]:
    """Return sorted loads from (sequence, offset, length) tuples, asserting no gaps or overlaps."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def test_token_ids_match_reference_on_edge_cases(tokenizer, library_ids):
    fragments = [
        "'",
        "'s",
        "'LL",
        "re",
        "d",
        " ",
        "\n",
        "\xa0",
        " ",
        "\x1c",
        "A",
        "É",
        "é",
    ]
    fragments += ["́", "̸", "İ", "Σ", "ß", "ά", "ᄀ", "ᅡ", "42", "½", "!", "<", ">"]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
        "ÿ",
        "þ",
        "🙂",
        "house",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "ab" * 5000, "!" * 300]
    assert tokenizer.encode(TextBuffer(pa.array(texts))).to_pylist() == list(
        map(library_ids, texts)
    )
    assert tokenizer.encode(TextBuffer(pa.array([" ", None]))).to_pylist() == [[], []]


def test_token_ids_match_reference_for_common_code_points(tokenizer, library_ids):
    text = " ".join(
        f"A{chr(code_point)}b"
        for code_point in range(0x12000)
        if code_point not in SURROGATES
    )
    assert tokenizer.encode(TextBuffer(pa.array([text]))).to_pylist() == [
        library_ids(text)
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(UsageError, match="word ends"):
        load_tokenizer(queries.get_tokenizer_path(queries.BPE_FILE))


@pytest.mark.parametrize("capacity", [1, 2, 3, 9, 10, 64, 2048])
def test_plan_matches_sequential_packing(capacity):
    for rng in map(random.Random, range(60)):
        length_pool = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(1, 40))
        ]
        lengths = rng.choices(length_pool, k=rng.randrange(200))
        ranks, placements = defaultdict(list), []
        for (
            length,
            rank,
            num_pieces,
            first_sequence,
            per_sequence,
            offset,
        ) in plan_packing(Counter(lengths), capacity):
            ranks[length] += range(rank, rank + num_pieces)
            for n in range(num_pieces):
                placements.append(
                    (
                        first_sequence + n // per_sequence,
                        offset + n % per_sequence * length,
                        length,
                    )
                )
        assert ranks == {
            length: list(range(count)) for length, count in Counter(lengths).items()
        }
        assert get_sequence_loads(placements) == reference_packing_loads(
            lengths, capacity
        )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 4 * 2048


def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "long text " * 20_000,
        "twin",
        "twin",
    ]
    doc_ids = [None, *range(1, len(texts) - 2), 99, 99]
    pieces_df = tokenize_into_pieces(
        with_clashes(make_documents(spark, texts, doc_ids)), tokenizer, 16, end_id=7
    )
    actual = []
    for row in build_packed_sequences(pack_pieces(pieces_df, 16)).collect():
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        assert len(tokens) == row.length <= 16
        actual += [
            (doc_id, piece, *tokens[offset : offset + length])
            for offset, length, doc_id, piece in row.pieces
        ]
    expected = [
        (doc_id, start // 16, *tokens[start : start + 16])
        for doc_id, tokens in zip(doc_ids, ([*library_ids(text), 7] for text in texts))
        for start in range(0, len(tokens), 16)
    ]
    assert Counter(actual) == Counter(expected)


def test_spreads_skewed_length_across_partitions_and_preserves_columns(spark):
    extra_columns = (
        "id AS serial",
        "'x' AS offset",
        "'y' AS rank",
        "map(1, 2) AS `a.b`",
    )
    pieces_df = spark.range(4000).selectExpr(
        "if(id % 4 > 0, 5, id % 20 + 1) AS length", *extra_columns
    )
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        rows = (
            pack_pieces(pieces_df, 20)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert (
        sorted(row.serial for row in rows) == list(range(4000)) and rows[0].rank == "y"
    )
    assert len({row.task for row in rows if row.length == 5}) > 3
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_sequence_loads(placements) == reference_packing_loads(
        [row.length for row in rows], 20
    )
    with pytest.raises(UsageError, match="no length from 1 to 10"):
        pack_pieces(pieces_df, 10)


def test_audit_rows_match_reference(compiling_spark, sample, library_ids):
    expected = []
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        token_ids = np.array([*library_ids(doc["text"]), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = queries.packed_pieces(compiling_spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = get_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_packing_loads([row.length for row in rows], 2048)
    assert sum(loads) > 0.99 * 2048 * len(loads)
