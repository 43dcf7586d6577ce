"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from floorwise.errors import UsageError
from floorwise.llm import bpe, bpe_vocabulary
from floorwise.llm.bpe_vocabulary import load_vocabulary
from floorwise.llm.queries import BPE_FILE, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_clashes,
)

FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s l e a aa the ing 7 2024 ² ½ Ⅷ . ... ! < |> - é 語 🙂".split(),
    *[" ", " ", "  ", "\n", "\n\n", "\t", " ", "　", "\x1c", "\x85", "́", "᠎"],
    "<|endoftext|>",
    "<|endoftext",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BPE_FILE)))


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    code_points = [
        code_point for code_point in range(0x30000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)),
        "".join(
            f"a{chr(code_point)}1" for code_point in rng.sample(code_points, 20_000)
        ),
        "".join(rng.choices("abcdeinst", k=50_000)),
        *(
            fragment * count
            for fragment in ("a", "-", "=", " ", "0", "ab")
            for count in (7, 63, 65, 1000)
        ),
        "long text " * 500_000,
    ]
    result = bpe.decode(
        bpe.encode(make_documents(spark, texts), vocabulary), vocabulary
    )
    result = result.toArrow().sort_by("doc_id")
    expected_texts = [text or "" for text in texts]
    expected_encodings = library.encode_batch_fast(
        expected_texts, add_special_tokens=False
    )
    assert result["token_ids"].to_pylist() == [
        encoding.ids for encoding in expected_encodings
    ]
    assert result["text"].to_pylist() == expected_texts


def test_pair_is_compatible_iff_its_bytes_encode_to_same_pair(vocabulary, library):
    rng = np.random.default_rng(2)
    left, right = np.r_[
        rng.integers(0, 600, (5000, 2)), rng.integers(0, 50256, (5000, 2))
    ].T
    left, right = np.r_[left, np.arange(3000)], np.r_[right, np.arange(3000)]
    expected = [
        [
            token.id
            for token in library.model.tokenize("".join(map(library.id_to_token, pair)))
        ]
        == list(pair)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert vocabulary.compatible(left, right).tolist() == expected
    assert 0.5 < np.mean(expected) < 0.99


def tokenize_greedily(word: str, vocab: dict[str, int]) -> list[str]:
    prefix_len = max(n for n in range(len(word) + 1) if not n or word[:n] in vocab)
    return (
        [word[:prefix_len], *tokenize_greedily(word[prefix_len:], vocab)]
        if word
        else []
    )


def test_merges_short_words_only_when_greedy_tokenization_fails(vocabulary, library):
    reference_vocab = library.get_vocab()
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinst", k=7)) for _ in range(200)]
    with patch.object(
        vocabulary, "_merge_short", wraps=vocabulary._merge_short
    ) as merge_spy:
        vocabulary.encode_words(pa.array(words))
    merged_words = [words[start // 7] for start in merge_spy.call_args.args[1]]
    assert merged_words == [
        word
        for word in words
        if tokenize_greedily(word, reference_vocab) != library.encode(word).tokens
    ]
    assert 20 < len(merged_words) < 180


@pytest.mark.parametrize("block", [50, bpe_vocabulary.MATCH_BLOCK])
def test_merges_long_words_only_when_greedy_tokenization_fails(
    vocabulary, library, monkeypatch, block
):
    monkeypatch.setattr(bpe_vocabulary, "MATCH_BLOCK", block)
    reference_vocab = library.get_vocab()
    rng = random.Random(4)
    subwords = ["The", "Window", "Wall", "Room", "Table"]
    words = [
        "".join(rng.choices(subwords, k=rng.randrange(25, 200))) for _ in range(20)
    ]
    words += [
        "".join(rng.choices("aeinst", k=rng.randrange(65, 300))) for _ in range(20)
    ]
    words += ["-" * 128, "a" * 65, "=" * 1000]
    rng.shuffle(words)
    mixed_words = [word for long_word in words for word in (long_word, "short")]
    with patch.object(
        vocabulary, "_merge_long", wraps=vocabulary._merge_long
    ) as merge_spy:
        actual = vocabulary.encode_words(pa.array(mixed_words))
    assert actual.to_pylist() == [library.encode(word).ids for word in mixed_words]
    merged_words = [
        call.args[0].tobytes().decode() for call in merge_spy.call_args_list
    ]
    assert merged_words == [
        word
        for word in words
        if tokenize_greedily(word, reference_vocab) != library.encode(word).tokens
    ]
    assert 10 < len(merged_words) < 30


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, vocabulary, library):
    invalid_utf8_ids = library.encode("a🙂").ids[:-1] + [50256, 64]
    rows = [(0, invalid_utf8_ids), (1, None), (2, [64, None, -5, 10**6, 65])]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = [library.decode(invalid_utf8_ids, skip_special_tokens=False), "", "ab"]
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "text") == expected


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, vocabulary):
    docs_df = with_clashes(make_documents(spark, ["hi", "hi"], [None, None]))
    encoded_df = bpe.encode(docs_df, vocabulary)
    assert encoded_df.columns == docs_df.columns
    assert [(row.token_ids, row.start) for row in encoded_df.collect()] == [
        ([5303], "extra")
    ] * 2
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_incompatible_tokenizer_files(tmp_path):
    spec = json.loads(get_tokenizer_path(BPE_FILE).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    for path in (tmp_path / "reversed.json", get_tokenizer_path("word_bpe_49k.json")):
        with pytest.raises(UsageError):
            load_vocabulary(path)
