"""Test substring deduplication against a brute-force count of word windows."""

from collections import Counter

import numpy as np
import pytest

from floorwise.llm import queries
from floorwise.llm.substrings import remove_repeated_windows
from floorwise.llm.windows import HASH_BASE, find_anchor_runs, rolling_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    find_maximal_runs,
    generate_overlapping_texts,
    with_clashes,
    write_corpus,
)
from tests.llm.plain import sha256


def brute_force_dedup(texts, window):
    tokenized_texts = [tuple((text or "").encode().split()) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[step:] for step in range(window))))
        for words in tokenized_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized_texts, ngrams_by_doc):
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed_indices = {start + step for start in starts for step in range(window)}
        kept_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield len(words), len(removed_indices), find_maximal_runs(
            removed_indices
        ), kept_words


@pytest.mark.parametrize("window", [35, 8, 1])
def test_matches_brute_force(spark, window):
    texts = [
        *generate_overlapping_texts(window, 150),
        *EDGE_CASE_TEXTS,
        "la " * 36,
        "ha ho " * 400,
    ]
    texts += [f"start{n} {texts[20]}\n end{n}" for n in range(70)]
    result_df = remove_repeated_windows(make_documents(spark, texts), window)
    actual = [
        (row.n_words, row.n_removed, row.spans, row.text.encode().split())
        for row in collect_by_doc_id(result_df, "deduplicated")
    ]
    assert actual == list(brute_force_dedup(texts, window))


def test_finds_repeat_at_end_of_long_text_and_preserves_whitespace(spark):
    long_text = "\n".join(f"word{n}" for n in range(500_000))
    docs_df = make_documents(spark, [f"{long_text} a b c", "one\ttwo  a b\nc  three\n"])
    first, second = collect_by_doc_id(
        remove_repeated_windows(docs_df, 3), "deduplicated"
    )
    assert first == (500_003, 3, [(500_000, 500_003)], f"{long_text} ")
    assert second == (6, 3, [(2, 5)], "one\ttwo  three\n")


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    texts = ["a b c", "a b c", "d e f", "g h i", "j k l m", "j k l"]
    docs_df = with_clashes(make_documents(spark, texts, [1, 1, 1, None, None, 2]))
    result_df = remove_repeated_windows(docs_df, 3)
    assert result_df.columns == docs_df.columns
    assert sorted(
        (row.text, row.deduplicated.text, row.start) for row in result_df.collect()
    ) == [
        ("a b c", "", "extra"),
        ("a b c", "", "extra"),
        ("d e f", "d e f", "extra"),
        ("g h i", "g h i", "extra"),
        ("j k l", "", "extra"),
        ("j k l m", "m", "extra"),
    ]


@pytest.mark.parametrize("width", [1, 2, 7, 35])
def test_rolling_hashes_match_polynomial_definition(width):
    symbols = np.random.default_rng(width).integers(0, 2**64, 40, np.uint64)
    expected = [
        sum(
            int(symbols[start + step]) * HASH_BASE ** (width - 1 - step)
            for step in range(width)
        )
        % 2**64
        for start in range(41 - width)
    ]
    assert rolling_hashes(symbols, width).tolist() == expected


def test_anchor_runs_cover_each_window_once_in_few_rows():
    symbols = np.random.default_rng(0).integers(0, 2**64, 10_020, np.uint64)
    runs = find_anchor_runs(symbols, np.array([0, 20]), np.array([20, 10_000]), 35, 8)
    assert runs.place[0] == 20 and runs.count.sum() == 10_000 - 34
    assert (runs.place[1:] == (runs.place + runs.count)[:-1]).all()
    assert len(runs.place) < 1000


def test_audit_rows_match_brute_force(spark, tmp_path):
    texts = [*generate_overlapping_texts(4, 60), *EDGE_CASE_TEXTS]
    result_df = queries.substring_dedup(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert sorted(result_df.collect()) == [
        (doc_id, num_words, num_removed, sha256(b" ".join(kept_words)))
        for doc_id, (num_words, num_removed, _, kept_words) in enumerate(
            brute_force_dedup(texts, 35)
        )
    ]
