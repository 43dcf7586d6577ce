"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

import re
from unittest.mock import patch

import numpy as np
import pytest

from floorwise.llm import decontamination, queries
from floorwise.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from floorwise.llm.fm_index import FmIndex, build_suffix_array
from floorwise.operators import lookup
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

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        find_maximal_runs(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("window, block_bytes", [(10, 1 << 20), (3, 1500)])
def test_matches_brute_force(spark, window, block_bytes):
    corpus = generate_overlapping_texts(window, 120, longest=60)
    items = [
        *enumerate(corpus[:15]),
        (100, "W2, é3!"),
        (100, "NAÏVE"),
        (20, "naïve Ünï"),
        (21, "?!"),
    ]
    items += [
        (None, "nul"),
        (22, None),
        (23, corpus[3]),
        (23, corpus[3]),
        (24, "x nul"),
    ]
    texts = [
        text.replace("w4", "foreign").replace(" w6", "-W6") for text in corpus[15:]
    ] + EDGE_CASE_TEXTS
    benchmark_df = with_clashes(spark.createDataFrame(items, ITEMS_SCHEMA))
    result_df = find_contamination(
        make_documents(spark, texts), benchmark_df, window, block_bytes=block_bytes
    )
    assert collect_by_doc_id(result_df, "contamination") == [
        brute_force_contamination(text, items, window) for text in texts
    ]


def test_multiple_blocks_stage_hits_without_text(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    items = [(item_id, f"item {item_id}") for item_id in range(9)]
    texts = [" ".join(text for _, text in items), None, "clean", "item 4", "item 4"]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    docs_df = with_clashes(make_documents(spark, texts))
    with patch.object(
        decontamination, "staged", wraps=decontamination.staged
    ) as staged_spy:
        result_df = find_contamination(docs_df, benchmark_df, block_bytes=21)
    assert [call.args[0].columns for call in staged_spy.call_args_list] == [
        ["digest", "hit"]
    ] * 2
    assert result_df.columns == docs_df.columns
    assert collect_by_doc_id(result_df, "contamination") == [
        brute_force_contamination(text, items, 10) for text in texts
    ]


def test_audit_rows_match_brute_force(spark, tmp_path):
    docs = list(enumerate([*generate_overlapping_texts(3, 60), *EDGE_CASE_TEXTS]))
    expected = []
    for doc_id, text in docs:
        word_count, matched_count, _, item_ids = brute_force_contamination(
            text, docs[:12], 10
        )
        expected.append(
            (
                doc_id,
                word_count,
                matched_count,
                len(item_ids),
                sha256(",".join(item_ids)),
                matched_count > 0,
            )
        )
    result_df = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, docs, docs[:12])
    )
    assert sorted(result_df.collect()) == expected


def test_removes_contaminated_spans_and_documents(spark):
    long_text = "the quick fox " * 400_000
    texts = [
        "So: The quick, brown fox!",
        "quick brown",
        None,
        long_text + "the quick brown fox",
        "",
        "",
    ]
    docs_df = with_clashes(make_documents(spark, texts, [0, 1, 2, 3, 4, 4]))
    benchmark_df = spark.createDataFrame([(1, "the quick brown fox")], ITEMS_SCHEMA)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert collect_by_doc_id(cleaned_df, "text") == [
        "So: !",
        "quick brown",
        None,
        long_text,
        "",
        "",
    ]
    assert collect_by_doc_id(filtered_df, "doc_id") == [1, 2, 4, 4]


def test_empty_benchmark_yields_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, ["a b"], [None]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert result_df.first().contamination == (2, 0, [], [])


@pytest.mark.parametrize("alphabet", [2, 3, 300, 70_000])
def test_fm_index_finds_all_occurrences(alphabet):
    rng = np.random.default_rng(alphabet)
    text = np.tile(rng.integers(1, alphabet, 150), 3).tolist()
    terminated_text = [*text, 0]
    assert build_suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(451), key=lambda pos: terminated_text[pos:]
    )
    patterns = [text[pos : pos + size] for pos in (0, 77, 446) for size in (1, 4)] + [
        [1, 1, 1, 1]
    ]
    padded_patterns = np.array(
        [[0] * (4 - len(pattern)) + pattern for pattern in patterns]
    )
    assert sorted(zip(*FmIndex(np.array(text), alphabet).find(padded_patterns))) == [
        (pattern_index, pos)
        for pattern_index, pattern in enumerate(patterns)
        for pos in range(450)
        if text[pos : pos + len(pattern)] == pattern
    ]
