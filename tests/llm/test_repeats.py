"""Test suffix-array deduplication against a brute-force set lookup of every window."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from floorwise.llm import queries, repeats, suffix_intervals
from floorwise.llm.repeat_groups import find_repeat_groups
from floorwise.llm.repeats import remove_repeats
from floorwise.llm.suffix_intervals import find_maximal_repeats
from floorwise.llm.texts import TextBuffer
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


def brute_force_dedup(texts, length):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_offsets = set()
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removed_offsets.update(range(offset, offset + length))
            seen.add(data[offset : offset + length])
        kept_bytes = bytes(
            value for offset, value in enumerate(data) if offset not in removed_offsets
        )
        yield len(data), len(removed_offsets), find_maximal_runs(
            removed_offsets
        ), kept_bytes


def brute_force_maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, list]:
    """Map each left- and right-maximal repeat to its (document index, offset) occurrences."""
    occurrences = defaultdict(list)
    for doc_index, data in enumerate(texts):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]].append((doc_index, start))

    def is_maximal(positions, shift):
        neighbours = [
            texts[doc_index][max(pos + shift, 0) : pos + shift + 1]
            for doc_index, pos in positions
        ]
        return len(positions) > 1 and (b"" in neighbours or len(set(neighbours)) > 1)

    return {
        text: positions
        for text, positions in occurrences.items()
        if is_maximal(positions, -1) and is_maximal(positions, len(text))
    }


def collect_repeat_groups(spark, texts, *options) -> dict[bytes, list]:
    groups = defaultdict(list)
    for repeat, *position in sorted(
        find_repeat_groups(make_documents(spark, texts), *options).collect()
    ):
        groups[bytes(repeat)].append(tuple(position))
    return groups


@pytest.mark.parametrize("length, crowd", [(100, 2048), (24, 2), (1, 2048)])
def test_matches_brute_force(spark, length, crowd):
    texts = [
        *generate_overlapping_texts(length, 120),
        *EDGE_CASE_TEXTS,
        "a" * 101,
        "\x00" * 300,
        "ha ho " * 200,
    ]
    shared_line = "a line that a third of all the documents share, each between words of its own, "
    texts += [
        f"{text[:40]} {shared_line * (1 + n % 2)} {text}"
        for n, text in enumerate(generate_overlapping_texts(0, 60))
    ]
    result_df = remove_repeats(make_documents(spark, texts), length, crowd=crowd)
    assert collect_by_doc_id(result_df, "deduplicated") == list(
        brute_force_dedup(texts, length)
    )


def test_finds_repeat_at_end_of_long_text(spark):
    long_text = random.Random(0).randbytes(1_000_000).hex()
    result_df = remove_repeats(make_documents(spark, [long_text[-150:], long_text]))
    assert [row.spans for row in collect_by_doc_id(result_df, "deduplicated")] == [
        [],
        [(1_999_850, 2_000_000)],
    ]


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    texts = ["abcdef", "abcdef", "xabcdy", "uvwxyz", "uvwxyz", "uvwxyz"]
    docs_df = with_clashes(make_documents(spark, texts, [-4, -4, None, 9, 9, 3]))
    result_df = remove_repeats(docs_df, 4)
    assert result_df.columns == docs_df.columns
    actual = [
        (row.doc_id or 0, bytes(row.deduplicated.kept)) for row in result_df.collect()
    ]
    expected = [
        (-4, b"abcdef"),
        (-4, b"abcdef"),
        (0, b"xy"),
        (3, b"uvwxyz"),
        (9, b""),
        (9, b""),
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("seed", range(20))
def test_interval_tree_matches_brute_force_maximal_repeats(seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("ab\0", k=rng.randrange(25))).encode() for _ in range(6)
    ]
    expected = [
        (len(repeat), positions)
        for repeat, positions in brute_force_maximal_repeats(texts, 3).items()
    ]
    groups = defaultdict(list)
    for group, length, doc_index, offset in zip(
        *find_maximal_repeats(TextBuffer(pa.array(texts)), 3)
    ):
        groups[group, length].append((doc_index, offset))
    actual = [(length, sorted(positions)) for (_, length), positions in groups.items()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("crowd", [3, 2048])
def test_repeat_groups_match_brute_force_maximal_repeats(spark, crowd):
    texts = [*generate_overlapping_texts(5, 40, longest=30), None, "ha " * 20, "a" * 50]
    texts += texts[:5]
    expected = brute_force_maximal_repeats(
        [(text or "").encode() for text in texts], 20
    )
    assert collect_repeat_groups(spark, texts, 20, crowd) == expected


def test_long_passage_forms_single_group(spark):
    passage = random.Random(1).randbytes(500).hex()
    texts = [f"x{passage}", f"yy{passage}y", f"{passage}z"]
    assert collect_repeat_groups(spark, texts, 100, 1) == {
        passage.encode(): [(0, 1), (1, 2), (2, 0)]
    }


def test_audit_rows_match_brute_force(spark, tmp_path):
    texts = [*generate_overlapping_texts(7, 40), *EDGE_CASE_TEXTS]
    result_df = queries.suffix_array_dedup(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert sorted(result_df.collect()) == [
        (doc_id, num_bytes, num_removed, len(spans), sha256(kept_bytes))
        for doc_id, (num_bytes, num_removed, spans, kept_bytes) in enumerate(
            brute_force_dedup(texts, 100)
        )
    ]


def test_suffix_array_excludes_interior_of_duplicated_passage():
    passage = random.Random(2).randbytes(80).hex()
    texts = TextBuffer(pa.array([f"{n:03}{passage}{n:03}" for n in range(200)]))
    positions, _ = suffix_intervals._build_enhanced_suffix_array(texts, 100)
    assert len(positions) <= 4 * len(texts)


def test_periodic_text_produces_few_candidate_runs(spark):
    texts = ["0" * 5000, "x" + "0, " * 2000, "-" * 102]
    docs_df = make_documents(spark, texts)
    num_runs = (
        repeats._find_candidate_runs(docs_df, 100)
        .selectExpr("sum(size(runs))")
        .first()[0]
    )
    assert num_runs < sum(map(len, texts)) / 30
    assert collect_by_doc_id(remove_repeats(docs_df), "deduplicated") == list(
        brute_force_dedup(texts, 100)
    )


def test_multi_pass_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PASS_BYTES", 1)
    texts = [*generate_overlapping_texts(3, 30) * 2, "ab" * 300]
    result_df = remove_repeats(make_documents(spark, texts), 24, crowd=8)
    assert collect_by_doc_id(result_df, "deduplicated") == list(
        brute_force_dedup(texts, 24)
    )
