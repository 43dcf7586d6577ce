"""Test consistent weighted sampling against a reference implementation and exact similarity."""

import math
import random
import struct
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from floorwise.llm.fingerprints import (
    signature_to_hex,
    estimate_similarity,
    weighted_signatures,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    generate_overlapping_texts,
    with_clashes,
)
from tests.plans import get_plan_text


def reference_weighted_sample(weights: Counter, sample_index: int) -> tuple[str, int]:
    """Compute one weighted sample as defined in the paper, scoring every term."""

    def rehash(value: int) -> int:
        return xxhash.xxh64_intdigest(struct.pack("<Q", value), 42)

    def score_term(term: str) -> tuple:
        seed = rehash(xxhash.xxh64_intdigest(term.encode(), 42) ^ sample_index)
        u1, u2, u3, u4, beta = (
            ((bits & 0xFFFF) + 0.5) / 2**16
            for bits in (seed, seed >> 16, seed >> 32, seed >> 48, rehash(seed))
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        t = math.floor(math.log(weights[term]) / r + beta)
        return c / (math.exp(r * (t - beta)) * math.exp(r)), term, t

    return min(map(score_term, weights))[1:]


def test_sample_collisions_match_reference(spark):
    texts = [
        text
        for text in generate_overlapping_texts(1, 12, vocabulary=300, longest=900)
        if text
    ]
    unique_words_text = " ".join(f"w{n}" for n in range(200))
    texts += ["w0", "w0 " * 50, unique_words_text, "w0 " * 5000 + unique_words_text]
    actual = collect_by_doc_id(
        weighted_signatures(make_documents(spark, texts), 32), "signature"
    )
    expected = [
        [reference_weighted_sample(Counter(text.split()), n) for n in range(32)]
        for text in texts
    ]

    def get_collisions(signatures):
        return [
            a == b
            for left, right in combinations(signatures, 2)
            for a, b in zip(left, right)
        ]

    assert get_collisions(actual) == get_collisions(expected)
    assert 100 < sum(get_collisions(actual))


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rng = random.Random(2)
    bags = [
        Counter({"a": 10, "b": 1}),
        Counter({"a": 1, "b": 10}),
        Counter({"a": 20, "b": 2}),
    ]
    bags += [Counter(rng.choices("abcdefghijklmnop", k=size)) for size in (20, 60, 80)]
    texts = [" ".join(bag.elements()) for bag in bags]
    signatures = collect_by_doc_id(
        weighted_signatures(make_documents(spark, texts), 2000), "signature"
    )
    pairs_df = spark.createDataFrame(
        combinations(signatures, 2), "one array<int>, other array<int>"
    )
    rates = [
        rate
        for (rate,) in pairs_df.select(estimate_similarity("one", "other")).collect()
    ]
    expected = [
        (left & right).total() / (left | right).total()
        for left, right in combinations(bags, 2)
    ]
    assert rates == pytest.approx(expected, abs=0.04)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    long_text = "start " * 1000
    texts = [
        None,
        "",
        " \n",
        "B a\ta",
        "a b a",
        "a b a",
        long_text,
        long_text + "end " * 500_000,
    ]
    docs_df = with_clashes(make_documents(spark, texts, [0, 1, 2, None, 4, 4, 5, 6]))
    result_df = (
        weighted_signatures(docs_df)
        .fillna({"doc_id": 3})
        .withColumn("hex", signature_to_hex("signature"))
    )
    (
        null_sig,
        empty_sig,
        blank_sig,
        mixed_case_sig,
        duplicate_sig,
        prefix_sig,
        full_sig,
    ) = collect_by_doc_id(result_df, "hex")
    assert null_sig == empty_sig == blank_sig != mixed_case_sig == duplicate_sig
    assert prefix_sig != full_sig and len(full_sig) == 64 * 8


def test_shorter_signature_is_prefix_of_longer_signature(spark):
    docs_df = make_documents(spark, ["a b b c", "d e a a a", None])
    short_sigs, default_sigs, long_sigs = (
        collect_by_doc_id(weighted_signatures(docs_df, n), "signature")
        for n in (1, 64, 150)
    )
    assert [len(signature) for signature in long_sigs] == [150] * 3
    assert [signature[:64] for signature in long_sigs] == default_sigs
    assert [signature[:1] for signature in long_sigs] == short_sigs


def test_only_scores_are_shuffled(spark):
    plan = get_plan_text(
        weighted_signatures(make_documents(spark, ["a b"])), "formatted"
    )
    (shuffle,) = (node for node in plan.split("\n\n") if "hashpartitioning" in node)
    assert "text#" not in shuffle and "term" not in shuffle
