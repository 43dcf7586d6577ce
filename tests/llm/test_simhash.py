"""Test SimHash grouping against Spark's built-in XXH64 and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark import TaskContext
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm import golay, queries, simhash
from floorwise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    with_simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_overlapping_texts,
    with_clashes,
    write_corpus,
)
from tests.plans import get_plan_text


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize("block", [1, 9, simhash.SHINGLED_BYTES])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "SHINGLED_BYTES", block)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "É a\tb a b a b",
        *generate_overlapping_texts(1, 10),
    ]
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - 2, 1) if words else 0)
        shingles.append(
            ([b" ".join(words[start : start + 3]).decode() for start in starts],)
        )
    shingles_df = spark.createDataFrame(shingles, "shingles array<string>")
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        for (hashes,) in shingles_df.selectExpr(
            "transform(shingles, s -> xxhash64(s))"
        ).collect()
    ]
    actual = collect_by_doc_id(
        with_simhash(make_documents(spark, texts)), "fingerprint"
    )
    assert [fingerprint % 2**64 for fingerprint in actual] == expected


def test_golay_code_is_perfect():
    weights = np.bitwise_count(golay.ERROR_PATTERNS[:, 0])
    assert np.bincount(weights).tolist() == [1, 23, 253, 1771]
    assert (
        (golay.ERROR_PATTERNS != golay.NO_CODEWORD).sum(axis=1)
        == np.where(weights == 3, 6, 1)
    ).all()


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_three_bits_share_a_home_key(seed):
    original = np.random.default_rng(seed).integers(
        0, 2**64 if seed else 1, 1, np.uint64
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    original_keys = golay.compute_fuzzy_keys(original.view(np.int64))
    flipped_keys = golay.compute_fuzzy_keys(
        (original ^ np.array(flip_masks, np.uint64)).view(np.int64)
    )
    assert len(
        set(
            flipped_keys.fingerprint[
                np.isin(flipped_keys.key, original_keys.key[original_keys.home])
            ]
        )
    ) == len(flip_masks)


@pytest.mark.parametrize("distance, tile", [(3, 2048), (3, 16), (1, 2048)])
def test_edges_yield_same_components_as_all_pairs(spark, distance, tile):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        source = values[0] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            source ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_values = sorted({value - 2**63 for value in values})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, tile).collect()
    assert find_connected_components(signed_values, edges) == find_connected_components(
        signed_values, brute_force_near_pairs(signed_values, distance)
    )


def test_component_id_is_min_doc_id_and_dedup_keeps_one_per_group(spark):
    words = [f"w{n}" for n in range(400)]
    shifted_texts = [" ".join(words[n : n + 300]) for n in range(40)]
    texts = [
        *shifted_texts,
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(2, 20),
        *shifted_texts[:9],
        "long text " * 450_000,
    ]
    docs_df = make_documents(spark, texts, list(range(len(texts), 0, -1)))
    rows = find_near_duplicate_groups(docs_df).collect()
    fingerprints = {row.fingerprint for row in rows}
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    assert max(map(len, components.values())) > 5
    for row in rows:
        member_ids = [
            other.doc_id
            for other in rows
            if other.fingerprint in components[row.fingerprint]
        ]
        assert row.component_id == min(member_ids)
    assert len(rows) == len(texts)
    assert collect_by_doc_id(drop_near_duplicates(docs_df), "doc_id") == sorted(
        {row.component_id for row in rows}
    )


@pytest.mark.parametrize("few_repeats", [True, False])
def test_handles_null_and_duplicate_ids_and_preserves_columns(
    spark, monkeypatch, few_repeats
):
    monkeypatch.setattr(simhash, "fits_broadcast", lambda _: few_repeats)
    texts = ["a b c", "a b c", "A B C", "d e f", "g h i", "g h i"]
    docs_df = with_clashes(make_documents(spark, texts, [5, 5, None, 5, None, None]))
    groups_df = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").fillna(-1)
    )
    assert sorted(groups_df.collect()) == [
        (-1, -1),
        (-1, -1),
        (-1, 5),
        (5, 5),
        (5, 5),
        (5, 5),
    ]
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumn("tags", F.create_map(F.lit(1), F.lit(2)))
    )
    assert deduplicated_df.columns == [*docs_df.columns, "tags"]
    expected = [("a b c", 5), ("d e f", 5), ("g h i", None)]
    assert sorted(deduplicated_df.select("text", "doc_id").collect()) == expected


def test_rejects_distance_beyond_key_recall_guarantee(spark):
    with pytest.raises(UsageError):
        build_fingerprint_edges(spark.range(1).toDF("fingerprint"), 4)


def test_key_expansion_runs_on_all_shuffle_partitions(spark, monkeypatch, tmp_path):
    original_key_rows = simhash._key_rows

    def key_rows_spy(batches):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return original_key_rows(batches)

    monkeypatch.setattr(simhash, "_key_rows", key_rows_spy)
    build_fingerprint_edges(
        spark.range(500).selectExpr("xxhash64(id) AS fingerprint").distinct(), 3
    )
    assert len(list(tmp_path.iterdir())) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_unique_documents_are_neither_sorted_nor_aggregated(spark):
    plan = get_plan_text(
        drop_near_duplicates(make_documents(spark, ["a b c", "a b c", "d"]))
    )
    assert "Join" in plan and "Sort" not in plan and "Aggregate" not in plan


def test_audit_rows_match_brute_force(spark, tmp_path):
    def compute_fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 2, 1) if words else 0)
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in starts
        ]
        bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
        return sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(map(str, range(n, n + 300))) for n in range(30)),
    ]
    fingerprints = list(map(compute_fingerprint, texts))
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    result_df = queries.simhash_groups(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(map(fingerprints.index, components[fingerprint])),
        )
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
