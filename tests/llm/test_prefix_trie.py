"""Test the prefix trie against a reference built from full texts. All turns are synthetic."""

import random

import pytest

from floorwise.llm import prefix_trie as trie_module
from floorwise.llm import queries
from floorwise.llm.hash_monoid import NUM_PRECOMPUTED_POWERS, HashMonoid
from floorwise.llm.prefix_trie import build_prefix_trie
from floorwise.session import temporary_setting
from tests.llm import plain
from tests.llm.corpora import with_clashes

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FORKS_SCHEMA = "conv_id long, base_id long, head long"


def generate_turns(seed: int, num_conversations: int) -> list[tuple]:
    """Generate low-cardinality turns with shared prefixes, ties, nulls and duplicate rows."""
    rng = random.Random(seed)
    texts = ("hi", "hi", "hi", "é🙂", "", None)
    return [
        (conv_id, *map(rng.choice, [(turn, turn, 1, None), ("user", None), texts]))
        for conv_id in rng.sample(range(-50, 1000), num_conversations)
        for turn in range(rng.randint(1, 5))
    ]


def test_forked_conversation_nodes_match_reference(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "BLOCK_TURNS", 3)
    monkeypatch.setattr(queries, "ID_STRETCH", 50)
    turns = generate_turns(1, 120)
    rng = random.Random(2)
    conv_ids = sorted({row[0] for row in turns})
    turns += [(2000, turn, "user", f"turn {turn % 7}") for turn in range(200)]
    turns += [(2001, 0, "user", "x" * 500_000 + suffix) for suffix in "ba"]
    turns += [(2002, 0, "user", "x" * 500_000 + "a"), (None, 0, "user", "nobody's")]
    turns += [(2003, 0, "ab", "c"), (2004, 0, "a", "bc")]
    base_ids = [*conv_ids[:4], 2000, 7777, None]
    forks = {
        conv_id: (rng.choice(base_ids), rng.randrange(7)) for conv_id in conv_ids[:80]
    }
    forks |= {3000: (2000, 10**12), 3001: (2000, 150), 2000: (conv_ids[0], 2)}
    fork_rows = [(conv_id, *fork) for conv_id, fork in forks.items()]
    fork_rows += [
        (3001, 2000, 151),
        (2001, 2000, None),
        (2002, 2000, -1),
        (None, 2000, 1),
    ]
    input_dfs = spark.createDataFrame(turns, TURNS_SCHEMA), spark.createDataFrame(
        fork_rows, FORKS_SCHEMA
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result_df = queries.trie_node_stats(*map(with_clashes, input_dfs))
    assert sorted(result_df.collect()) == plain.build_trie_nodes(turns, forks)


def test_detects_fingerprint_collisions_and_links_nodes_to_turns(spark, caplog):
    turns = [
        (n, turn, "user", f"{turn}: {n // (3 - turn)}")
        for n in range(40)
        for turn in range(3)
    ]
    trie = build_prefix_trie(
        spark.createDataFrame(turns, TURNS_SCHEMA),
        monoid=HashMonoid(lanes=1, prime=251),
    )
    assert "share a fingerprint" in caplog.text
    rows = (
        trie.nodes.join(trie.turns, "turn_ref", "left")
        .drop("node", "turn_ref")
        .collect()
    )
    assert sorted(row[:7] for row in rows) == [
        row[:7] for row in plain.build_trie_nodes(turns, {})
    ]
    expected_texts = {(conv_id, turn + 1): text for conv_id, turn, _, text in turns}
    assert all(row.text == expected_texts.get((row.conv_id, row.depth)) for row in rows)


def test_empty_input_returns_no_nodes(spark):
    input_dfs = spark.createDataFrame([], TURNS_SCHEMA), spark.createDataFrame(
        [], FORKS_SCHEMA
    )
    assert queries.trie_node_stats(*input_dfs).collect() == []


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ("ab_c", "a_bc", True),
        ("rest", "bc", True),
        ("ab", "ba", False),
        ("only_a", "a", True),
    ],
)
def test_product_is_associative_noncommutative_and_invertible(
    spark, left, right, equal
):
    monoid = HashMonoid()
    expressions = {name: monoid.of_turn(f"'{name}'", "id") for name in "abc"} | {
        "none": monoid.identity
    }
    expressions |= {name: monoid.product(*name) for name in ("ab", "ba", "bc")}
    expressions |= {name: monoid.product(*name.split("_")) for name in ("ab_c", "a_bc")}
    expressions |= {
        "rest": monoid.suffix("ab_c", "a"),
        "only_a": monoid.product("none", "a"),
    }
    df = spark.range(1)
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"{expression} AS {name}")
    row = df.first()
    assert (row[left] == row[right]) == equal


def test_precomputed_and_computed_powers_match_modular_exponentiation(spark):
    monoid = HashMonoid(lanes=1)
    lengths = [*range(2 * NUM_PRECOMPUTED_POWERS), 10**12]
    operands_df = spark.createDataFrame(
        [(length,) for length in lengths], "turns long"
    ).selectExpr(
        "struct(turns, 0L AS chars, array(0L) AS sums) AS head",
        "struct(0L AS turns, 0L AS chars, array(1L) AS sums) AS one",
    )
    products = operands_df.selectExpr(monoid.product("head", "one")).collect()
    powers = {product.turns: product.sums[0] for (product,) in products}
    assert powers == {
        length: pow(powers[1], length, monoid.prime) for length in lengths
    }
