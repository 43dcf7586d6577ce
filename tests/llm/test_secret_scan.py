"""The combined automaton against Python's regular expressions. All credentials are made up."""

import random
import re

import numpy as np
import pytest

from floorwise.errors import UsageError
from floorwise.llm import queries
from floorwise.llm.automata import compile_anchored, compile_start_finder
from floorwise.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_clashes,
    write_corpus,
)
from tests.llm.plain import sha256

FRAGMENTS = [
    *"password PassWd secret TOKEN token= api_key apikey: = : \" '".split(),
    *"abc abcdef x_y.z é 🙂 ſecret AKIA ABCDEFGH 01234567 0123456789ab deadbeefdead".split(),
    *"ghp_ xoxb- sk_live_ eyJa .eyJb. Bearer".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "Z" * 30,
        "-----BEGIN PRIVATE KEY-----",
        "\n-----END PRIVATE KEY-----",
    ],
]


def brute_force_scan(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, (rule.kind, match.start(), *match.span("secret")))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?a)(?:{rule.lead})(?P<secret>{rule.secret})", text or ""
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [finding for _, _, finding in sorted(matches)]


def test_findings_match_per_rule_regex_scan(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)),
        "eyJhbGci.eyJzdWIiOiJ4In0.c2lnbmF0dXJl",
        "token" + " " * 3000 + "=" + " " * 3000 + "f" * 3000,
        "é long text " * 400_000 + "password: hunter22",
        "password",
        "=abcdefgh",
    ]
    actual = collect_by_doc_id(find_secrets(make_documents(spark, texts)), "secrets")
    assert actual == [brute_force_scan(text) for text in texts]
    assert {finding.kind for row in actual for finding in row} == {
        rule.kind for rule in RULES
    }


def test_match_below_min_length_still_consumes_input(spark):
    docs_df = make_documents(spark, ["token=token = abcdefg", "é Token = 'abcdefg'"])
    assert collect_by_doc_id(find_secrets(docs_df), "secrets") == [
        [],
        [("assign", 2, 11, 18)],
    ]


def test_redaction_preserves_prefixes_and_surrounding_text(spark):
    texts = [
        f"é secret={'a' * 30}! AKIA{'B' * 16}",
        "f" * 24,
        "f" * 24,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashes(make_documents(spark, texts))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        "é secret=[REDACTED]! [REDACTED]",
        "[REDACTED]",
        "[REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_doc_id(redacted_df, "text") == expected
    assert not any(collect_by_doc_id(find_secrets(redacted_df), "secrets"))


def test_automata_are_minimal():
    # The textbook DFA for this pattern has four states; the fifth is the dead state.
    assert len(compile_anchored("(a|b)*abb").transitions) == 5
    assert (
        len(compile_anchored("(aa*|a+a?)(b|b)").transitions)
        == len(compile_anchored("a+b").transitions)
        == 4
    )


def test_speculative_lanes_match_sequential_scan_despite_mispredictions():
    automaton = compile_start_finder(["c(aa|b)*c"])
    rng = np.random.default_rng(0)
    data = rng.choice(np.frombuffer(b"abc", np.uint8), 20_000, p=[0.998, 0.001, 0.001])
    state, expected = automaton.start, []
    for value in data:
        expected.append(state := automaton.transitions[state, value])
    assert automaton.states(data).tolist() == expected


@pytest.mark.parametrize("pattern", [r"(a)\1", r"\bkey", "a*", "a+?"])
def test_rejects_unsupported_rules(spark, pattern):
    with pytest.raises(UsageError):
        find_secrets(make_documents(spark, []), [Rule("own", pattern)])


def test_audit_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    kinds = ("assign", "access", "hex")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, _, end in brute_force_scan(text)
        ]
        counts = (sum(span.startswith(kind) for span in spans) for kind in kinds)
        base_spans = ",".join(span for span in spans if span.startswith(kinds))
        expected.append((doc_id, *counts, sha256(base_spans), ",".join(spans)))
    result_df = queries.secret_findings(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert sorted(result_df.collect()) == expected
