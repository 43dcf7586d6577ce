"""Find and redact credentials using a single automaton for all rules.

The combined automaton scans each byte once, in reverse, to find where a match of any rule starts.
A rule's own automaton then scans forward from only those few positions to find the match's end.
Adding rules enlarges the transition table but does not slow down the scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import Spans, to_list_array, records
from floorwise.llm.automata import Automaton, compile_anchored, compile_start_finder
from floorwise.llm.frames import make_text_udf
from floorwise.llm.texts import END_BYTE, TextBuffer

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, secret_start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches the prefix pattern `lead` greedily, followed by `secret`.

    Matches of one rule are leftmost-longest and non-overlapping. A match whose secret is shorter
    than `min_length` characters is not reported, but still consumes its text.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("bearer", r"[\w.~+/=-]+", min_length=20, lead=r"Bearer +"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*"
        r"(\r?\n-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, output: str = "secrets"
) -> DataFrame:
    """Scan each `text` in full and add the findings as `output`, replacing any column of that name.

    A finding has its rule's `kind` and three code point offsets: the `start` of the match, the
    `secret_start` after its prefix, and the exclusive `end`. Findings are sorted by start and then
    by rule order; findings of different rules may overlap. Null and empty texts have no findings.
    Rows are processed independently, without a shuffle. Empty input produces empty output.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, _build_scanner(tuple(rules)).findings, FINDINGS_SCHEMA
    )
    return docs.withColumn(output, scan_udf("text"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text`, or each span of overlapping secrets, with `placeholder`.

    Prefixes such as `password=` are preserved. Null texts and texts without secrets are unchanged.
    """
    kernel = partial(_build_scanner(tuple(rules)).redacted, placeholder.encode())
    redact_udf = make_text_udf(docs.sparkSession, kernel, "string")
    return docs.withColumn("text", F.when(F.isnotnull("text"), redact_udf("text")))


@dataclass(frozen=True)
class _Scanner:
    rules: tuple[Rule, ...]
    starts: Automaton
    leads: list[Automaton]
    wholes: list[Automaton]

    def findings(self, texts: TextBuffer) -> pa.ListArray:
        start, rule_idx, secret_start, end = self._matches(texts)
        offsets = texts.code_points(np.r_[start, secret_start, end]).reshape(3, -1)
        kind = pa.array([rule.kind for rule in self.rules], pa.string()).take(rule_idx)
        matches = records(
            kind=kind, start=offsets[0], secret_start=offsets[1], end=offsets[2]
        )
        return to_list_array(matches, texts.owner(start), len(texts))

    def redacted(self, placeholder: bytes, texts: TextBuffer) -> pa.Array:
        _, _, start, end = self._matches(texts)
        secret_spans = Spans(np.zeros_like(start), start, end).merged()
        data = texts.data[:-1].tobytes()
        clean_slices = map(
            slice, [0, *secret_spans.end.tolist()], [*secret_spans.start.tolist(), None]
        )
        redacted_data = placeholder.join(
            data[clean_slice] for clean_slice in clean_slices
        )
        return pa.array(redacted_data.split(bytes([END_BYTE])), pa.string())

    def _matches(self, texts: TextBuffer) -> np.ndarray:
        """Return each match's start, rule index, secret start and end, using buffer byte offsets."""
        states = self.starts.states(texts.data[::-1])
        hits = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))[::-1]
        offsets = len(states) - 1 - hits
        accepted = self.starts.accepts[states[hits]]
        data = texts.data.tobytes()
        matches = [
            match
            for rule_idx in range(len(self.rules))
            for match in self._rule_matches(
                rule_idx, data, offsets[accepted[:, rule_idx]].tolist()
            )
        ]
        return np.array(sorted(matches), np.int64).reshape(-1, 4).T

    def _rule_matches(
        self, rule_idx: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple]:
        end = 0
        for start in starts:
            if start >= end:
                end = self.wholes[rule_idx].longest_match(data, start)
                secret_start = self.leads[rule_idx].longest_match(data, start)
                secret = data[secret_start:end].decode(errors="replace")
                if len(secret) >= self.rules[rule_idx].min_length:
                    yield start, rule_idx, secret_start, end


@cache
def _build_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
    start_finder = compile_start_finder(patterns)
    if start_finder.accepts[start_finder.start].any():
        raise UsageError("a rule must not match the empty text")
    prefix_automata = [compile_anchored(rule.lead) for rule in rules]
    return _Scanner(
        rules,
        start_finder,
        prefix_automata,
        [compile_anchored(pattern) for pattern in patterns],
    )
