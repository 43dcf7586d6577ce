"""Naive pure-Python reference implementations of the operators, used to verify results."""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import regex


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def build_trie_nodes(
    turns: list[tuple], forks: dict[int, tuple[int, int]]
) -> list[tuple]:
    """Return an audit row per trie node; `forks` maps a conversation to (base ID, prefix length)."""
    rows_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            rows_by_conv[conv_id].append(
                (-math.inf if turn is None else turn, role or "", text or "")
            )
    messages = {
        conv_id: [row[1:] for row in sorted(rows)]
        for conv_id, rows in rows_by_conv.items()
    }
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted({*messages, *forks}):
        base_id, prefix_len = forks.get(conv_id, (None, 0))
        path = (
            *messages.get(base_id, [])[:prefix_len],
            *messages.get(conv_id, [])[prefix_len:],
        )
        terminal_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return sorted(
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            sha256(",".join(map(str, terminal_ids[node]))),
        )
        for node, ids in members.items()
    )


def train_language_identifier(
    labeled_texts: list[tuple[str, str]],
) -> Callable[[str], tuple[str, float]]:
    """Train on (text, language) pairs and return a function mapping text to (language, score)."""

    def split_words(text: str) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}]+", text.lower())

    def extract_features(word: str, ngram_size: int) -> list[str]:
        padded = f" {word} " if ngram_size > 1 else word
        return (
            [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
            if ngram_size
            else [word]
        )

    counts = defaultdict(Counter)
    for text, lang in set(labeled_texts):
        counts[lang, 0].update(split_words(text))
    languages = sorted(lang for lang, _ in counts)
    for lang in languages:
        for word, count in counts[lang, 0].items():
            for ngram_size in range(1, 6):
                for feature in extract_features(word, ngram_size):
                    counts[lang, ngram_size][feature] += count
    totals = {key: counter.total() for key, counter in counts.items()}

    def score_feature(lang: str, ngram_size: int, feature: str) -> float:
        count = counts[lang, ngram_size][feature]
        return math.log(count / totals[lang, ngram_size] / 1e-7) if count else 0

    @cache
    def score_word(word: str) -> list[float]:
        for ngram_size in (0, 5, 4, 3, 2, 1):
            scores = [
                [score_feature(lang, ngram_size, feature) for lang in languages]
                for feature in extract_features(word, ngram_size)
            ]
            if known_scores := list(filter(any, scores)):
                return [
                    sum(column) / len(known_scores) for column in zip(*known_scores)
                ]
        return [0] * len(languages)

    def identify_language(text: str | None) -> tuple[str, float]:
        if not regex.search(r"\p{L}", text or ""):
            return "und", 0
        word_scores = [score_word(word) for word in split_words(text)]
        logits = [
            sum(column) / math.sqrt(len(word_scores)) for column in zip(*word_scores)
        ]
        top_probability = 1 / sum(math.exp(logit - max(logits)) for logit in logits)
        return languages[logits.index(max(logits))], top_probability * sum(
            map(any, word_scores)
        ) / len(word_scores)

    return identify_language
