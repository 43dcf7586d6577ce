"""Test unigram token counts against the tokenizers library."""

import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from floorwise.errors import UsageError
from floorwise.llm.queries import (
    BPE_FILE,
    PIECES_FILE,
    get_tokenizer_path,
    unigram_token_counts,
)
from floorwise.llm.token_counts import UnigramVocabulary, count_tokens, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_clashes,
    write_corpus,
)


def make_unigram_tokenizer(pieces, byte_fallback: bool) -> Tokenizer:
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def reference_token_counts(tokenizer: Tokenizer, texts) -> list[int]:
    return [
        len(encoded)
        for encoded in tokenizer.encode_batch_fast([text or "" for text in texts])
    ]


def test_counts_match_reference_with_real_vocabulary(spark, data_dir, tmp_path):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECES_FILE))
    )
    pieces = [
        (model.id_to_piece(n), model.get_score(n))
        for n in range(model.get_piece_size())
    ]
    sample_docs = spark.read.parquet(
        str(data_dir / "sf0.001" / "documents.parquet")
    ).collect()
    texts = [
        *EDGE_CASE_TEXTS,
        "<0x41> <s>▁▁x ▁",
        "ab語" * 100_000,
        "long text " * 450_000,
    ]
    texts += [row.text for row in sample_docs]
    token_counts = reference_token_counts(make_unigram_tokenizer(pieces, True), texts)
    byte_counts = (len((text or "").encode()) for text in texts)
    result_df = unigram_token_counts(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert sorted(result_df.collect()) == list(
        zip(range(len(texts)), token_counts, byte_counts)
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_handles_score_ties_and_unknown_characters(spark, tmp_path, byte_fallback):
    rng = random.Random(3)
    tokens = {
        "".join(rng.choices("▁abcé", k=rng.randint(1, 4))) for _ in range(150)
    } - {"c"}
    # Scores are proportional to length, so most segmentations of a word tie.
    pieces = [
        ("<unk>", 0.0),
        *((token, -float(len(token))) for token in sorted(tokens)),
    ]
    pieces += [(f"<0x{value:02X}>", -9.0) for value in range(256) if byte_fallback]
    tokenizer = make_unigram_tokenizer(pieces, byte_fallback)
    tokenizer.save(str(tmp_path / "unigram.json"))
    fragments = [*"aaabbbccé  ▁z語🙂\n", "<unk>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    counts_df = count_tokens(
        make_documents(spark, texts), load_vocabulary(tmp_path / "unigram.json")
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        tokenizer, texts
    )


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    vocabulary = UnigramVocabulary(
        [("<unk>", 0), ("▁", -1), ("a", -1), ("▁a", -2)], 0, False
    )
    docs_df = with_clashes(make_documents(spark, ["a aa", "a aa"], [None, None]))
    counts_df = count_tokens(docs_df, vocabulary, output="score")
    assert counts_df.columns == docs_df.columns
    assert [row.score for row in counts_df.collect()] == [3, 3]
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_tokenizer_without_scores():
    with pytest.raises(UsageError):
        load_vocabulary(get_tokenizer_path(BPE_FILE))
