"""Test the corpus pipeline end to end, and each stage in isolation on edge-case rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floorwise.llm.language import fit_language_model
from floorwise.llm.queries import read_table
from tests.llm.corpora import make_documents, write_corpus

# Ends with a benchmark item and a fake password.
LONG_TEXT = "green river " * 300_000 + "quiz time password=hunter22"
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", 0),
    (3, "the green house", "en", 15),
    (3, "the green house", "en", 15),
    (None, "a river under stone", None, None),
    (5, LONG_TEXT, "en", None),
    (6, "the bread ", "en", None),
]
ALL_IDS = [row[0] for row in EDGE_CASE_ROWS]
EXPECTED_IDS = {
    "language_id": [3, 3, None, 5, 6],
    "simhash_near_dedup": [1, 3, None, 5, 6],
    "benchmark_decontamination": [1, 2, 3, 3, None, 6],
    "secret_scan": ALL_IDS,
    "bpe_encoding": ALL_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_ROWS, [(1, "Quiz time")])
    # Deliberately corrupt one text with invalid UTF-8 bytes.
    corrupted_text = F.expr(
        "if(doc_id = 6, string(concat(binary(text), X'FFC3')), text)"
    )
    docs_df = read_table(spark, corpus_dir, "documents").withColumn(
        "text", corrupted_text
    )
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_IDS[name])
    if name == "bpe_encoding":
        assert all(
            row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
    if name == "secret_scan":
        assert [row.text[-10:] for row in rows if row.doc_id == 5] == ["[REDACTED]"]


def test_keeps_unlabelled_texts_unless_supplied_model_rejects_them(spark, caplog):
    unlabelled_df = make_documents(spark, ["the house", "дом", "12", None])
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "")
    assert sorted(filtered_df.collect()) == [(0, "the house", None), (1, "дом", None)]
    assert "no document has a language label" in caplog.text
    model = fit_language_model(
        make_documents(spark, ["the green house"]).withColumn("lang", F.lit("en"))
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, "", model)
    assert filtered_df.collect() == [(0, "the house", "en")]


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    rng = random.Random(1)
    vocabulary = (
        "the of and house river green walks under light stone bread seven".split()
    )
    text_a, text_b, text_c, text_d, benchmark_text = (
        " ".join(rng.choices(vocabulary, k=400)) for _ in range(5)
    )
    docs = [
        (1, text_a, "en"),
        (1, text_a, "en"),
        (2, text_a.upper(), "en"),
        (3, f"{text_a} stone", "en"),
        (4, f"{text_b} {benchmark_text[:200]}", "en"),
        # The password is fake.
        (5, f"{text_c} password=hunter22", None),
        (None, text_d, "en"),
        (6, "das haus am fluss ist grün", "de"),
        (7, "12 34", "en"),
        (8, "", "en"),
        (9, None, None),
        (10, "дом у реки " * 200, None),
    ]
    corpus_dir = write_corpus(tmp_path, docs, [(1, benchmark_text), (None, None)])
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    redacted_text = f"{text_c} password=[REDACTED]"
    assert {row.doc_id: (row.lang, library.decode(row.token_ids)) for row in rows} == {
        1: ("en", text_a),
        5: ("en", redacted_text),
        None: ("en", text_d),
        6: ("de", "das haus am fluss ist grün"),
    }
    assert len(rows) == 4 and all(row.round_trip and row.row == "extra" for row in rows)
    assert [row.n_chars for row in rows if row.doc_id == 5] == [len(redacted_text)]
