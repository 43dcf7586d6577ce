"""Test the queries and the pipeline end to end on directories of Parquet tables."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from floorwise.llm import queries
from floorwise.llm.chat import format_conversations
from floorwise.llm.fingerprints import weighted_signatures
from floorwise.statements import load_statement
from tests.llm.corpora import write_corpus
from tests.llm.plain import train_language_identifier, sha256

QUERIES = [
    queries.bpe_round_trip,
    queries.unigram_token_counts,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.language_id,
    queries.simhash_groups,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.packed_pieces,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(compiling_spark, sample, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    expected = connection.sql(load_statement(query.__name__))
    result_df = query(compiling_spark, sample)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_round_trip_digests(compiling_spark, sample, library):
    expected = []
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        serialized_ids = ",".join(map(str, token_ids))
        expected.append(
            (doc["doc_id"], len(token_ids), sha256(serialized_ids), sha256(doc["text"]))
        )
    assert sorted(queries.bpe_round_trip(compiling_spark, sample).collect()) == sorted(
        expected
    )


def test_language_id_accuracy_on_held_out_documents(compiling_spark, sample):
    labels_df = queries.read_table(compiling_spark, sample, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.language_id(compiling_spark, sample)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert 150 < len(is_correct) < 250 and sum(is_correct) / len(is_correct) > 0.97


def test_language_id_matches_reference_trained_without_held_out_documents(
    spark, sample, tmp_path
):
    sample_docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()[:40]
    docs = [
        *((doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_docs),
        (-1, "12", None),
    ]
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in docs
    }
    identify = train_language_identifier(
        [doc[1:] for doc in docs if doc[2] and not held_out[doc[0]]]
    )
    result_df = queries.language_id(spark, write_corpus(tmp_path, docs, []))
    expected = sorted(
        (doc_id, held_out[doc_id], *identify(text)) for doc_id, text, _ in docs
    )
    assert sorted(map(tuple, result_df.collect())) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_secret_counts_and_digest(spark, tmp_path):
    # The credentials are fake.
    text = f"é token={'a' * 24} ghp_{'X' * 36}"
    (row,) = queries.secret_findings(
        spark, write_corpus(tmp_path, [(1, text)], [])
    ).collect()
    base_spans = "assign:2:32,hex:8:32"
    assert row == (1, 1, 0, 1, sha256(base_spans), f"{base_spans},github:33:73")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], [])).collect() == []


@pytest.mark.parametrize(
    "operator, table",
    [(format_conversations, "conversations"), (weighted_signatures, "documents")],
)
def test_native_operators_use_no_python_udfs(spark, sample, capsys, operator, table):
    df = queries.read_table(spark, sample, table)
    operator(df).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    assert operator(df.limit(0)).collect() == []
