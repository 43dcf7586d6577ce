"""Small synthetic corpora for testing the text operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00\x01 nul \x00",
    "naïve Ünï 日本語のテキスト 🙂🙂 é  no-break wide\x85next",
    "1234 5678 ... !!!",
]

# Column names used by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row start anchor runs marks firsts key fingerprint root first salt words terms "
    "sample score language contamination secrets deduplicated token_ids part turns segments a.b"
).split()

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`; IDs default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def write_corpus(folder, docs: list[tuple], items: list[tuple]) -> str:
    for name, rows, schema in (
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("benchmark", items, BENCHMARK_SCHEMA),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("extra", len(rows)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def with_clashes(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(frame: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by `doc_id`."""
    return [row[column] for row in sorted(frame.collect(), key=lambda row: row.doc_id)]


def generate_overlapping_texts(
    seed: int, count: int, vocabulary: int = 30, longest: int = 120
) -> list[str]:
    """Generate texts of random words, inserting spans copied from the same or earlier texts."""
    rng = random.Random(seed)
    words = [f"{'wé'[n % 2]}{n}" for n in range(vocabulary)]
    texts: list[list[str]] = []
    for _ in range(count):
        text = rng.choices(words, k=rng.randrange(longest))
        for _ in range(rng.randrange(3)):
            source = rng.choice([*texts, text])
            start = rng.randint(0, len(source))
            insert_pos = rng.randint(0, len(text))
            text[insert_pos:insert_pos] = source[start : start + rng.randrange(longest)]
        texts.append(text)
    return [" ".join(text) for text in texts]


def find_maximal_runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))
