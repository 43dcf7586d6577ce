"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its output
is checkpointed to Parquet, so losing an executor only reruns tasks of the current stage. All stages
process texts in full, pass other columns through and return empty output for empty input. Stages
that operate on characters rather than bytes replace invalid UTF-8 with U+FFFD.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.llm import bpe
from floorwise.llm.bpe_vocabulary import load_vocabulary
from floorwise.llm.decontamination import drop_contaminated
from floorwise.llm.frames import staged
from floorwise.llm.language import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from floorwise.llm.queries import BPE_FILE, read_table, get_tokenizer_path
from floorwise.llm.secret_scan import redact_secrets
from floorwise.llm.simhash import drop_near_duplicates
from floorwise.session import build_session

log = logging.getLogger(__name__)

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose language cannot be identified, and fill null `lang` values.

    Null texts and texts without letters are dropped. Rows are evaluated independently. If no
    `model` is given, one is trained on the labelled documents. If there are none, or the `lang`
    column is missing, a warning is logged and every text that contains a letter is kept.
    """
    docs = _sanitize_utf8(
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    model = model or fit_language_model(docs)
    if not model.languages:
        log.warning(
            "no document has a language label, so only texts without letters are dropped"
        )
        return docs.withColumn("lang", docs.lang.cast("string")).where(
            docs.text.rlike(r"\p{L}")
        )
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    lang = F.col("language.lang")
    score = F.col("language.score")
    return (
        identify_languages(nested_df, model)
        .where((lang != UNDETERMINED) & (score >= MIN_LANGUAGE_SCORE))
        .select(
            F.col("row").withField("lang", F.coalesce("row.lang", lang)).alias("row")
        )
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers.

    Null and empty texts are kept. Rows are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    return redact_secrets(_sanitize_utf8(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, keeping all rows. Null texts have no tokens.

    `round_trip` indicates whether the ids decode back to the original text. Existing columns with
    these three names are overwritten.
    """
    vocabulary = load_vocabulary(get_tokenizer_path(BPE_FILE))
    encoded_df = bpe.round_trip(_sanitize_utf8(docs), vocabulary, output="round_trip")
    return encoded_df.withColumns(
        {
            "token_ids": F.col("round_trip.token_ids"),
            "n_tokens": F.size("round_trip.token_ids").cast("long"),
            "round_trip": F.col("round_trip.text") == F.coalesce("text", F.lit("")),
        }
    ).drop("text")


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.make_valid_utf8("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
