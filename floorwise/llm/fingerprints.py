"""Weighted MinHash signatures via consistent weighted sampling, using only Spark SQL functions.

The method is from Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
For each sample, every term draws r and c from Gamma(2, 1) and beta from U(0, 1), seeded by the term
and the sample. A term with weight w scores c * exp(-r * (t - beta + 1)), where t = floor(ln w / r +
beta), and the term with the minimum score is selected. Two texts select the same (term, t) with
probability equal to their generalised Jaccard similarity, sum(min(w)) / sum(max(w)).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.frames import DOC_KEY, doc_key_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of highest-weight terms to score first in each text. Terms that provably cannot score below
# their minimum are pruned, which avoids most of the logarithms without changing any sample.
NUM_TOP_TERMS = 2

# Number of samples aggregated per row, kept small enough for Spark's code generation.
LANES = 64


def weighted_signatures(docs: DataFrame, samples: int = 64) -> DataFrame:
    """Return `doc_id`, the key columns `doc` and `variant`, and the `signature` of each full `text`.

    Terms are lowercased words split on ASCII whitespace, weighted by term frequency. A signature
    has `samples` integers and depends only on the text. Null texts and texts without words all get
    the signature of a single empty term. Rows with the same id and text are deduplicated; the key
    columns distinguish null ids and different texts that share an id. Empty input returns an empty
    DataFrame.
    """
    if samples < 1:
        raise UsageError("a signature holds at least one sample")
    texts_df = docs.select(*doc_key_columns(), "doc_id", "text")
    top_terms = (F.get("terms", i) for i in range(NUM_TOP_TERMS))
    score_threshold = F.least(
        *(
            _sample_score(_sample_seed(term["term"]), term["weight"])
            for term in top_terms
        )
    )
    draws_df = (
        _add_weighted_terms(texts_df)
        .withColumn("sample", F.explode(F.lit(list(range(samples)))))
        .withColumn("to_beat", score_threshold)
        .select(*DOC_KEY, "doc_id", "sample", "to_beat", F.inline_outer("terms"))
        # A generator is evaluated once, whereas a plain column would be inlined into the filter.
        .withColumn("seed", F.explode(F.array(_sample_seed(F.col("term")))))
    )
    seed, weight = F.col("seed"), F.col("weight")
    u1, u2, u3, u4 = (_uniform(seed, i) for i in range(4))
    # Prune using a lower bound: score >= c * exp(-r) / weight, and c > 1 - u3 * u4.
    candidates_df = draws_df.where((1 - u3 * u4) * u1 * u2 < F.col("to_beat") * weight)
    return _compute_signatures(
        candidates_df.withColumn("score", _sample_score(seed, weight)), samples
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching signature samples."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    return F.array_join(F.transform(signature, lambda min_hash: _to_hex(min_hash)), "")


def _compute_signatures(scores_df: DataFrame, samples: int) -> DataFrame:
    """Build each signature by hashing the minimum score of every sample.

    A score is a function of (term, t), so its hash identifies the selected pair. Map-side
    aggregation reduces each text to its minimum scores before any shuffle, and the grouping also
    deduplicates rows.
    """
    num_lanes = min(samples, LANES)
    min_hash_exprs = (
        f"hash(min(score) FILTER (WHERE lane = {lane}))" for lane in range(num_lanes)
    )
    blocks_df = (
        scores_df.selectExpr(
            "*", f"sample DIV {num_lanes} AS block", f"sample % {num_lanes} AS lane"
        )
        .groupBy("doc_id", *DOC_KEY, "block")
        .agg(F.array(*map(F.expr, min_hash_exprs)).alias("signature"))
    )
    if samples == num_lanes:
        return blocks_df.drop("block")
    ordered_hashes = F.flatten(
        F.sort_array(F.collect_list(F.struct("block", "signature")))["signature"]
    )
    return blocks_df.groupBy("doc_id", *DOC_KEY).agg(
        F.slice(ordered_hashes, 1, samples).alias("signature")
    )


def _to_hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))


def _add_weighted_terms(texts_df: DataFrame) -> DataFrame:
    """Add each text's distinct `terms` by descending weight, run-length encoding its sorted hashes."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    run_ends_expr = (
        "filter(sequence(1, size(hashes)), i -> NOT get(hashes, i) <=> hashes[i - 1])"
    )
    term_expr = "struct(end - coalesce(get(ends, run - 1), 0) AS weight, hashes[end - 1] AS term)"
    return (
        texts_df.withColumn("words", words)
        .withColumn("words", F.expr("if(size(words) > 0, words, array(''))"))
        .withColumn(
            "hashes", F.expr("sort_array(transform(words, word -> xxhash64(word)))")
        )
        .withColumn("ends", F.expr(run_ends_expr))
        .withColumn(
            "terms",
            F.expr(f"sort_array(transform(ends, (end, run) -> {term_expr}), false)"),
        )
    )


def _sample_seed(term: Column) -> Column:
    return F.xxhash64(term.bitwiseXOR(F.col("sample")))


def _sample_score(seed: Column, weight: Column) -> Column:
    u1, u2, u3, u4 = (_uniform(seed, i) for i in range(4))
    r = -F.log(u1 * u2)
    c = -F.log(u3 * u4)
    beta = _uniform(F.xxhash64(seed), 0)
    t = F.when(weight == 1, 0).otherwise(F.floor(F.log(weight) / r + beta))
    return c * F.exp(-r * (t - beta + 1))


def _uniform(hash_value: Column, chunk_idx: int) -> Column:
    """Map one of the four 16-bit chunks of a hash to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftright(hash_value, 16 * chunk_idx).bitwiseAND(0xFFFF) + 0.5
    ) * 2.0**-16
