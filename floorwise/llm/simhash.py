"""Near-duplicate detection with SimHash (Charikar 2002) and Golay-code fuzzy keys.

Fingerprints are deduplicated first and then grouped by fuzzy key (see `golay`). Within each group
the Hamming distance is verified and only a spanning forest of the edges is emitted, so the row count
is linear in the size of a near-duplicate group. No pair within the maximum distance is missed.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from floorwise.llm.frames import (
    DOC_KEY,
    find_hot_keys,
    doc_key_columns,
    to_keyed_rows,
    map_groups,
    get_shuffle_partitions,
    staged,
    make_text_udf,
)
from floorwise.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from floorwise.llm.texts import TextBuffer
from floorwise.operators.components import find_component_roots
from floorwise.operators.lookup import fits_broadcast, salted_join

SEED = 42
COMPARISON_BATCH_SIZE = 1 << 20

# Long texts are split into words in chunks of about this many bytes.
SHINGLED_BYTES = 256 << 10
WHITESPACE_PATTERN = re.compile(rb"\s")


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, output: str = "fingerprint"
) -> DataFrame:
    """Add the SimHash of each full `text` as the long column `output`, replacing any existing one.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text with fewer than `shingle_words` words forms a
    single shingle; a null text or one without words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise UsageError("a shingle holds at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_compute_simhashes, shingle_words), "long"
    )
    return docs.withColumn(output, simhash_udf("text"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Texts without words are treated like any others. Rows
    with null or duplicate ids are grouped by their own texts; a group in which all ids are null has
    a null `component_id`.
    """
    members = _fingerprint_docs(docs, shingle_words)
    distinct = members.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    with_roots = staged(_add_component_roots(distinct, max_distance))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = salted_join(
        with_roots.drop("doc_id"), component_ids, ["root"], F.col("fingerprint")
    )
    return salted_join(members, labeled, ["fingerprint"], F.struct(*DOC_KEY)).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids last. Ties are broken by text hash and then
    by the other columns serialized as JSON. Empty input produces empty output.

    The keys to keep are selected on narrow rows. Texts are shuffled once, to join with those keys,
    and are never sorted.
    """
    min_doc_key = F.min("first").alias("first")
    members = _fingerprint_docs(docs, shingle_words).withColumn(
        "first", F.struct(*DOC_KEY)
    )
    with_roots = _add_component_roots(
        members.groupBy("fingerprint").agg(min_doc_key), max_distance
    )
    keys_to_keep = staged(with_roots.groupBy("root").agg(min_doc_key).select("first.*"))
    rows = _deduplicate_by_key(to_keyed_rows(docs), members)
    return rows.join(keys_to_keep.hint("shuffle_hash"), DOC_KEY, "left_semi").select(
        "row.*"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Build edges (`left`, `right`) that span each connected component of distinct `fingerprint`s.

    A hot key with more than `tile_size` members is split into tiles, and each pair of tiles is
    compared as a separate group. This reduces skew and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise UsageError(
            f"the keys find fingerprints at most {MAX_DISTANCE} bits apart"
        )
    # Each row expands to about 40 rows, which Spark cannot anticipate when it sizes partitions.
    # Requesting the existing partitioning would make Spark skip the repartition and coalesce.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    repartitioned = fingerprints.repartition(num_partitions, F.xxhash64("fingerprint"))
    schema = "key long, fingerprint long, home boolean"
    keys = repartitioned.select("fingerprint").mapInArrow(_key_rows, schema)
    groups = (
        keys.join(F.broadcast(find_hot_keys(keys, "key", tile_size)), "key", "left")
        .withColumn("tiles", F.expr(f"int(coalesce(ceil(members / {tile_size}), 1))"))
        .withColumn("own", F.expr("int(pmod(xxhash64(fingerprint), tiles))"))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .selectExpr(
            "if(tiles = 1, key, xxhash64(key, least(own, other), greatest(own, other))) AS key",
            "fingerprint",
            "home",
        )
    )
    kernel = partial(_find_spanning_edges, max_distance)
    return map_groups(groups, "key", kernel, "left long, right long")


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select("doc_id", *doc_key_columns(), "text")
    return staged(with_simhash(keyed_docs, shingle_words).drop("text"))


def _deduplicate_by_key(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate `to_keyed_rows` output by id and text, so duplicates cannot skew a later shuffle."""

    def deduplicate(df: DataFrame) -> DataFrame:
        tiebreaker = F.to_json(F.col("row").withField("text", F.isnull("row.text")))
        return df.groupBy(*DOC_KEY).agg(F.min_by("row", tiebreaker).alias("row"))

    duplicate_keys = staged(
        members.groupBy(*DOC_KEY).count().where("count > 1").select(*DOC_KEY)
    )
    if duplicate_keys.isEmpty():
        return rows
    if not fits_broadcast(duplicate_keys):
        return deduplicate(rows)
    unique_rows, duplicate_rows = (
        rows.join(F.broadcast(duplicate_keys), DOC_KEY, how) for how in ("anti", "semi")
    )
    return unique_rows.unionByName(deduplicate(duplicate_rows))


def _add_component_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in the component, to rows with distinct fingerprints."""
    edges = build_fingerprint_edges(distinct, max_distance)
    roots = find_component_roots(edges, [], "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhashes(shingle_words: int, texts: TextBuffer) -> pa.Array:
    lowercased = texts.data.tobytes().lower()
    bits = np.zeros((len(texts), 64), bool)
    for row, (start, length) in enumerate(
        zip(texts.offsets.tolist(), texts.lengths.tolist())
    ):
        bit_counts = num_shingles = 0
        for shingles in _iter_shingles(
            lowercased[start : start + length], shingle_words
        ):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint32)
            )
            num_shingles += len(hashes)
        bits[row] = bit_counts > num_shingles // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text in chunks, carrying each chunk's last words over to the next."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = WHITESPACE_PATTERN.search(text, start + SHINGLED_BYTES)
        end = boundary.end() if boundary else len(text)
        words, start = words + text[start:end].split(), end
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            compute_fuzzy_keys(batch["fingerprint"].to_numpy())._asdict()
        )


def _find_spanning_edges(max_distance: int, groups: pa.RecordBatch) -> pa.RecordBatch:
    """Compare each `home` row with its group and link each node to the smallest in its component."""
    fingerprints = groups["fingerprint"].to_numpy()
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    starts, sizes = find_equal_runs(groups["key"].to_numpy())
    group_idx = lengths_to_parent_indices(sizes)
    home_rows = np.flatnonzero(
        groups["home"].to_numpy(zero_copy_only=False) & (sizes[group_idx] > 1)
    )
    roots = np.arange(len(nodes))
    batch_starts, _ = find_equal_runs(
        lengths_to_offsets(sizes[group_idx[home_rows]])[:-1] // COMPARISON_BATCH_SIZE
    )
    for probe_rows in np.split(home_rows, batch_starts[1:]):
        left = np.repeat(probe_rows, sizes[group_idx[probe_rows]])
        right = ranges(starts[group_idx[probe_rows]], sizes[group_idx[probe_rows]])
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        is_match = np.bitwise_count(diff_bits) <= max_distance
        roots = _union_components(
            roots, node_idx[left[is_match]], node_idx[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"left": nodes[non_roots], "right": nodes[roots[non_roots]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find forest `roots` and return each node's smallest connected node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
