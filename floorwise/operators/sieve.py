"""Bloom filter pre-filtering, so that only the few rows that need a shuffle are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns

# Bloom filter size in 64-bit words. The false positive rate is about 1% at a million keys.
WORDS = 1 << 18


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `is_caught` to `rows`: true for every `key` in `keys_df` and for a few false positives.

    Only a Bloom filter of at most `WORDS` rows is broadcast, regardless of the size of `keys_df`.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"({key_hash} & {WORDS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = keys_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    # Filtering on this makes it an inner join, so an empty Bloom filter skips the scan of `rows`.
    might_contain = f"_bits IS NOT NULL AND (~_bits & ({bitmask})) = 0"
    return probed.select(*rows.columns, *aliased_columns(is_caught=might_contain))


def split_duplicates(rows: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate `rows` into two DataFrames, with each row's occurrence count in `copies`.

    The first holds rows whose integer `id_column` is unique, and is not shuffled. The remaining rows
    are deduplicated on all columns. `rows` is read for its ids and again for each result, but if no
    id is duplicated, adaptive execution finds the Bloom filter empty and skips the second.
    """
    flagged = with_bloom_filter_flag(
        rows, _find_duplicate_id_candidates(rows, id_column), [id_column]
    )
    is_candidate = F.col("is_caught")
    return (
        flagged.where(~is_candidate).select(
            *rows.columns, *aliased_columns(copies="1L")
        ),
        flagged.where(is_candidate)
        .groupBy(*rows.columns)
        .agg(*aliased_columns(copies="count(*)")),
    )


def _find_duplicate_id_candidates(rows: DataFrame, id_column: str) -> DataFrame:
    """Return all duplicate ids, plus any ids sharing a block with one that occurs more than twice.

    Ids are shuffled as bitmaps, one per block of 64. If the ids that occur an even number of times
    account for all of a block's extra rows, no other id in the block is duplicated. A null id has no
    bit and always counts as a duplicate.
    """
    id_bit = f"shiftleft(1L, int({id_column} & 63))"
    block_aggregates = aliased_columns(
        size="count(*)",
        seen=f"bit_or({id_bit})",
        even=f"bit_or({id_bit}) ^ bit_xor({id_bit})",
    )
    candidate_mask = "if(size = bit_count(seen) + bit_count(even), even, seen)"
    return (
        rows.groupBy(*aliased_columns(block=f"shiftright(bigint({id_column}), 6)"))
        .agg(*block_aggregates)
        .where("block IS NULL OR size > bit_count(seen)")
        .withColumn("place", F.expr("explode(sequence(0, 63))"))
        .where(f"block IS NULL OR bit_get({candidate_mask}, place) = 1")
        .selectExpr(f"shiftleft(block, 6) + place AS {id_column}")
    )
