"""Joins between large fact tables and lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.functions import quoted
from floorwise.session import materialize

MIN_SALTS = 16

# Spark's optimization time can grow exponentially with the number of columns a join key derives from.
SALTED_COLUMNS = 3

# A lookup is broadcast if its source files total at most `BROADCAST_BYTES`, or if its measured
# row count and size serialized as text are both within the limits below.
BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_ROWS = 400_000
BROADCAST_TEXT_BYTES = 128 * 1024 * 1024
SIZE_AGGREGATES = {
    "count": "count(*)",
    "text_bytes": "coalesce(sum(octet_length(to_json(struct(*)))), 0)",
}

# Maximum number of keys to push down to storage as an IN filter.
LISTED_KEYS = 1_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table, its join key, and whether it is small enough to broadcast.

    A small lookup is broadcast, so the facts are not shuffled. Otherwise both sides are shuffled
    on the key and a salt, which spreads a hot key over many tasks. The salt also keeps later steps
    from inheriting a partitioning by the unsalted key, which would put a whole calculation into one
    task and stop adaptive execution from splitting the join further.
    """

    rows: DataFrame
    key: tuple[str, ...]
    is_small: bool
    key_filter: Column | None = None

    @classmethod
    def measured(cls, rows: DataFrame, key: tuple[str, ...]) -> "Lookup":
        """Build a lookup by materializing and measuring `rows`, when no source table bounds its size."""
        rows = materialize(rows)
        return cls(rows, key, fits_broadcast(rows))

    def materialized(self) -> "Lookup":
        """Return a materialized copy of the lookup, so that every use sees the same rows."""
        return replace(self, rows=materialize(self.rows))

    def with_rows(self, rows: DataFrame) -> "Lookup":
        """Return a lookup over `rows`, which must be no larger than the current rows."""
        return Lookup(rows, self.key, self.is_small)

    @classmethod
    def pushed_down(cls, rows: DataFrame, key: str) -> "Lookup":
        """Build a `measured` lookup of narrow rows, setting `key_filter` if it has few keys.

        A pushed-down filter lets Parquet skip row groups. With more keys, `restrict` filters the
        facts with a semi join right after the scan.
        """
        rows = materialize(rows)
        if (keys := collect_keys(rows, key)) is not None:
            return cls(rows, (key,), True, F.col(key).isin(keys))
        return cls(rows, (key,), fits_broadcast(rows))

    @classmethod
    def of_known_size(
        cls,
        rows: DataFrame,
        key: str,
        keys: list[str] | None,
        count: int,
        text_bytes: int,
    ) -> Self:
        """Like `pushed_down`, but using saved results of `collect_keys` and `SIZE_AGGREGATES`."""
        if keys is not None and count <= LISTED_KEYS:
            return cls(rows, (key,), True, F.col(key).isin(keys))
        return cls(rows, (key,), _within_broadcast_limits(count, text_bytes))

    def attach(
        self,
        facts: DataFrame,
        *columns: str,
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join the lookup's `columns` (all by default) to `facts`; `how` is 'inner' or 'left'.

        The salt is a hash of the `spread_by` column, or of the leading columns. It is never random,
        because a retried task must send each row to the same partition.
        """
        rows = self.rows.select(*self.key, *columns) if columns else self.rows
        if self.key_filter is not None and how != "left":
            facts = facts.where(self.key_filter)
        if self.is_small:
            return facts.join(F.broadcast(rows), list(self.key), how)
        leading_columns = [
            quoted(name) for name in facts.columns if name not in self.key
        ][:SALTED_COLUMNS]
        salt_columns = [spread_by] if spread_by else leading_columns or self.key
        max_salt = get_salt_count(facts.sparkSession) - 1
        salt = F.xxhash64(*salt_columns).bitwiseAND(max_salt)
        replicated = rows.withColumn(
            "_salt", F.expr(f"explode(sequence(0L, {max_salt}L))")
        )
        # Spark's size estimate ignores the explode, so without a hint it may broadcast every replica.
        salted = facts.withColumn("_salt", salt)
        return salted.join(replicated.hint("merge"), [*self.key, "_salt"], how).drop(
            "_salt"
        )

    def restrict(self, facts: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Filter `facts` to the rows whose key is in the lookup."""
        if self.key_filter is not None:
            return facts.where(self.key_filter)
        return self.attach(facts, how="left_semi", spread_by=spread_by).select(
            *facts.columns
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a `table` with unique keys, salting to spread hot keys over many tasks.

    Unlike a `Lookup`, the table may be as large as `rows`: each of its rows is replicated only for
    the salts that actually occur with its key. `how` is 'left' or 'inner'.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated = salted.select(*key, "_salt").distinct().join(table, list(key))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def get_salt_count(spark: SparkSession) -> int:
    """Return a power of two large enough that a key with a third of all rows overloads no core."""
    cores = spark.sparkContext.defaultParallelism
    return max(MIN_SALTS, 1 << (cores // 3).bit_length())


def collect_keys(rows: DataFrame, key: str) -> list[str] | None:
    """Collect the values of `key` in `rows`, or return None if there are more than `LISTED_KEYS`."""
    keys = [row[0] for row in rows.select(key).take(LISTED_KEYS + 1)]
    return keys if len(keys) <= LISTED_KEYS else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within `BROADCAST_ROWS` and `BROADCAST_TEXT_BYTES`."""
    return _within_broadcast_limits(*rows.selectExpr(*SIZE_AGGREGATES.values()).first())


def _within_broadcast_limits(count: int, text_bytes: int) -> bool:
    return count <= BROADCAST_ROWS and text_bytes <= BROADCAST_TEXT_BYTES
