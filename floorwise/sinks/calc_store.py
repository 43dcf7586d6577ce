"""A Parquet table partitioned so that reading any subset of calculations opens few files.

Calculation ids are random, so hash bucketing alone stops pruning files once a report needs more
calculations than there are buckets. Calculations are therefore first grouped into *tiers* that are
read together, such as the newest ones, and then hashed into buckets within each tier:

    tier=newest/bucket=0/part-....parquet
    _index/calcs/

The index maps each calculation to its buckets. Tiers only affect how many files a read can skip,
never its results.

If each calculation's rows are already co-located in the source, the calculations of one input split
share a bucket instead of being hashed, so the rows are written without a shuffle.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwise.functions import aliased_columns, quoted
from floorwise.operators.lookup import BROADCAST_BYTES, Lookup
from floorwise.operators.pivot import SHARD_COLUMN
from floorwise.session import materialize, observe_metrics
from floorwise.sinks.folder import Folder
from floorwise.splits import COMPACT_WRITE_OPTIONS, read_with_small_splits

# Target rows per bucket: about 100 MB of values.
BUCKET_ROWS = 16_000_000

# Smaller tiers are still split so that all cores can read them, but not below this bucket size.
MIN_BUCKET_ROWS = 100_000

# Rows are shuffled if writing from the input partitions would give smaller files on average.
SMALLEST_FILE_ROWS = 20_000

# When shuffling, each bucket is split into shards small enough for a task to sort in memory.
SHARD_ROWS = 1_000_000

VARYING_COLUMNS = ("param_id", "param_family", "param_value", "value_id")

# The index is mostly random ids, so it expands far less in memory than other tables do.
INDEX_BROADCAST_BYTES = 2 * BROADCAST_BYTES

# A calculation occupies `spread` consecutive buckets of its tier's `buckets`, starting at
# `first_bucket`.
INDEX_SCHEMA = (
    "calc_id string, tier string, source_rows bigint, "
    "buckets bigint, first_bucket bigint, spread bigint"
)


@dataclass(frozen=True)
class CalcStore:
    """A table in `folder` with the given `schema`, whose rows have `calc_id` and `element_id`."""

    folder: Folder
    schema: StructType

    def write(
        self,
        rows: DataFrame,
        calcs: DataFrame,
        moved: DataFrame | None = None,
        **metrics: str,
    ) -> dict[str, Any]:
        """Write `rows` and return the row count under the key `rows`, plus any other `metrics`.

        `calcs` describes each calculation; see `with_tier`. `moved` holds additional rows that are
        no longer in the source's input splits. A large calculation is distributed over many
        buckets, so no single task writes all of it.
        """
        hash_plan_df = materialize(self._planned(calcs))
        split_plan_df = hash_plan_df.withColumn(
            "first_bucket", F.expr("main_split % buckets")
        )
        is_colocated = _estimate_rows_per_file(split_plan_df) >= SMALLEST_FILE_ROWS
        index_df = (split_plan_df if is_colocated else hash_plan_df).drop(
            "splits", "main_split"
        )
        index_df.write.parquet(self._index.path)

        if is_colocated and self._places().is_small:
            bucketed_df = self._with_buckets(rows, spread_by="spark_partition_id()")
            if moved is not None:
                rebalanced_df = self._with_buckets(moved).hint(
                    "rebalance", "tier", "bucket"
                )
                bucketed_df = bucketed_df.unionByName(rebalanced_df)
        else:
            bucketed_df = self._dealt(
                rows if moved is None else rows.unionByName(moved)
            )
        return self._write_files(bucketed_df, **metrics)

    def in_shards(self) -> DataFrame:
        """Return all rows partitioned by `SHARD_COLUMN`; a shard has whole elements of a bucket."""
        return self._dealt(self.read()).drop("tier", "bucket")

    def write_like(self, values: "CalcStore", elements: DataFrame) -> None:
        """Write `elements`, pivoted from `values.in_shards()`, to the same tiers and buckets."""
        values.index().write.parquet(self._index.path)
        preserves_partitioning = self._places().is_small
        self._write_files(
            self._with_buckets(elements)
            if preserves_partitioning
            else self._dealt(elements)
        )

    def has_index(self) -> bool:
        """Return whether `write` created the folder; any other Parquet table needs a full scan."""
        return self._index.exists()

    def index(self) -> DataFrame:
        """Read the index, which has one `INDEX_SCHEMA` row per stored calculation."""
        return self.folder.spark.read.schema(INDEX_SCHEMA).parquet(self._index.path)

    def buckets_of(self, calcs: DataFrame) -> list[str]:
        """Collect the subfolders that hold `calcs`; Spark would list as many files anyway."""
        bucket_path_sql = (
            "concat('tier=', tier, '/bucket=', (first_bucket + step) % buckets)"
        )
        bucket_paths_df = (
            self.index()
            .join(calcs, "calc_id", "left_semi")
            .withColumn("step", F.expr("explode(sequence(0L, spread - 1))"))
            .selectExpr(bucket_path_sql)
            .distinct()
        )
        return sorted(row[0] for row in bucket_paths_df.collect())

    def read(self, subfolders: list[str] | None = None) -> DataFrame:
        """Read all rows, or only the given tier or bucket subfolders without listing the rest."""
        folders = (
            [self.folder]
            if subfolders is None
            else [self.folder / subfolder for subfolder in subfolders]
        )

        def read_parquet(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(self.schema)
            if self.has_index():
                reader = reader.option("recursiveFileLookup", True)
            df = reader.parquet(*(folder.path for folder in folders))
            return df.select(*map(quoted, self.schema.names))

        if "param_value" in self.schema.names:
            return read_with_small_splits(self.folder.spark, read_parquet)
        return read_parquet(self.folder.spark)

    @property
    def _index(self) -> Folder:
        return self.folder / "_index/calcs"

    def _places(self) -> Lookup:
        return Lookup(
            self.index(), ("calc_id",), self._index.size() <= INDEX_BROADCAST_BYTES
        )

    def _with_buckets(
        self, rows: DataFrame, spread_by: str = "xxhash64(element_id)"
    ) -> DataFrame:
        joined_df = self._places().attach(rows, spread_by="element_id")
        return joined_df.select(
            *map(quoted, rows.columns),
            "tier",
            *aliased_columns(bucket=_bucket_sql(spread_by)),
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Add `tier`, `bucket` and `SHARD_COLUMN`, and repartition to one shard per task."""
        shard_counts = aliased_columns(
            slices=f"ceil(sum(source_rows) / buckets / {SHARD_ROWS})"
        )
        tiers = self.index().groupBy("tier", "buckets").agg(*shard_counts).collect()
        shard_id, num_shards = F.lit(0), 0
        for tier, num_buckets, shards_per_bucket in sorted(tiers):
            shard_id_sql = f"int({num_shards} + bucket * {shards_per_bucket} + pmod(hash(element_id), {shards_per_bucket}))"
            shard_id = F.when(F.col("tier") == tier, F.expr(shard_id_sql)).otherwise(
                shard_id
            )
            num_shards += num_buckets * shards_per_bucket
        sharded_df = self._with_buckets(rows).withColumn(SHARD_COLUMN, shard_id)
        # Shuffle files compress better if the columns that change from row to row are adjacent.
        varying_columns = [name for name in VARYING_COLUMNS if name in rows.columns]
        stable_columns = map(quoted, sharded_df.drop(*varying_columns).columns)
        return sharded_df.select(*stable_columns, *varying_columns).repartitionById(
            max(num_shards, 1), SHARD_COLUMN
        )

    def _write_files(self, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        sorted_df = rows.sortWithinPartitions("tier", "bucket", "calc_id", "element_id")
        sorted_df, observation = observe_metrics(sorted_df, rows="count(*)", **metrics)
        writer = sorted_df.select(
            *map(quoted, self.schema.names), "tier", "bucket"
        ).write
        writer = writer.options(**COMPACT_WRITE_OPTIONS).partitionBy("tier", "bucket")
        writer.parquet(self.folder.path, mode="append")
        # Some of a calculation's buckets may be empty, but readers expect their folders to exist.
        for subfolder in self.buckets_of(self.index().where("spread > 1")):
            (self.folder / subfolder).create()
        return observation.get

    def _planned(self, calcs: DataFrame) -> DataFrame:
        parallelism = self.folder.spark.sparkContext.defaultParallelism
        min_buckets_sql = (
            f"least({parallelism}, ceil(sum(source_rows) / {MIN_BUCKET_ROWS}))"
        )
        tiers_df = calcs.groupBy("tier").agg(
            *aliased_columns(
                tier_rows="sum(source_rows)",
                buckets=f"greatest(ceil(sum(source_rows) / {BUCKET_ROWS}), {min_buckets_sql})",
            )
        )
        # A calculation fills at most a quarter of any bucket, which limits skew.
        return calcs.join(F.broadcast(tiers_df), "tier").selectExpr(
            *("calc_id", "tier", "source_rows", "splits", "main_split", "buckets"),
            "pmod(xxhash64(calc_id), buckets) AS first_bucket",
            "least(buckets, ceil(source_rows / tier_rows * 4 * buckets)) AS spread",
        )


def _bucket_sql(spread_by: str) -> str:
    """Return SQL that maps any integer expression `spread_by` to one of a calculation's buckets."""
    return f"(first_bucket + pmod({spread_by}, spread)) % buckets"


def _estimate_rows_per_file(plan_df: DataFrame) -> float:
    """Estimate the mean rows per file if each input split were written without a shuffle."""
    file_count_sql = f"count(DISTINCT tier, split, {_bucket_sql('split')})"
    splits_df = plan_df.withColumn("split", F.explode("splits"))
    mean_rows_sql = f"try_divide(sum(source_rows) FILTER (WHERE split = main_split), {file_count_sql})"
    return splits_df.selectExpr(mean_rows_sql).first()[0] or 0


def compute_calc_sizes(rows: DataFrame) -> DataFrame:
    """Return the row count of each calculation in `rows` as `source_rows`.

    `splits` lists the input partitions that hold its rows, and `main_split` is the one with the
    most. Both only guide the storage layout.
    """
    row_splits_df = rows.select("calc_id", F.spark_partition_id().alias("split"))
    metrics = aliased_columns(
        source_rows="sum(count)",
        splits="collect_list(split)",
        main_split="max_by(split, count)",
    )
    return (
        row_splits_df.groupBy("calc_id", "split")
        .count()
        .groupBy("calc_id")
        .agg(*metrics)
    )


def with_tier(sizes_df: DataFrame, tiers_df: DataFrame, otherwise: str) -> DataFrame:
    """Add each calculation's `tier` to the output of `compute_calc_sizes`.

    `tiers_df` assigns one of a few fixed tier names to some calculations; the rest get `otherwise`.
    """
    return sizes_df.join(tiers_df, "calc_id", "left").fillna({"tier": otherwise})
