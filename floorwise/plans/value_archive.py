"""Partition the value tables into a working set, archive tiers and a quarantine tier."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import premise_calc_lookup, volume_calc_lookup
from floorwise.catalog.models import build_catalog_hierarchy
from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.errors import IncompleteCopyError
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.operators.sieve import split_duplicates
from floorwise.session import (
    materialize_as_parquet,
    materialize,
    observe_metrics,
    run_concurrently,
)
from floorwise.sinks.calc_store import CalcStore, compute_calc_sizes, with_tier
from floorwise.sinks.editions import open_output_editions
from floorwise.sinks.folder import Folder
from floorwise.sources.schemas import SCHEMAS
from floorwise.sources.sheets import SheetSource, with_sheets
from floorwise.sources.warehouse import Source, Warehouse, open_source

# A calculation is assigned to the first matching tier: currently selected by reports, used in its
# model's history, or linked to any model. All other calculations are orphans.
TIERS = ("current", "history", "unused")
ORPHAN_TIER = "orphan"


@dataclass(frozen=True)
class _CountedTable:
    """A value table with its materialized `compute_calc_sizes` result and total row `count`."""

    table: str
    rows: DataFrame
    sizes: DataFrame
    count: int


def value_archive_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    folder: str | None = None,
) -> DataFrame:
    """Deduplicate the value rows, write them by tier, and return a summary of each calculation.

    Each tier is a separate Parquet partition, `<table>/tier=<name>`. Reports on
    `source.with_values(folder)` read only the files of the calculations they select. Both tables
    are published together, once the stored rows and dropped duplicates add up to the source count.
    """
    source = with_sheets(open_source(spark, source), object_sheet=object_sheet)
    current_calc_lookups = {
        "premise_values": premise_calc_lookup(source),
        "volume_values": volume_calc_lookup(source),
    }
    counted_tables = run_concurrently(
        spark, partial(_count_table, source), current_calc_lookups
    )
    history_calcs_df = materialize(_get_history_calc_ids(source, counted_tables))
    catalog_calcs_df = materialize(build_catalog_hierarchy(source).select("calc_id"))
    editions = open_output_editions(spark, folder, "archive")
    with editions.publish(calcs=source.edition(["calcs"])) as edition:

        def archive_table(counted_table: _CountedTable) -> DataFrame:
            tiers_df = _assign_tiers(
                current_calc_lookups[counted_table.table].rows,
                history_calcs_df,
                catalog_calcs_df,
            )
            return _archive_values(counted_table, tiers_df, edition.folder)

        return reduce(
            DataFrame.union, run_concurrently(spark, archive_table, counted_tables)
        )


def _count_table(source: Warehouse, table: str) -> _CountedTable:
    """Compute row counts once, for reuse by the history lookup, store layout and reconciliation."""
    values_df = source.verified_table(table)
    sizes_df, observation = observe_metrics(
        compute_calc_sizes(values_df), count=total("source_rows")
    )
    sizes_df = materialize_as_parquet(sizes_df)
    return _CountedTable(table, values_df, sizes_df, observation.get["count"])


def _get_history_calc_ids(
    source: Warehouse, counted_tables: list[_CountedTable]
) -> DataFrame:
    """Return the `calc_id` of each snapshot.

    The value tables are replaced by one row per calculation, enough to tell which have values.
    """
    stub_tables = {
        counted.table: counted.sizes.select("calc_id").to(SCHEMAS[counted.table])
        for counted in counted_tables
    }
    return snapshot_lookup(source.replacing(**stub_tables)).rows.select("calc_id")


def _assign_tiers(*tier_calc_dfs: DataFrame) -> DataFrame:
    """Return each calculation's first matching `tier`, given one DataFrame per entry of `TIERS`."""
    ranked_dfs = (
        calcs_df.selectExpr("calc_id", f"{rank} AS rank")
        for rank, calcs_df in enumerate(tier_calc_dfs)
    )
    agg_exprs = aliased_columns(tier=f"array{TIERS}[min(rank)]")
    return reduce(DataFrame.union, ranked_dfs).groupBy("calc_id").agg(*agg_exprs)


def _archive_values(
    counted_table: _CountedTable, tiers_df: DataFrame, target: Folder
) -> DataFrame:
    table = counted_table.table
    store = CalcStore(target / table, SCHEMAS[table])
    unique_df, deduplicated_df = split_duplicates(counted_table.rows, "value_id")
    calcs_df = with_tier(counted_table.sizes, tiers_df, ORPHAN_TIER)
    dropped_count = store.write(
        unique_df, calcs_df, moved=deduplicated_df, copies=total("copies - 1")
    )["copies"]
    summary_df = _summarize_store(store).selectExpr(f"'{table}' AS table_name", "*")
    summary_df, observation = observe_metrics(summary_df, stored=total("row_count"))
    summary_df = materialize_as_parquet(summary_df, (target / f"summary/{table}").path)
    stored_count = observation.get["stored"]
    expected_count = counted_table.count
    if stored_count + dropped_count != expected_count:
        raise IncompleteCopyError(
            f"{table} has {expected_count} rows, but {stored_count} were stored and {dropped_count} dropped as copies"
        )
    return summary_df


def _summarize_store(store: CalcStore) -> DataFrame:
    agg_exprs = aliased_columns(
        row_count="count(*)",
        elements="count(DISTINCT element_id)",
        null_values="count_if(param_value IS NULL)",
        text_length=total("length(param_value)"),
    )
    stats_df = store.read().groupBy("calc_id").agg(*agg_exprs)
    return stats_df.join(store.index(), "calc_id").selectExpr(
        "calc_id",
        "tier",
        *stats_df.columns[1:],
        "source_rows - row_count AS dropped_copies",
    )
