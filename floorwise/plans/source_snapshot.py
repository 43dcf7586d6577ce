"""Snapshot the database to Parquet, so reports read stable data and put no load on the database."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import get_latest_calc_ids
from floorwise.errors import IncompleteCopyError
from floorwise.functions import aliased_columns
from floorwise.premises.cells import parts_with_surplus
from floorwise.premises.parameters import PARAMETER_TYPES
from floorwise.premises.parts import PremiseValues
from floorwise.quality.audits import profile_tables
from floorwise.session import run_concurrently, new_scratch_folder
from floorwise.sinks.calc_store import CalcStore, compute_calc_sizes, with_tier
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder
from floorwise.sources.schemas import DATABASE_SCHEMAS, PIVOTED_TABLES, SCHEMAS
from floorwise.sources.warehouse import ParquetWarehouse, Source, Warehouse, open_source
from floorwise.volumes.stored import storable_elements

PIVOTS = {
    "premise_values": lambda snapshot: parts_with_surplus(
        PremiseValues.of(snapshot), *PARAMETER_TYPES
    ),
    "volume_values": storable_elements,
}


def source_snapshot_job(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    skip_pivots: bool = False,
) -> DataFrame:
    """Write a full copy of the database tables to `folder` and return a profile of each copy.

    `source` is a Parquet folder or a `JdbcWarehouse` with the caller's connection settings. The
    snapshot can itself be used as a source. Its value tables are partitioned so that reports skip
    the files of other calculations. Unless `skip_pivots` is set, they are also stored as typed
    elements, so reports need not pivot them. Tables already completed in `folder` are skipped, so
    rerunning resumes an interrupted job; a new snapshot needs a new folder.
    """
    source = open_source(spark, source)
    target = Folder(spark, folder or new_scratch_folder(spark, "snapshot"))
    run_concurrently(
        spark,
        lambda table_name: _snapshot_table(source, table_name, target),
        reversed(DATABASE_SCHEMAS),
    )
    snapshot = ParquetWarehouse(spark, target.path)
    if not skip_pivots:
        run_concurrently(
            spark, lambda table_name: _pivot(snapshot, table_name, target), PIVOTS
        )
    return profile_tables(snapshot)


def _snapshot_table(source: Warehouse, table_name: str, target: Folder) -> None:
    editions = Editions(target / table_name)
    if editions.current() is not None:
        return
    source_df = source.verified_table(table_name)
    with editions.publish() as edition:
        store = CalcStore(edition.folder, SCHEMAS[table_name])
        if table_name in PIVOTS:
            latest_calcs_df = get_latest_calc_ids(source).select(
                "calc_id", *aliased_columns(tier="'newest'")
            )
            store.write(
                source_df,
                with_tier(
                    compute_calc_sizes(source_df), latest_calcs_df, otherwise="earlier"
                ),
            )
            expected_count = (
                store.index().selectExpr("coalesce(sum(source_rows), 0)").first()[0]
            )
        else:
            source_df.write.parquet(edition.folder.path, mode="append")
            expected_count = source_df.count()
        written_count = store.read().count()
        if written_count != expected_count:
            raise IncompleteCopyError(
                f"{table_name} has {expected_count} rows but its copy has {written_count}"
            )
        edition.notes["rows"] = written_count


def _pivot(snapshot: ParquetWarehouse, table_name: str, target: Folder) -> None:
    """Pivot a snapshot value table into elements and write them with the same tiers and buckets."""
    if snapshot.pivoted(table_name) is not None:
        return
    value_store = CalcStore(
        Editions(target / table_name).current().folder, SCHEMAS[table_name]
    )
    elements_df = PIVOTS[table_name](snapshot.in_shards(table_name))
    metadata = {
        "basis": snapshot.pivot_basis(table_name),
        "schema": elements_df.schema.jsonValue(),
    }
    with Editions(target / PIVOTED_TABLES[table_name]).publish(**metadata) as edition:
        CalcStore(edition.folder, elements_df.schema).write_like(
            value_store, elements_df
        )
