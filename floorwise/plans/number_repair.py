"""Publishing cleaned copies of the value tables with malformed numbers repaired."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from floorwise.quality.repair import (
    NUMERIC_TYPES_BY_TABLE,
    get_changed_values,
    clean_values,
    compare_repair_totals,
)
from floorwise.session import materialize_as_parquet, run_concurrently
from floorwise.sinks.editions import open_output_editions
from floorwise.sources.warehouse import Source, open_source
from floorwise.splits import write_compact_table


def number_repair_job(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Repair numbers such as '1 250,5 м2' and report the recovered areas and quantities.

    Values that cannot be repaired become null, so the cell falls back to its next value. Both tables
    are written in full, for reports on `source.with_values(folder)`, and `changes/<table>` logs each
    changed row. The source is not modified, and cleaning is idempotent.
    """
    source = open_source(spark, source)
    editions = open_output_editions(spark, folder, "repair")
    with editions.publish(calcs=source.edition(["calcs"])) as edition:

        def repair_table(table: str) -> DataFrame:
            write_compact_table(
                clean_values(source, table), (edition.folder / table).path
            )
            changes_folder = edition.folder / f"changes/{table}"
            changes = materialize_as_parquet(
                get_changed_values(source, table), changes_folder.path
            )
            return compare_repair_totals(changes, source, table)

        return reduce(
            DataFrame.union,
            run_concurrently(spark, repair_table, NUMERIC_TYPES_BY_TABLE),
        )
