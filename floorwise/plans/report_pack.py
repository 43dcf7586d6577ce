"""Publishing all premise reports of the current models together."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    LATEST_VERSION,
    premise_calc_lookup,
    join_object_stage,
)
from floorwise.catalog.models import OBJECT_STAGE_KEY
from floorwise.functions import aliased_columns
from floorwise.premises import areas, flats, registers, saleable, windows
from floorwise.premises.parts import PartsTable, Premises, PremiseValues
from floorwise.premises.rules import SALE_PARAMETERS
from floorwise.session import materialize_as_parquet, run_concurrently
from floorwise.sinks.editions import open_output_editions
from floorwise.sources.warehouse import Source, open_source

REPORTS: dict[str, Callable[[Premises], DataFrame]] = {
    "object_summary": areas.object_summary,
    "cost_calculator": areas.cost_calculator,
    "sfa_gfa": areas.sfa_gfa,
    "area_summary": saleable.area_summary,
    "area_mismatch": saleable.area_mismatch,
    "flat_type_matrix": flats.flat_type_matrix,
    "gross_floor_area": areas.gross_floor_area,
    "window_orientation": windows.window_orientation,
    "common_room_register": registers.common_room_register,
    "technical_room_register": registers.technical_room_register,
}

# All parameters required by `REPORTS`.
REPORT_PARAMETERS = (
    *SALE_PARAMETERS,
    *(
        "name",
        "category",
        "premise_no",
        "flat_type",
        "section_no",
        "section_int",
        "floor",
    ),
    *("part_area", *saleable.STATED_AREAS),
    *windows.WINDOW_PARAMETERS,
)


def premise_report_pack(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
    folder: str | None = None,
) -> DataFrame:
    """Write ten premise reports as Parquet tables and count their rows per object and stage.

    The calculations are selected and pivoted once for all reports, and the tables are published
    atomically, so a pack always reflects a single snapshot of the models.
    """
    source = open_source(spark, source)
    calcs = premise_calc_lookup(source, objects, stage, version)
    parts = PartsTable(
        materialize_as_parquet(
            PremiseValues.of(source, calcs).all_parts(*REPORT_PARAMETERS)
        )
    )
    key_columns = (*OBJECT_STAGE_KEY, "calc_id")
    with open_output_editions(spark, folder, "report-pack").publish() as edition:

        def write_and_read_back(name: str) -> DataFrame:
            report_df = join_object_stage(calcs, REPORTS[name](parts))
            written_df = materialize_as_parquet(report_df, (edition.folder / name).path)
            return written_df.selectExpr(
                *key_columns, f"'{name}' AS report", "1 AS is_row"
            )

        report_dfs = run_concurrently(spark, write_and_read_back, REPORTS)
    zero_counts = calcs.rows.selectExpr(
        *key_columns, f"explode(array{tuple(REPORTS)}) report", "0 is_row"
    )
    return (
        reduce(DataFrame.union, report_dfs, zero_counts)
        .groupBy(*key_columns, "report")
        .agg(*aliased_columns(row_count="sum(is_row)"))
    )
