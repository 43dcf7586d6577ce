"""Jobs driven by the object and structure sheets.

Each job accepts the sheets as DataFrames or as CSV or Parquet paths, and defaults to the sheets in
the source. Sheet rows with a blank cell are ignored; an unreadable sheet raises `SourceError`.
"""

import logging
import re
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from floorwise.errors import ReconciliationError, UsageError
from floorwise.operators.nulls import fill_nulls
from floorwise.quality.extract_log import DETAIL_COLUMNS, build_extract_log
from floorwise.session import materialize_as_parquet, observe_metrics, run_concurrently
from floorwise.sinks.csv import publish_csv, write_csv, write_csv_tables
from floorwise.sinks.editions import open_output_editions
from floorwise.sources.csv import read_internal_csv
from floorwise.sources.sheets import SheetSource, with_sheets
from floorwise.sources.warehouse import Source, open_source
from floorwise.splits import write_compact_table
from floorwise.volumes import completeness, nomenclature
from floorwise.volumes.elements import QUANTITIES, all_elements
from floorwise.volumes.estimates import standard_estimates
from floorwise.volumes.extract import StructuralExtract
from floorwise.volumes.placement import placements
from floorwise.volumes.standards import (
    PEER_GROUP_KEY,
    compute_deviations,
    floor_sums,
    build_standards_lookup,
)

log = logging.getLogger(__name__)

EMPTY_EXTRACT_WARNING = (
    "no structure type of the structure sheet was found in the current models of the objects in "
    "the object sheet; structure_sheet_check and object_sheet_check show which rows are at fault"
)


def volumes_extract_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
) -> DataFrame:
    """Return one wide row per configured structural element, with its model, section and floor.

    Null numbers are filled with 0 and null strings with a missing-value label.
    """
    extract = _build_extract(spark, source, object_sheet, structure_sheet)
    if extract.is_empty():
        log.warning(EMPTY_EXTRACT_WARNING)
    return fill_nulls(extract.wide())


def nomenclature_export_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the bill of quantities, one CSV table per valid row of the structure sheet.

    All tables go under `tables` in a single write, regardless of the sheet's length. The extract's
    null counts are written to `null_counts` to show how complete the data is. Returns all tables
    in long format, with one row per group and summed parameter title.
    """
    extract = _build_extract(spark, source, object_sheet, structure_sheet)
    bill_df, observation = observe_metrics(
        nomenclature.bill_of_quantities(extract), found="count(*)"
    )
    bill_df = materialize_as_parquet(bill_df)
    _warn_if_empty(observation)
    writers = {
        "tables": partial(
            write_csv_tables, *nomenclature.to_rule_tables(extract.source, bill_df)
        ),
        "null_counts": partial(write_csv, nomenclature.extract_null_counts(bill_df)),
    }
    with open_output_editions(spark, folder, "nomenclature").publish() as edition:
        run_concurrently(
            spark, lambda name: writers[name]((edition.folder / name).path), writers
        )
    return nomenclature.to_long_format(bill_df)


def bill_completeness_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
    folder: str | None = None,
) -> DataFrame:
    """Classify every stored structural element as billed or as excluded, with the reason.

    Writes the excluded elements to `left_out` as CSV, each with its model and outcome, and
    publishes them only if the billed and excluded counts add up to the total. Returns totals by
    object, stage, type and outcome.
    """
    extract = _build_extract(spark, source, object_sheet, structure_sheet)
    billed_df, billed_observation = observe_metrics(
        completeness.billed_elements(extract), rows="count(*)"
    )
    all_elements_df, total_observation = observe_metrics(
        all_elements(extract.source, "sk_name", *QUANTITIES), rows="count(*)"
    )
    flagged_df = write_compact_table(
        completeness.flag_billed_elements(
            all_elements_df, write_compact_table(billed_df)
        )
    )
    billed_count = billed_observation.get["rows"]
    total_count = total_observation.get["rows"]
    outcomes_df = write_compact_table(
        completeness.classify_element_outcomes(extract, flagged_df)
    )
    unbilled_df = outcomes_df.where(outcomes_df.outcome != completeness.BILLED)
    excluded_df, excluded_observation = observe_metrics(unbilled_df, rows="count(*)")
    with open_output_editions(spark, folder, "completeness").publish() as edition:
        write_csv(excluded_df, (edition.folder / "left_out").path)
        if (
            billed_count + (excluded_count := excluded_observation.get["rows"])
            != total_count
        ):
            raise ReconciliationError(
                f"{billed_count} billed and {excluded_count} left-out elements are not {total_count}"
            )
    return completeness.aggregate_outcomes(outcomes_df)


def standards_export_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
    folder: str | None = None,
) -> DataFrame:
    """Write floor standards, deviations and chart data as CSV, partitioned by structure type.

    Returns the deviations, which compare each floor's total with its standard.
    """
    extract = _build_extract(spark, source, object_sheet, structure_sheet)
    sums_df, observation = observe_metrics(floor_sums(extract), found="count(*)")
    sums_df = materialize_as_parquet(sums_df)
    _warn_if_empty(observation)
    standards_lookup = build_standards_lookup(sums_df)
    deviations_df = compute_deviations(extract.source, sums_df, standards_lookup)
    chart_df = sums_df.select(*PEER_GROUP_KEY, "measure", "total")
    tables = {
        "standards": standards_lookup.rows,
        "deviations": deviations_df,
        "charts": chart_df,
    }
    partition_columns = dict.fromkeys(tables, ["sk_name"]) | {
        "charts": ["sk_name", "morphotype"]
    }
    publish_csv(
        open_output_editions(spark, folder, "standards"), tables, partition_columns
    )
    return deviations_df


def standard_estimate_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
    parameter: str = "Объем",
) -> DataFrame:
    """Estimate each object's quantities from its floor directory and the floor standards.

    `parameter` is the title of the stored parameter to estimate. A model is not required; if the
    object has one, the result includes the modelled quantity and its ratio to the estimate.
    """
    return standard_estimates(
        _build_extract(spark, source, object_sheet, structure_sheet), parameter
    )


def element_placement_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
) -> DataFrame:
    """Resolve the section and floor of elements left unmatched by spelling differences."""
    return placements(_build_extract(spark, source, object_sheet, structure_sheet))


def qa_log_job(
    spark: SparkSession,
    source: Source,
    *,
    object_sheet: SheetSource = None,
    structure_sheet: SheetSource = None,
    name: str = "structures",
    folder: str | None = None,
) -> DataFrame:
    """Write the extract's data quality log as sorted CSV to `folder`/`name`, and return it."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise UsageError(f"the log name {name!r} cannot be used as a folder name")
    log_df = build_extract_log(
        _build_extract(spark, source, object_sheet, structure_sheet)
    )
    editions = open_output_editions(spark, folder and f"{folder}/{name}", name)
    sorted_df, observation = observe_metrics(
        log_df.orderBy("check_name", *DETAIL_COLUMNS), found="sum(elements)"
    )
    published_folder = publish_csv(editions, {"log": sorted_df})
    _warn_if_empty(observation)
    return read_internal_csv(spark, (published_folder / "log").path, log_df.schema)


def _warn_if_empty(observation: Observation) -> None:
    if not observation.get["found"]:
        log.warning(EMPTY_EXTRACT_WARNING)


def _build_extract(
    spark: SparkSession,
    source: Source,
    object_sheet: SheetSource,
    structure_sheet: SheetSource,
) -> StructuralExtract:
    sheets = {"object_sheet": object_sheet, "structure_sheet": structure_sheet}
    return StructuralExtract.of(with_sheets(open_source(spark, source), **sheets))
