"""Parse and validate the two manually maintained sheets that configure the reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import get_titles_by_kind
from floorwise.catalog.models import (
    IS_ACTIVE_VOLUME_MODEL,
    OBJECT_STAGE_KEY,
    get_models_with_stage,
)
from floorwise.functions import aliased_columns
from floorwise.functions.text import split_and_trim
from floorwise.operators.lookup import Lookup
from floorwise.sinks.folder import Folder
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.sources.warehouse import Warehouse

# Titles the structure sheet can use for fields that are derived rather than stored.
COUNT_TITLE = "Количество"
MORPHOTYPE_TITLE = "Морфотип секции"
FLOOR_TYPE_TITLE = "Тип этажа"

# Maximum number of invalid rows to log per sheet.
MAX_EXAMPLES = 20


def parse_structure_sheet(source: Warehouse) -> DataFrame:
    """Parse the structure sheet's delimited lists into `sum_titles` and `group_titles` arrays."""
    return source.table("structure_sheet").select(
        "row_no",
        "sk_name",
        *aliased_columns(
            sum_titles=split_and_trim("sum_params", ";"),
            group_titles=split_and_trim("group_params", ","),
            is_complete="concat(sk_name, sum_params, group_params) IS NOT NULL",
        ),
    )


def structure_measure_lookup(source: Warehouse) -> Lookup:
    """Build a lookup from `sk_name` to its measure: the first sum title of its first complete row."""
    agg_exprs = aliased_columns(measure="min_by(sum_titles[0], row_no)")
    measures_df = (
        parse_structure_sheet(source)
        .where("is_complete")
        .groupBy("sk_name")
        .agg(*agg_exprs)
    )
    return Lookup(measures_df, ("sk_name",), source.is_small("structure_sheet"))


def validate_structure_sheet(source: Warehouse) -> DataFrame:
    """Return the parsed structure sheet with `status`, `unknown_titles` and `is_repeat` columns."""
    known_titles = get_titles_by_kind(source, *STRUCTURAL_FAMILIES)
    known_titles += [COUNT_TITLE, MORPHOTYPE_TITLE, FLOOR_TYPE_TITLE]
    unknown_titles = F.sort_array(
        F.array_except(F.concat("sum_titles", "group_titles"), F.lit(known_titles))
    )
    has_unknown = F.col("is_complete") & (F.size(unknown_titles) > 0)
    status = F.when(~F.col("is_complete"), "incomplete").when(
        has_unknown, "unknown_title"
    )
    first_row_no = F.expr("min(if(is_complete, row_no, NULL))").over(
        Window.partitionBy("sk_name")
    )
    return parse_structure_sheet(source).withColumns(
        {
            "unknown_titles": F.when(has_unknown, F.array_join(unknown_titles, "|")),
            "status": status.otherwise("ok"),
            "is_repeat": F.coalesce(first_row_no < F.col("row_no"), F.lit(False)),
        }
    )


class SheetMetadata(NamedTuple):
    """Structure sheet metadata needed to build a query plan.

    Its size is bounded by the dictionary, not by the number of sheet rows.

    Attributes:
        measures: Stored parameter titles that are the first sum title of a complete row.
        titles: All titles used by valid rows.
        width: Maximum number of distinct sum titles in a valid row.
        skipped: Number of invalid rows.
        examples: Row number, status and unknown titles of the first few invalid rows.
    """

    measures: list[str]
    titles: list[str]
    width: int
    skipped: int
    examples: list[list]


def get_sheet_metadata(source: Warehouse) -> SheetMetadata:
    """Return the structure sheet metadata, cached per version of the sheet and the dictionary."""

    def compute_metadata(_: Folder) -> SheetMetadata:
        validated_df = validate_structure_sheet(source)
        is_stored = F.col("title").isin(
            get_titles_by_kind(source, *STRUCTURAL_FAMILIES)
        )
        is_measure = "is_complete AND place = 0 AND stored"
        agg_exprs = aliased_columns(
            measures=f"sort_array(collect_set(if({is_measure}, title, NULL)))",
            titles="sort_array(collect_set(if(status = 'ok', title, NULL)))",
            width="coalesce(max(if(status = 'ok', size(array_distinct(sum_titles)), 1)), 1)",
            skipped="count_if(status != 'ok' AND coalesce(place, 0) = 0)",
        )
        explode_expr = (
            "posexplode_outer(concat(sum_titles, group_titles)) AS (place, title)"
        )
        summary = (
            validated_df.selectExpr("*", explode_expr)
            .withColumn("stored", is_stored)
            .agg(*agg_exprs)
            .first()
        )
        invalid_df = validated_df.where("status != 'ok'").select(
            "row_no", "status", "unknown_titles"
        )
        return SheetMetadata(*summary, invalid_df.orderBy("row_no").take(MAX_EXAMPLES))

    tables = ("structure_sheet", "dict_entries")
    return SheetMetadata(*source.remembered("sheet outline", tables, compute_metadata))


def validate_object_sheet(source: Warehouse) -> DataFrame:
    """Return each distinct object sheet row with its count (`copies`) and first failed check."""
    sheet_df = source.table("object_sheet")
    stages_df = source.table("dict_entries").where("kind = 'stage'")
    known_stages_df = stages_df.selectExpr(
        "title AS stage", "true AS is_stage"
    ).distinct()
    model_coverage_df = (
        get_models_with_stage(source)
        .groupBy(*OBJECT_STAGE_KEY)
        .agg(*aliased_columns(has_volumes=f"bool_or({IS_ACTIVE_VOLUME_MODEL})"))
    )
    status = """CASE WHEN concat(construction_object_id, object_name, stage) IS NULL
                          THEN 'incomplete'
                     WHEN is_stage IS NULL THEN 'unknown_stage'
                     WHEN has_volumes IS NULL THEN 'no_models'
                     WHEN NOT has_volumes THEN 'no_active_volume_model'
                     ELSE 'ok' END"""
    return (
        Lookup(known_stages_df, ("stage",), source.is_small("dict_entries"))
        .attach(
            sheet_df.groupBy(*sheet_df.columns).agg(
                *aliased_columns(copies="count(*)")
            ),
            how="left",
        )
        .join(model_coverage_df, list(OBJECT_STAGE_KEY), "left")
        .select(*sheet_df.columns, "copies", *aliased_columns(status=status))
    )
