"""Completeness checks: which stored elements the bill of quantities excludes, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.models import (
    OBJECT_STAGE_KEY,
    build_catalog_hierarchy,
    get_object_names,
)
from floorwise.catalog.sheets import validate_structure_sheet
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.operators.lookup import Lookup
from floorwise.operators.pivot import ELEMENT_KEY, get_element_key
from floorwise.volumes.elements import QUANTITIES
from floorwise.volumes.extract import StructuralExtract

BILLED = "billed"
MODEL_INFO_COLUMNS = (*OBJECT_STAGE_KEY, "model_id", "model_name", "version_index")

# Reasons for excluding a whole calculation; the first matching rule applies.
CALC_EXCLUSION_RULES = {
    "no_model": "model_type IS DISTINCT FROM 'volumes'",
    "archived": "is_archived IS NOT NULL",
    "not_listed": "object_name IS NULL",
    "name_taken": f"chosen_for != struct({', '.join(OBJECT_STAGE_KEY)})",
    "no_current_values": "chosen_has_values IS NULL",
    "superseded": "chosen_calc != calc_id",
}


def billed_elements(extract: StructuralExtract) -> DataFrame:
    """Return the keys of the extract's elements whose type has a valid structure sheet row."""
    valid_rules = validate_structure_sheet(extract.source).where("status = 'ok'")
    type_lookup = extract.measures.with_rows(valid_rules.select("sk_name").distinct())
    return type_lookup.restrict(extract.elements(), "element_id").select(*ELEMENT_KEY)


def flag_billed_elements(elements: DataFrame, billed_keys: DataFrame) -> DataFrame:
    """Add an `outcome` column to `elements`: `BILLED` for those in `billed_keys`, otherwise null.

    The join key matches the pivot's grouping key, so freshly pivoted elements are not reshuffled.
    """
    billed_flags = billed_keys.withColumn("outcome", F.lit(BILLED)).hint("merge")
    return elements.join(billed_flags, get_element_key(elements), "left").select(
        *elements.columns, "outcome"
    )


def classify_element_outcomes(
    extract: StructuralExtract, flagged_df: DataFrame
) -> DataFrame:
    """Return all stored elements with their `MODEL_INFO_COLUMNS` and final `outcome`.

    `flagged_df` is the output of `flag_billed_elements` and is read twice.
    """
    outcome_expr = "coalesce(outcome, reason, if(sk_name IS NULL, 'unrecognised', 'type_not_billed'))"
    return (
        _build_calc_exclusion_lookup(extract, flagged_df.select("calc_id").distinct())
        .attach(flagged_df, spread_by="element_id")
        .select(
            *MODEL_INFO_COLUMNS,
            *flagged_df.drop("outcome").columns,
            *aliased_columns(outcome=outcome_expr),
        )
    )


def aggregate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count elements and sum their quantities by object, stage, structure type and outcome."""
    aggregations = aliased_columns(
        elements="count(*)", **{name: total(name) for name in QUANTITIES}
    )
    return outcomes.groupBy(*OBJECT_STAGE_KEY, "sk_name", "outcome").agg(*aggregations)


def _build_calc_exclusion_lookup(
    extract: StructuralExtract, stored: DataFrame
) -> Lookup:
    """Map each stored `calc_id` to its `MODEL_INFO_COLUMNS` and exclusion `reason`, if any."""
    selected_calcs = extract.calcs.rows.join(
        stored.withColumn("filled", F.lit(True)), "calc_id", "left"
    )
    selected_by_model_name = selected_calcs.selectExpr(
        "model_name",
        f"struct({', '.join(OBJECT_STAGE_KEY)}) AS chosen_for",
        "calc_id AS chosen_calc",
        "filled AS chosen_has_values",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in CALC_EXCLUSION_RULES.items()
    )
    lookup_df = (
        stored.join(build_catalog_hierarchy(extract.source), "calc_id", "left")
        .join(
            get_object_names(extract.source, *OBJECT_STAGE_KEY),
            list(OBJECT_STAGE_KEY),
            "left",
        )
        .join(selected_by_model_name, "model_name", "left")
        .select(
            "calc_id",
            *MODEL_INFO_COLUMNS,
            *aliased_columns(reason=f"CASE {when_clauses} END"),
        )
    )
    return Lookup.measured(lookup_df, ("calc_id",))
