"""Comparisons of structure types by design stage, product mark and element size."""

from pyspark.sql import DataFrame

from floorwise.catalog.dictionary import DESIGN_STAGE, WORKING_STAGE
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import percent_change, total
from floorwise.functions.text import MISSING_LABEL
from floorwise.operators.lookup import Lookup
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.elements import QUANTITIES, get_named_elements
from floorwise.volumes.extract import StructuralExtract

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# An approximate quantile of n values has a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Thickness is in millimetres, the other quantities in metres.
EXPECTED_VOLUME = "area * thickness / 1000"
LOG_RATIO = "log10(volume) - log10(area) - log10(thickness) + 3"
POWER_OF_TEN = f"int(rint({LOG_RATIO}))"


def stage_quantity_drift(extract: StructuralExtract) -> DataFrame:
    """Compare design and working stage counts and volumes per type, for objects with both."""
    is_design = f"stage = '{DESIGN_STAGE}'"
    is_working = f"stage = '{WORKING_STAGE}'"
    aggregations = aliased_columns(
        design_elements=f"count_if({is_design})",
        working_elements=f"count_if({is_working})",
        design_volume=total("volume", is_design),
        working_volume=total("volume", is_working),
    )
    # After aggregation an object has one row per configured type, so window partitions are small.
    object_window = "OVER (PARTITION BY construction_object_id)"
    comparison_columns = aliased_columns(
        change_pct=percent_change("working_volume", "design_volume"),
        has_both=f"least(max(design_elements) {object_window}, max(working_elements) {object_window}) > 0",
    )
    return (
        extract.where(f"{is_design} OR {is_working}")
        .elements("volume")
        .groupBy("construction_object_id", "sk_name")
        .agg(*aggregations)
        .select("*", *comparison_columns)
        .where("has_both")
        .drop("has_both")
    )


def frequent_marks(extract: StructuralExtract, min_percent: int) -> DataFrame:
    """Return the marks used by at least `min_percent` of a structure type's marked elements.

    Counts are exact: partial aggregation runs before the shuffle, so a sketch would save nothing.
    """
    mark_counts = (
        extract.elements("mark")
        .where(f"mark != '{MISSING_LABEL}'")
        .groupBy("sk_name", "mark")
        .agg(*aliased_columns(mark_elements="count(*)"))
    )
    type_counts = mark_counts.groupBy("sk_name").agg(
        *aliased_columns(type_elements="sum(mark_elements)")
    )
    return (
        Lookup(type_counts, ("sk_name",), extract.source.is_small("structure_sheet"))
        .attach(mark_counts)
        .where(f"mark_elements * 100 >= type_elements * {min_percent:d}")
        .select("sk_name", "mark", "type_elements", "mark_elements")
    )


def quantity_quantiles(source: Warehouse) -> DataFrame:
    """Compute approximate percentiles per structure type and quantity, over all calculations."""
    stack_args = ", ".join(f"'{name}', {name}" for name in QUANTITIES)
    percentiles_expr = f"percentile_approx(value, array{tuple(PERCENTILES.values())}, {SKETCH_ACCURACY})"
    estimates = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(PERCENTILES)
    }
    return (
        get_named_elements(source, *QUANTITIES)
        .selectExpr(
            "sk_name", f"stack({len(QUANTITIES)}, {stack_args}) AS (measure, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("sk_name", "measure")
        .agg(*aliased_columns(value_count="count(*)", **estimates))
    )


def find_unit_errors(source: Warehouse, min_factor: int) -> DataFrame:
    """Find elements whose volume differs from area * thickness by a factor of `min_factor` or more.

    Stored sizes are rounded, so the factor is too: 9.97 counts as a misplaced decimal point.
    `power_of_ten` is the exponent of the power of ten nearest to the ratio; 3 suggests litres
    instead of cubic metres.
    """
    return (
        get_named_elements(source, "thickness", "area", "volume")
        .where("thickness > 0 AND area > 0 AND volume > 0")
        .select(
            "*",
            *aliased_columns(
                expected_volume=EXPECTED_VOLUME, power_of_ten=POWER_OF_TEN
            ),
        )
        .where(f"rint(pow(10, abs({LOG_RATIO}))) >= {min_factor:d}")
    )
