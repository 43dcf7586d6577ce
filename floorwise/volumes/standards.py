"""Floor standards: the mean quantity of each structure type per floor, and deviations from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import get_titles_by_kind
from floorwise.catalog.directory import join_section_and_floor
from floorwise.catalog.models import get_object_names
from floorwise.catalog.sheets import COUNT_TITLE, get_sheet_metadata
from floorwise.errors import UsageError
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import as_double, percent_change, total
from floorwise.functions.text import MISSING_LABEL
from floorwise.operators.clipping import sigma_clipped_means
from floorwise.operators.lookup import Lookup
from floorwise.operators.nulls import fill_nulls
from floorwise.operators.picks import top_n_per_group
from floorwise.operators.quantiles import exact_quantiles
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract

# Floors with the same values in these columns form a peer group.
PEER_GROUP_KEY = ("sk_name", "morphotype", "floor_type")

FLOOR_KEY = ("construction_object_id", "section", "floor_title")
FLOOR_SUM_KEY = ("sk_name", *FLOOR_KEY, "morphotype", "floor_type")

IS_PLACED = f"'{MISSING_LABEL}' NOT IN (morphotype, floor_type)"

SUMMARY_QUANTILES = {
    "min_total": 0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_total": 1,
}


def floor_sums(
    extract: StructuralExtract, measure: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `measure` into `total` per structure type, floor and any model columns in `by`.

    `measure` is a stored parameter title and defaults to each type's first measure in the sheet.
    Elements with an unknown section or floor are kept in separate groups. Elements are aggregated
    before the directory joins, so the joins process one row per group rather than per element.
    """
    amount_expr = f"if(measure = '{COUNT_TITLE}', 1, {as_double('by_title[measure]')})"
    partial_sums_df = (
        _get_measured_elements(extract, measure)
        .groupBy("sk_name", "measure", *FLOOR_KEY, *by)
        .agg(*aliased_columns(total=total(amount_expr)))
    )
    return (
        fill_nulls(join_section_and_floor(extract.source, partial_sums_df))
        .groupBy(*FLOOR_SUM_KEY, *by, "measure")
        .agg(*aliased_columns(total="sum(total)"))
    )


def _get_measured_elements(
    extract: StructuralExtract, measure: str | None
) -> DataFrame:
    """Return elements with their location, their `measure`, and its raw value in `by_title`."""
    if measure is None:
        titles = get_sheet_metadata(extract.source).measures
        elements_df = extract.elements("section", "floor_label", titles=titles)
        return extract.measures.attach(elements_df, spread_by="element_id")
    valid_titles = [
        *get_titles_by_kind(extract.source, *STRUCTURAL_FAMILIES),
        COUNT_TITLE,
    ]
    if measure not in valid_titles:
        raise UsageError(
            f"unknown parameter title {measure!r}; choose from {', '.join(valid_titles)}"
        )
    elements_df = extract.elements("section", "floor_label", titles=[measure])
    return elements_df.withColumn("measure", F.lit(measure))


def compute_standards(sums_df: DataFrame) -> DataFrame:
    """Return the unweighted mean of the `floor_sums` totals for each peer group and measure."""
    return sums_df.groupBy(*PEER_GROUP_KEY, "measure").agg(
        *aliased_columns(floors="count(*)", standard="avg(total)")
    )


def build_standards_lookup(sums_df: DataFrame) -> Lookup:
    """Evaluate `compute_standards` once and return the result as a lookup keyed by peer group."""
    return Lookup.measured(compute_standards(sums_df), PEER_GROUP_KEY)


def compute_deviations(
    source: Warehouse, sums_df: DataFrame, standards_lookup: Lookup
) -> DataFrame:
    """Add the standard, the absolute percent deviation and the object name to `floor_sums` rows.

    The standard is aggregated and joined back because a window function would suffer from skew,
    sorting all typical floors of the most common type in a single task.
    """
    join_key = "construction_object_id"
    names_lookup = Lookup(
        get_object_names(source, join_key), (join_key,), source.is_small("object_sheet")
    )
    with_standard_df = standards_lookup.attach(sums_df, "standard")
    return names_lookup.attach(with_standard_df, how="left").select(
        "sk_name",
        join_key,
        "object_name",
        "section",
        "floor_title",
        "morphotype",
        "floor_type",
        "measure",
        "total",
        "standard",
        *aliased_columns(deviation_pct=f"abs({percent_change('total', 'standard')})"),
    )


def worst_deviations(deviations_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` deviations per structure type, among floors of known type."""
    classified_df = deviations_df.where(IS_PLACED)
    order_by = f"deviation_pct DESC, {', '.join(FLOOR_KEY)}"
    ranked_df = top_n_per_group(
        classified_df.where("deviation_pct IS NOT NULL"), ["sk_name"], order_by, limit
    )
    return ranked_df.select(
        "sk_name",
        "rank_no",
        "construction_object_id",
        "object_name",
        "section",
        "floor_title",
        "total",
        "standard",
        "deviation_pct",
    )


def missing_structures(sums_df: DataFrame, min_percent: int) -> DataFrame:
    """Find floors that lack a structure type present on at least `min_percent` of their peers.

    These floors have no `floor_sums` row for that type, so deviations cannot flag them. `standard`
    estimates the missing quantity. `sums_df` is scanned several times.
    """
    floor_type_key = ("morphotype", "floor_type")
    classified_df = sums_df.where(IS_PLACED)
    floors_df = classified_df.select(*FLOOR_KEY, *floor_type_key).distinct()
    common_structures_df = (
        compute_standards(classified_df)
        .join(
            floors_df.groupBy(*floor_type_key).agg(
                *aliased_columns(peer_floors="count(*)")
            ),
            list(floor_type_key),
        )
        .where(f"floors * 100 >= peer_floors * {min_percent:d}")
    )
    share_columns = aliased_columns(peer_share="floors / peer_floors")
    return (
        Lookup.measured(common_structures_df, floor_type_key)
        .attach(floors_df)
        .join(classified_df, list(FLOOR_SUM_KEY), "left_anti")
        .select(*FLOOR_SUM_KEY, "measure", "standard", *share_columns)
    )


def floor_distribution(sums_df: DataFrame) -> DataFrame:
    """Return the exact five-number summary of floor totals per peer group, for box plots."""
    summary_df = exact_quantiles(sums_df, PEER_GROUP_KEY, "total", SUMMARY_QUANTILES)
    return summary_df.withColumnRenamed("value_count", "floors")


def robust_standards(
    sums_df: DataFrame, sigmas: float = 3, max_passes: int = 20
) -> DataFrame:
    """Compute standards from `floor_sums` after removing outliers by iterative sigma clipping."""
    clipped_df = sigma_clipped_means(
        sums_df, PEER_GROUP_KEY, "total", sigmas=sigmas, max_passes=max_passes
    )
    return clipped_df.select(
        *PEER_GROUP_KEY,
        *aliased_columns(
            floors="value_count",
            kept_floors="kept_count",
            rounds="passes",
            robust_standard="mean",
        ),
    )
