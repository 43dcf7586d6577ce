"""Materialized structural elements that support any structure sheet without another pivot.

Recognition may assign an element several names; the first one that appears in the sheet is its
type. Nothing else depends on the sheet, so each stored element keeps its ordered `namings` along
with the values from the other parameter families, and reports resolve the type per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import get_titles_by_kind
from floorwise.functions import aliased_columns
from floorwise.operators.pivot import (
    ELEMENT_KEY,
    get_element_key,
    pivot_first_cells,
    slot_conditions,
    cast_cells,
)
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.elements import PRECEDENCE, COLUMN_TYPES, ElementPivot

IS_NAMING = f"param_family = 'recognition' AND {slot_conditions('code_slot', list(COLUMN_TYPES))['sk_name']}"
IS_DESCRIPTION = f"param_family IN {STRUCTURAL_FAMILIES[1:]}"

# Maps each parameter code to the column holding its value from the non-recognition families.
DESCRIBED_COLUMNS = {
    code: f"described_{code}" for code in COLUMN_TYPES if code != "sk_name"
}


def storable_elements(source: Warehouse) -> DataFrame:
    """Return the `all_elements` result plus the columns that `get_elements_by_type` needs.

    The extra columns are `namings`, `DESCRIBED_COLUMNS`, and a string column per structural title.
    """
    pivot = _build_stored_pivot(source)
    slotted_df = pivot.slotted(
        source, source.table("volume_values"), every_element=True
    )
    code_conditions = slot_conditions("code_slot", pivot.codes)
    title_conditions = slot_conditions(
        "title_slot", [pivot.column_of(title) for title in pivot.titles]
    )
    described_conditions = {
        column: code_conditions[code] for code, column in DESCRIBED_COLUMNS.items()
    } | title_conditions
    cell_conditions = code_conditions | {
        name: f"{condition} AND {IS_DESCRIPTION}"
        for name, condition in described_conditions.items()
    }
    column_types = COLUMN_TYPES | {
        column: COLUMN_TYPES[code] for code, column in DESCRIBED_COLUMNS.items()
    }
    elements_df = pivot_first_cells(slotted_df, cell_conditions, PRECEDENCE)
    elements_df = elements_df.join(
        _collect_element_names(slotted_df), get_element_key(slotted_df), "left"
    )
    return cast_cells(
        elements_df, column_types | dict.fromkeys(title_conditions, "string"), "namings"
    )


def covers_pivot(source: Warehouse, stored_df: DataFrame, pivot: ElementPivot) -> bool:
    """Return whether `stored_df` contains all the data that `pivot` requires.

    Titles that the dictionary lists only outside the structural families are not stored.
    """
    missing_titles = {entry.title for entry in source.dictionary()} - set(
        _build_stored_pivot(source).titles
    )
    return "namings" in stored_df.columns and missing_titles.isdisjoint(pivot.titles)


def get_elements_by_type(
    source: Warehouse,
    stored_df: DataFrame,
    structure_types: Sequence[str],
    pivot: ElementPivot,
) -> DataFrame:
    """Return stored elements with a name in `structure_types`, projected to the `pivot` columns."""
    source.expect_codes(pivot.codes)
    stored_pivot = _build_stored_pivot(source)
    naming_titles = {
        entry.title for entry in source.dictionary() if entry.code == "sk_name"
    }

    def get_title_column(title: str) -> Column:
        if title not in stored_pivot.titles:
            return F.lit(None).cast("string")
        if title not in naming_titles:
            return F.col(stored_pivot.column_of(title))
        slot = stored_pivot.titles.index(title) + 1
        title_namings = F.filter("namings", lambda naming: naming["title_slot"] == slot)
        return F.coalesce(
            F.get(title_namings, 0)["sk_name"], stored_pivot.column_of(title)
        )

    columns_by_code = {
        code: F.col(column) for code, column in DESCRIBED_COLUMNS.items()
    }
    columns_by_code["sk_name"] = F.get("namings", 0)["sk_name"]
    matching_namings = F.filter(
        "namings", lambda naming: naming["sk_name"].isin(list(structure_types))
    )
    return (
        stored_df.withColumn("namings", matching_namings)
        .where(F.size("namings") > 0)
        .select(
            *ELEMENT_KEY,
            *(columns_by_code[code].alias(code) for code in pivot.codes),
            *(
                get_title_column(title).alias(pivot.column_of(title))
                for title in pivot.titles
            ),
        )
    )


def _build_stored_pivot(source: Warehouse) -> ElementPivot:
    return ElementPivot(titles=tuple(get_titles_by_kind(source, *STRUCTURAL_FAMILIES)))


def _collect_element_names(slotted_df: DataFrame) -> DataFrame:
    """Collect each element's names, deduplicated per title and ordered by first `value_id`."""
    sorted_names_expr = (
        "sort_array(collect_list(struct(value_id, param_value AS sk_name, title_slot)))"
    )
    return (
        slotted_df.where(IS_NAMING)
        .groupBy(*get_element_key(slotted_df), "param_value", "title_slot")
        .agg(*aliased_columns(value_id="min(value_id)"))
        .groupBy(*get_element_key(slotted_df))
        .agg(*aliased_columns(namings=sorted_names_expr))
    )
