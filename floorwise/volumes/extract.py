"""The structural extract: elements selected by the two sheets, joined to sections and floors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.current import volume_calc_lookup
from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.catalog.directory import join_section_and_floor
from floorwise.catalog.sheets import structure_measure_lookup
from floorwise.functions.text import floor_title
from floorwise.operators.lookup import Lookup, collect_keys
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.operators.sieve import split_duplicates
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.elements import QUANTITIES, COLUMN_TYPES, ElementPivot
from floorwise.volumes.stored import covers_pivot, get_elements_by_type

MODEL_COLUMNS = (
    "construction_object_id",
    "object_name",
    "stage",
    "model_name",
    "version_index",
)

EXTRACT_COLUMNS = (
    *ELEMENT_KEY,
    *MODEL_COLUMNS,
    "sk_name",
    "material",
    "mark",
    "thickness",
    *QUANTITIES,
    "section",
    "floor_title",
    "morphotype",
    "floor_type",
    "section_is_parking",
    "floor_is_parking",
)

IS_RECOGNITION = "param_family = 'recognition'"


@dataclass(frozen=True)
class StructuralExtract:
    """The elements of the current volume calculations that have a configured structure type.

    `measures` maps each configured type to the title of its main quantity. An element has such a
    type if a recognition row names it; its other recognition rows are rejected candidates.
    """

    source: Warehouse
    calcs: Lookup
    measures: Lookup

    @classmethod
    def of(cls, source: Warehouse) -> "StructuralExtract":
        source.refresh(["structure_sheet"])
        return cls(source, volume_calc_lookup(source), structure_measure_lookup(source))

    def where(self, condition: str) -> "StructuralExtract":
        """Return a copy with its calculations filtered by an SQL condition on `MODEL_COLUMNS`."""
        return replace(self, calcs=self.source.choice(self.calcs.rows.where(condition)))

    def values(self) -> DataFrame:
        """Return the elements' deduplicated parameter rows with their titles.

        Deduplication runs before the join, where all duplicates of a row would skew a single task.
        """
        recognized_keys = self._naming_rows().select(*ELEMENT_KEY).distinct()
        unique_df, deduplicated_df = split_duplicates(self._rows, "value_id")
        values_df = unique_df.union(deduplicated_df).join(
            recognized_keys, list(ELEMENT_KEY), "left_semi"
        )
        return (
            dictionary_lookup(self.source, "param_id", "code", "title")
            .attach(values_df, how="left", spread_by="element_id")
            .where(f"NOT {IS_RECOGNITION} OR code = 'sk_name'")
            .select("value_id", *ELEMENT_KEY, "param_family", "title", "param_value")
        )

    def elements(self, *codes: str, titles: Sequence[str] = ()) -> DataFrame:
        """Return one row per element with the `MODEL_COLUMNS`, `sk_name` and the `codes`.

        Requesting `floor_label` also adds `floor_title`. The `by_title` map holds the raw values of
        the parameters in `titles`. The pivot is skipped if the source has suitable pre-pivoted
        elements, as a snapshot does.
        """
        other_codes = (code for code in codes if code != "sk_name")
        pivot = ElementPivot(("sk_name", *other_codes), tuple(dict.fromkeys(titles)))
        if (elements := self._ready_made(pivot)) is None:
            elements = self._pivoted(pivot)
        title_columns = [pivot.column_of(title) for title in pivot.titles]
        by_title = F.map_from_arrays(F.lit(list(pivot.titles)), F.array(*title_columns))
        derived_columns = {"by_title": by_title.cast("map<string, string>")}
        if "floor_label" in codes:
            derived_columns["floor_title"] = F.expr(floor_title("floor_label"))
        enriched_df = elements.withColumns(derived_columns).drop(*title_columns)
        return self.calcs.attach(enriched_df, *MODEL_COLUMNS, spread_by="element_id")

    def wide(self, titles: Sequence[str] | None = None) -> DataFrame:
        """Return `EXTRACT_COLUMNS` per element, nulls unfilled, plus `by_title` if given `titles`."""
        joined_df = join_section_and_floor(
            self.source, self.elements(*COLUMN_TYPES, titles=titles or ()), "element_id"
        )
        return joined_df.select(
            *EXTRACT_COLUMNS, *([] if titles is None else ["by_title"])
        )

    def is_empty(self) -> bool:
        """Check whether the sheets select no elements, without running the pivot."""
        return self._naming_rows().isEmpty()

    def _pivoted(self, pivot: ElementPivot) -> DataFrame:
        """Pivot the values, then drop unrecognised elements; this order avoids a self-join."""
        slotted_df = pivot.slotted(self.source, self._rows)
        cells_df = pivot.cells(
            slotted_df.where(f"NOT {IS_RECOGNITION} OR code_slot = 1")
        )
        return pivot.typed(cells_df.where("sk_name.family_rank = 0"))

    def _ready_made(self, pivot: ElementPivot) -> DataFrame | None:
        """Read the same rows as `_pivoted` from pre-pivoted elements.

        Return None if there are none, they don't cover `pivot`, or the types can't be collected.
        """
        pivoted_df = self.source.pivoted("volume_values", self.calcs)
        if (
            pivoted_df is None
            or not covers_pivot(self.source, pivoted_df, pivot)
            or self._types is None
        ):
            return None
        filtered_df = self.calcs.restrict(pivoted_df, "element_id")
        return get_elements_by_type(self.source, filtered_df, self._types, pivot)

    @cached_property
    def _types(self) -> list[str] | None:
        return collect_keys(self.measures.rows.where("measure IS NOT NULL"), "sk_name")

    @cached_property
    def _rows(self) -> DataFrame:
        """The selected calculations' rows, excluding recognition rows with no configured type."""
        values_df = self.source.narrowed(
            "volume_values", self.calcs, self.measures.rows
        )
        values_df = values_df.where(f"param_family IN {STRUCTURAL_FAMILIES}")
        recognized_type = F.expr(f"if({IS_RECOGNITION}, param_value, NULL)")
        filtered_df = self.calcs.restrict(values_df, "element_id").withColumn(
            "sk_name", recognized_type
        )
        return (
            self.measures.attach(filtered_df, how="left", spread_by="element_id")
            .where(f"NOT {IS_RECOGNITION} OR measure IS NOT NULL")
            .select(*values_df.columns)
        )

    def _naming_rows(self) -> DataFrame:
        sk_name_lookup = dictionary_lookup(
            self.source, "param_id", "code", where="code = 'sk_name'"
        )
        return sk_name_lookup.restrict(self._rows.where(IS_RECOGNITION), "element_id")
