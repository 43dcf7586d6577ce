"""From structural parameter rows to one typed row per element."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.functions import aliased_columns
from floorwise.functions.text import floor_title
from floorwise.operators.lookup import Lookup
from floorwise.operators.pivot import (
    ELEMENT_KEY,
    pivot_first_cells,
    pivot_first_values,
    slot_conditions,
    slot_index,
    cast_cells,
)
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.sources.warehouse import Warehouse

QUANTITIES = ("volume", "area", "length", "mass")

# The parameters of an element, by dictionary code, and the type that each is read as.
COLUMN_TYPES = {
    "sk_name": "string",
    "material": "string",
    "mark": "string",
    "thickness": "double",
    **dict.fromkeys(QUANTITIES, "double"),
    "section": "string",
    "floor_label": "string",
}

_FAMILY_RANK_CASES = " ".join(
    f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(STRUCTURAL_FAMILIES)
)
FAMILY_RANK = (
    f"CASE param_family {_FAMILY_RANK_CASES} ELSE {len(STRUCTURAL_FAMILIES)} END"
)
PRECEDENCE = f"{FAMILY_RANK} family_rank, value_id"


@dataclass(frozen=True)
class ElementPivot:
    """The columns wanted of each element: typed ones by `codes`, and text ones by `titles`.

    Where several families hold a parameter, the earliest family and then the lowest id wins.
    """

    codes: tuple[str, ...] = tuple(COLUMN_TYPES)
    titles: tuple[str, ...] = ()

    def column_of(self, title: str) -> str:
        """The name of the column that holds the parameter with this title."""
        return f"titled_{self.titles.index(title)}"

    def slotted(
        self, source: Warehouse, rows: DataFrame, every_element: bool = False
    ) -> DataFrame:
        """The filled rows of the wanted parameters, with the `code_slot` and `title_slot` of each.

        With `every_element`, the rows of other known parameters stay to keep their elements.
        """
        source.expect_codes(self.codes)
        code_slot = slot_index("code", self.codes).alias("code_slot")
        title_slot = slot_index("title", self.titles).alias("title_slot")
        wanted = "true" if every_element else "code_slot + title_slot > 0"
        slots = dictionary_lookup(
            source, "param_id", code_slot, title_slot, where=wanted
        )
        return slots.attach(
            rows.where("param_value IS NOT NULL"), spread_by="element_id"
        )

    def cells(self, slotted: DataFrame) -> DataFrame:
        """The winning cell of each column; see `first_cells`."""
        return pivot_first_cells(slotted, self._conditions, PRECEDENCE)

    def typed(self, cells: DataFrame) -> DataFrame:
        """The cells' values, each read as its column's type."""
        return cast_cells(cells, self._types)

    def elements(self, slotted: DataFrame) -> DataFrame:
        """The `typed` values of the winning `cells`, from a smaller shuffle; see `first_values`."""
        return pivot_first_values(slotted, self._conditions, self._types, FAMILY_RANK)

    @property
    def _conditions(self) -> dict[str, str]:
        return slot_conditions("code_slot", self.codes) | slot_conditions(
            "title_slot", self._title_columns
        )

    @property
    def _types(self) -> dict[str, str]:
        by_code = {code: COLUMN_TYPES[code] for code in self.codes}
        return by_code | dict.fromkeys(self._title_columns, "string")

    @property
    def _title_columns(self) -> list[str]:
        return [self.column_of(title) for title in self.titles]


def all_elements(
    source: Warehouse, *codes: str, calcs: Lookup | None = None
) -> DataFrame:
    """Each element that has any known value, with the `codes`, of the `calcs`; by default all.

    Where the source has the elements stored, as a snapshot does, nothing is pivoted.
    """
    pivot = ElementPivot(codes or tuple(COLUMN_TYPES))
    stored = source.pivoted("volume_values", calcs)
    rows = source.narrowed("volume_values", calcs) if stored is None else stored
    rows = rows if calcs is None else calcs.restrict(rows, "element_id")
    if stored is not None:
        return rows.select(*ELEMENT_KEY, *pivot.codes)
    return pivot.elements(pivot.slotted(source, rows, every_element=True))


def get_named_elements(source: Warehouse, *codes: str) -> DataFrame:
    """The elements of all calculations that have a structure type, with it and the `codes`."""
    pivot = ElementPivot(("sk_name", *codes))
    if (elements := source.pivoted("volume_values")) is None:
        elements = pivot.typed(
            pivot.cells(pivot.slotted(source, source.table("volume_values")))
        )
    return elements.select(*ELEMENT_KEY, *pivot.codes).where("sk_name IS NOT NULL")


def floor_labels(source: Warehouse) -> DataFrame:
    """Every level name in use, the floor title read from it, and how many elements carry it."""
    labels = dictionary_lookup(source, "param_id", "code", where="code = 'floor_label'")
    return (
        labels.restrict(source.table("volume_values"), "element_id")
        .groupBy(*aliased_columns(floor_label="param_value"))
        .agg(
            *aliased_columns(
                floor_title=floor_title("param_value"),
                elements="count(DISTINCT calc_id, element_id)",
            )
        )
    )
