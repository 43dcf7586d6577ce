"""The wide-format parts table used as input by all premise reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.errors import UsageError
from floorwise.functions import quoted
from floorwise.operators.lookup import Lookup
from floorwise.operators.pivot import (
    ELEMENT_KEY,
    pivot_first_cells,
    slot_conditions,
    slot_index,
    cast_cells,
)
from floorwise.premises.parameters import PARAMETER_TYPES
from floorwise.sources.warehouse import Warehouse

HAS_VALUE = "param_value IS NOT NULL"


class Premises(Protocol):
    """Interface through which reports query the parts of a set of premise calculations."""

    def parts(self, *parameters: str) -> DataFrame:
        """Return `calc_id`, `element_id` and `parameters` for each part.

        Parts that have none of the requested parameters may be omitted.
        """

    def calc_ids(self) -> DataFrame:
        """Return the distinct `calc_id` values, regardless of which parts they contain."""


@dataclass(frozen=True)
class PremiseValues:
    """Parts in the database's long format, with one row per element and parameter.

    A report needs only a few of the roughly fifty parameters. Spark could prune the unused columns
    of a full pivot but not the underlying rows, so each report pivots only the rows it needs.
    If the source is already `pivoted`, as a snapshot is, the columns are read directly.
    """

    source: Warehouse
    stored: DataFrame
    calcs: Lookup | None = None
    pivoted: DataFrame | None = None

    @classmethod
    def of(cls, source: Warehouse, calcs: Lookup | None = None) -> "PremiseValues":
        """Load the values of the selected `calcs`, or of all calculations by default."""
        table = "premise_values"
        return cls(
            source, source.narrowed(table, calcs), calcs, source.pivoted(table, calcs)
        )

    def rows(self) -> DataFrame:
        """Return the long-format rows of the selected calculations."""
        return self._chosen(self.stored)

    def parts(self, *parameters: str) -> DataFrame:
        return self._pivot(self.stored.where(HAS_VALUE), parameters, "inner")

    def all_parts(self, *parameters: str) -> DataFrame:
        """Return every part, even those with none of the `parameters` (default: all parameters)."""
        return self._pivot(self.stored, parameters or tuple(PARAMETER_TYPES), "left")

    def calc_ids(self) -> DataFrame:
        df = self.stored if self.pivoted is None else self.pivoted
        calc_ids_df = df.select("calc_id").distinct()
        return calc_ids_df if self.calcs is None else self.calcs.restrict(calc_ids_df)

    def ready_made(self, *columns: str) -> DataFrame | None:
        """Select `columns` for every part from `pivoted`, or return None if any is unavailable."""
        if self.pivoted is None or not set(columns) <= set(self.pivoted.columns):
            return None
        return self._chosen(self.pivoted.select(*ELEMENT_KEY, *columns))

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df if self.calcs is None else self.calcs.restrict(df, "element_id")

    def _pivot(self, df: DataFrame, parameters: Sequence[str], how: str) -> DataFrame:
        types = resolve_parameter_types(self.source, parameters)
        if (parts_df := self.ready_made(*types)) is not None:
            return parts_df
        slot_col = slot_index("code", list(types)).alias("slot")
        slot_lookup = dictionary_lookup(
            self.source, "param_id", slot_col, where="slot > 0"
        )
        indexed_df = self._chosen(
            slot_lookup.attach(df, how=how, spread_by="element_id")
        )
        return cast_cells(
            pivot_first_cells(
                indexed_df, slot_conditions("slot", list(types)), "value_id"
            ),
            types,
        )


@dataclass(frozen=True)
class PartsTable:
    """Parts already in wide format, such as a materialized `all_parts` shared by several reports."""

    rows: DataFrame

    def parts(self, *parameters: str) -> DataFrame:
        return self.rows.select(*ELEMENT_KEY, *map(quoted, dict.fromkeys(parameters)))

    def calc_ids(self) -> DataFrame:
        return self.rows.select("calc_id").distinct()


def get_parts_with_placeholders(premises: Premises, *parameters: str) -> DataFrame:
    """Return `parts` plus a null placeholder row per calculation, so aggregations include each one."""
    return premises.parts(*parameters).unionByName(
        premises.calc_ids(), allowMissingColumns=True
    )


def resolve_parameter_types(
    source: Warehouse, parameters: Sequence[str]
) -> dict[str, str]:
    """Map each parameter to its declared type, defaulting to string for other dictionary codes."""
    dictionary_codes = (
        entry.code for entry in source.dictionary() if entry.kind == "premise"
    )
    known_types = dict.fromkeys(dictionary_codes, "string") | PARAMETER_TYPES
    unknown = [name for name in parameters if name not in known_types]
    if unknown:
        raise UsageError(
            f"unknown parameters {unknown}; choose from {', '.join(sorted(known_types))}"
        )
    source.expect_codes(parameters)
    return {name: known_types[name] for name in parameters}
