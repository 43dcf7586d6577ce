"""Streaming validation of premise parameter rows; invalid rows are quarantined with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import as_double, as_int
from floorwise.operators.lookup import Lookup
from floorwise.premises.parameters import (
    AREA_PARAMETERS,
    FLAG_PARAMETERS,
    INTEGER_PARAMETERS,
)
from floorwise.sources.schemas import SCHEMAS
from floorwise.sources.warehouse import Warehouse
from floorwise.streaming.monitor import Monitor

VERDICT_EXPR = f"""CASE WHEN is_known_calc IS NULL THEN 'unknown_calc'
                   WHEN is_whole IS NULL THEN 'unknown_parameter'
                   WHEN coalesce(param_value, '') = '' THEN 'no_value'
                   WHEN is_whole AND {as_int("param_value")} IS NULL THEN 'not_a_number'
                   WHEN is_area AND {as_double("param_value")} IS NULL THEN 'not_a_number'
                   ELSE 'ok' END"""


def with_verdict(premise_values: DataFrame, source: Warehouse) -> DataFrame:
    """Add a `verdict` column to batch or streaming rows, using the first matching rule."""
    known_calcs = source.table("calcs").selectExpr("calc_id", "true AS is_known_calc")
    calc_lookup = Lookup(known_calcs, ("calc_id",), source.is_small("calcs"))
    type_flags = aliased_columns(
        is_whole=f"code IN {(*INTEGER_PARAMETERS, *FLAG_PARAMETERS)}",
        is_area=f"code IN {AREA_PARAMETERS}",
    )
    enriched_df = premise_values
    for lookup in (calc_lookup, dictionary_lookup(source, "param_id", *type_flags)):
        enriched_df = lookup.attach(enriched_df, how="left", spread_by="element_id")
    return enriched_df.select(
        *premise_values.columns, *aliased_columns(verdict=VERDICT_EXPR)
    )


class ValueValidation(Monitor):
    """Route each incoming row, unchanged, to either the accepted or the quarantine table.

    The two tables are partitions of one sink, so a batch is committed to both or neither.
    """

    def start(self, premise_values: DataFrame, source: Warehouse) -> StreamingQuery:
        """Start the query, validating against the calculations and parameters in `source`."""
        outcome = F.expr("if(verdict = 'ok', 'accepted', 'quarantine')")
        validated_df = with_verdict(premise_values, source).withColumn(
            "outcome", outcome
        )
        return self._start_appending(validated_df, "outcome")

    def accepted(self) -> DataFrame:
        return self._written().where("outcome = 'accepted'").drop("outcome", "verdict")

    def quarantine(self) -> DataFrame:
        return self._written().where("outcome = 'quarantine'").drop("outcome")

    def result(self) -> DataFrame:
        """Return the number of rows written per calculation and verdict."""
        return (
            self._written()
            .groupBy("calc_id", "verdict")
            .agg(*aliased_columns(row_count="count(*)"))
        )

    def _written(self) -> DataFrame:
        input_ddl = SCHEMAS["premise_values"].toDDL()
        return self._appended(f"{input_ddl}, verdict string, outcome string")
