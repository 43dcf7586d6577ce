"""Validating the lots of the selected premise models before reports are published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    LATEST_VERSION,
    premise_calc_lookup,
    join_object_stage,
)
from floorwise.catalog.models import OBJECT_STAGE_KEY
from floorwise.functions import aliased_columns
from floorwise.premises.acceptance import (
    ACCEPTANCE_PARAMETERS,
    find_lot_violations,
    get_lots_with_location,
)
from floorwise.premises.parts import PartsTable, PremiseValues
from floorwise.session import materialize_as_parquet
from floorwise.sinks.csv import publish_csv
from floorwise.sinks.editions import open_output_editions
from floorwise.sources.warehouse import Source, open_source


def lot_acceptance_job(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
    folder: str | None = None,
) -> DataFrame:
    """Find the lots whose numbering or conflicting parts would silently distort the reports.

    Writes `findings` as CSV and returns it. Also writes `counts`, with the number of checked and
    faulty lots for every selected object and stage, including zero counts.
    """
    source = open_source(spark, source)
    calcs = premise_calc_lookup(source, objects, stage, version)
    parts = PartsTable(
        materialize_as_parquet(
            PremiseValues.of(source, calcs).parts(*ACCEPTANCE_PARAMETERS)
        )
    )
    lots = materialize_as_parquet(get_lots_with_location(parts))
    findings = materialize_as_parquet(
        join_object_stage(calcs, find_lot_violations(parts, lots))
    )
    faulty_lot_count = aliased_columns(
        faulty_lots="count(DISTINCT sale_group, premise_no)"
    )
    counts = (
        calcs.rows.select(*OBJECT_STAGE_KEY, "calc_id")
        .join(
            lots.groupBy("calc_id").agg(*aliased_columns(checked_lots="count(*)")),
            "calc_id",
            "left",
        )
        .join(findings.groupBy("calc_id").agg(*faulty_lot_count), "calc_id", "left")
        .fillna(0)
    )
    tables = {"findings": findings.drop("calc_id"), "counts": counts.drop("calc_id")}
    publish_csv(open_output_editions(spark, folder, "acceptance"), tables)
    return tables["findings"]
