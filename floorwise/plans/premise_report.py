"""Running a single premise report for selected objects instead of every stored calculation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    LATEST_VERSION,
    premise_calc_lookup,
    join_object_stage,
)
from floorwise.errors import UsageError
from floorwise.premises import queries
from floorwise.premises.parts import PremiseValues
from floorwise.reports import discover_reports
from floorwise.sources.warehouse import Source, open_source

PREMISE_REPORTS = discover_reports(queries)


def premise_report_job(
    spark: SparkSession,
    source: Source,
    *,
    report: str,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
) -> DataFrame:
    """Run one premise report, such as cost_calculator, for the selected objects, stage and version."""
    if report not in PREMISE_REPORTS:
        raise UsageError(
            f"unknown report {report!r}; choose from {', '.join(PREMISE_REPORTS)}"
        )
    source = open_source(spark, source)
    calcs = premise_calc_lookup(source, objects, stage, version)
    filtered_source = source.replacing(
        premise_values=PremiseValues.of(source, calcs).rows()
    )
    return join_object_stage(calcs, PREMISE_REPORTS[report](spark, filtered_source))
