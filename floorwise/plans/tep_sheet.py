"""Jobs that build the technical-economic (TEP) sheets of the selected models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    LATEST_VERSION,
    premise_calc_lookup,
    join_object_stage,
)
from floorwise.catalog.dictionary import DESIGN_STAGE
from floorwise.premises import tep
from floorwise.premises.cells import checked_parts
from floorwise.premises.parts import PremiseValues
from floorwise.session import materialize
from floorwise.sources.warehouse import Source, open_source


def tep_sheet_job(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str | None = None,
    version: int = LATEST_VERSION,
    strict: bool = False,
) -> DataFrame:
    """Compute the 48 technical-economic measures per object and stage, by section and in total.

    Duplicate cells are logged, or raise an error if `strict` is set.
    """
    source = open_source(spark, source)
    calc_lookup = premise_calc_lookup(source, objects, stage, version)
    premise_values = PremiseValues.of(source, calc_lookup)
    parts = checked_parts(
        premise_values, "section_no", *tep.ALL_MEASURES.parameters, strict=strict
    )
    return join_object_stage(calc_lookup, tep.build_tep_sheet(parts)).drop("calc_id")


def object_tep_sheet(
    spark: SparkSession,
    source: Source,
    *,
    construction_object_id: str,
    stage: str = DESIGN_STAGE,
    version: int = LATEST_VERSION,
) -> DataFrame:
    """Return one object's technical-economic sheet with a column per section and a total column."""
    object_ids = [construction_object_id]
    sheet_df = tep_sheet_job(
        spark, source, objects=object_ids, stage=stage, version=version
    )
    return tep.object_sheet(materialize(sheet_df), construction_object_id, stage)
