"""Looking up premises by number in a selected version of the models."""

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.dictionary import DESIGN_STAGE
from floorwise.errors import UsageError
from floorwise.functions import quoted
from floorwise.premises.parts import PremiseValues
from floorwise.sources.warehouse import Source, open_source


def premise_lookup_job(
    spark: SparkSession,
    source: Source,
    *,
    objects: Sequence[str] | None = None,
    stage: str = DESIGN_STAGE,
    version: int = 3,
    pattern: str = "Ж3.3.2",
    parameters: Sequence[str] = ("name", "floor", "part_no", "flat_index"),
) -> DataFrame:
    """Return `parameters` for the parts whose room number contains a match of the regex `pattern`.

    Any premise parameter in the dictionary can be selected by its code; undeclared ones are returned
    as strings. An unknown parameter or a malformed pattern is rejected before any values are read.
    """
    _validate_regex(spark, pattern)
    source = open_source(spark, source)
    calcs = premise_calc_lookup(source, objects, stage, version)
    parts = PremiseValues.of(source, calcs).parts("room_no", *parameters)
    matches = calcs.attach(
        parts.where(F.col("room_no").rlike(pattern)), spread_by="element_id"
    )
    return matches.select("construction_object_id", *map(quoted, parts.columns))


def _validate_regex(spark: SparkSession, pattern: str) -> None:
    """Validate the pattern by running it in Spark, which uses Java's regex syntax, not Python's."""
    try:
        spark.sql("VALUES ('')").select(F.col("col1").rlike(pattern)).first()
    except PySparkException as error:
        raise UsageError(f"{pattern!r} is not a valid regular expression") from error
