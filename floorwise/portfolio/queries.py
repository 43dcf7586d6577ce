"""Entry points for the portfolio reports. Each takes a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.portfolio import intensity, totals
from floorwise.portfolio.analogues import find_analogues
from floorwise.sources.warehouse import Source, open_source


def portfolio_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return current lot counts and saleable area by stage, release and sale group, with subtotals."""
    return totals.rollup_lots(open_source(spark, source))


def portfolio_month_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return lot counts and saleable area by stage at each month end since the first upload."""
    return totals.month_end_totals(open_source(spark, source))


def material_intensity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each object's structural volume per square metre, by material."""
    return intensity.compute_material_intensity(open_source(spark, source))


def analogue_objects(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """For each object, return the objects in the same stage with the most similar area programme."""
    return find_analogues(open_source(spark, source), limit)
