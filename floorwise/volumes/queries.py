"""Entry points for structural reports; each reads a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.session import materialize
from floorwise.sources.warehouse import Source, open_source
from floorwise.volumes import comparisons, elements, standards
from floorwise.volumes.extract import StructuralExtract
from floorwise.volumes.inferred import inferred_extract


def _open_extract(spark: SparkSession, source: Source) -> StructuralExtract:
    return StructuralExtract.of(open_source(spark, source))


def _materialize_peer_totals(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(
        floor_sums(spark, source).select(*standards.PEER_GROUP_KEY, "total")
    )


def volume_elements(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per structural element, across all calculations."""
    return elements.all_elements(open_source(spark, source))


def floor_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct free-text floor label with its floor title and element count."""
    return elements.floor_labels(open_source(spark, source))


def recognized_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parameter rows, with titles, of current elements of configured structure types."""
    return _open_extract(spark, source).values()


def floor_sums(
    spark: SparkSession, source: Source, *, parameter: str | None = None
) -> DataFrame:
    """Sum each structure type's main quantity, or the parameter titled `parameter`, per floor."""
    return standards.floor_sums(_open_extract(spark, source), parameter)


def volume_standards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean quantity per floor by structure type, morphotype and floor type."""
    return standards.compute_standards(floor_sums(spark, source))


def floor_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, quartiles and maximum of the floor sums underlying each standard."""
    return standards.floor_distribution(_materialize_peer_totals(spark, source))


def robust_standards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute standards excluding outlier floors, more than three deviations from their peers."""
    return standards.robust_standards(_materialize_peer_totals(spark, source))


def worst_deviations(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the floors that deviate most from their standard, for each structure type."""
    source = open_source(spark, source)
    sums_df = materialize(floor_sums(spark, source))
    deviations_df = standards.compute_deviations(
        source, sums_df, standards.build_standards_lookup(sums_df)
    )
    return standards.worst_deviations(deviations_df, limit)


def missing_structures(
    spark: SparkSession, source: Source, *, min_percent: int = 75
) -> DataFrame:
    """Find floors that lack a structure type present on most comparable floors."""
    return standards.missing_structures(
        materialize(floor_sums(spark, source)), min_percent
    )


def stage_quantity_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each structure type's change in volume between the design and working stages."""
    return comparisons.stage_quantity_drift(_open_extract(spark, source))


def frequent_marks(
    spark: SparkSession, source: Source, *, min_percent: int = 2
) -> DataFrame:
    """Find product marks common enough within a structure type to be worth standardising."""
    return comparisons.frequent_marks(_open_extract(spark, source), min_percent)


def quantity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of each quantity per structure type, as a baseline for unit errors."""
    return comparisons.quantity_quantiles(open_source(spark, source))


def unit_error_audit(
    spark: SparkSession, source: Source, *, min_factor: int = 10
) -> DataFrame:
    """Find elements whose volume is at least `min_factor` times above or below area * thickness."""
    return comparisons.find_unit_errors(open_source(spark, source), min_factor)


def volumes_extract_inferred(spark: SparkSession, source: Source) -> DataFrame:
    """Return the structural extract with one column per parameter title and inferred types."""
    return inferred_extract(_open_extract(spark, source))
