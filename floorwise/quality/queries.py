"""Data quality reports. Each takes a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.operators.nulls import null_counts
from floorwise.quality import audits, coverage, spelling
from floorwise.sources.warehouse import Source, open_source
from floorwise.volumes.extract import StructuralExtract


def dangling_id_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and dangling foreign keys for every relationship between the tables."""
    return audits.find_dangling_ids(open_source(spark, source))


def element_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each calculation's element count with the count its uploader declared."""
    return audits.compare_element_counts(open_source(spark, source))


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each column of the structural extract."""
    return null_counts(StructuralExtract.of(open_source(spark, source)).wide())


def misspelt_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that differ from their usual spelling by case, whitespace or Latin homoglyphs."""
    return spelling.find_misspelt_values(open_source(spark, source))


def premise_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report which objects and stages the premise reports cover, and why the others are missing."""
    return coverage.premise_coverage(open_source(spark, source))
