"""Catalog report entry points. Each takes a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog import current, directory, models, sheets
from floorwise.catalog.snapshots import SNAPSHOT_COLUMNS, snapshot_lookup
from floorwise.sources.warehouse import Source, open_source


def catalog_chain(spark: SparkSession, source: Source) -> DataFrame:
    """List the catalog hierarchy from object and stage to calculation, with nulls where missing."""
    return models.build_catalog_hierarchy(open_source(spark, source))


def active_models(spark: SparkSession, source: Source) -> DataFrame:
    """List the active premise and volume models configured in the object sheet."""
    return models.active_models(open_source(spark, source))


def current_premise_calcs(
    spark: SparkSession, source: Source, *, version: int = current.LATEST_VERSION
) -> DataFrame:
    """List the premise calculation that reports use for each object and stage."""
    return current.premise_choice(open_source(spark, source), version=version)


def current_volume_calcs(spark: SparkSession, source: Source) -> DataFrame:
    """List the calculation that reports use for each configured volume model."""
    return current.volume_choice(open_source(spark, source))


def version_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """List model versions with stored values, with their sequence number and calculation."""
    return snapshot_lookup(open_source(spark, source)).rows.select(*SNAPSHOT_COLUMNS)


def floor_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List the sections and floors of the configured objects, with morphotypes and floor types."""
    return directory.build_floor_directory(open_source(spark, source))


def object_releases(spark: SparkSession, source: Source) -> DataFrame:
    """List the product release for each object name in the object sheet."""
    return directory.release_lookup_by_name(open_source(spark, source)).rows


def structure_sheet_check(spark: SparkSession, source: Source) -> DataFrame:
    """Flag structure sheet rows that are incomplete, duplicated or use unknown titles."""
    validated_df = sheets.validate_structure_sheet(open_source(spark, source))
    return validated_df.select(
        "row_no", "sk_name", "status", "unknown_titles", "is_repeat"
    )


def object_sheet_check(spark: SparkSession, source: Source) -> DataFrame:
    """Flag object sheet rows that match no structural data, and report the reason."""
    return sheets.validate_object_sheet(open_source(spark, source))
