"""Sales reports. Each takes a source and returns a DataFrame, using design-stage models."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.sales import lots
from floorwise.sales.clusters import cluster_lots
from floorwise.sales.outdated import find_outdated_areas
from floorwise.sales.reconciliation import compute_area_deltas, summarize_reconciliation
from floorwise.sources.schemas import LOT_AREA_COLUMNS
from floorwise.sources.warehouse import Source, open_source


def crm_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the CRM export as typed lots."""
    return lots.crm_lots(open_source(spark, source).table("crm_export"))


def model_lots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lots of each object's current model, mapped to the CRM's schema."""
    return lots.model_lots(open_source(spark, source))


def crm_area_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Return all five area differences for lots present in both systems."""
    source = open_source(spark, source)
    model_df = lots.model_lots(source, *lots.MATCH_COLUMNS, *LOT_AREA_COLUMNS)
    return compute_area_deltas(crm_lots(spark, source), model_df)


def crm_lot_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group the lots of both systems into clusters that must be resolved together."""
    source = open_source(spark, source)
    return cluster_lots(
        crm_lots(spark, source), lots.model_lots(source, *lots.MATCH_COLUMNS)
    )


def crm_reconciliation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how well the two systems agree per object and lot kind."""
    source = open_source(spark, source)
    return summarize_reconciliation(
        crm_lots(spark, source), lots.model_lots(source, *lots.MATCH_COLUMNS)
    )


def crm_outdated_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Return mismatched CRM areas with the earlier model version they match, if any."""
    return find_outdated_areas(open_source(spark, source))
