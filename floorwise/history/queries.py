"""Version history queries. Each reads a source and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.history import lineage
from floorwise.history.lots import build_area_periods, get_lot_changes
from floorwise.history.quantities import compute_quantity_trend
from floorwise.history.rooms import build_change_log
from floorwise.history.steps import IS_IN_A_STEP, STEP_KEY
from floorwise.premises.parts import PremiseValues
from floorwise.sources.warehouse import Source, open_source
from floorwise.volumes.elements import all_elements, get_named_elements


def lot_version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lots added, removed or resized in each stored version of a premise model."""
    source = open_source(spark, source)
    return get_lot_changes(
        snapshot_lookup(source, ["premise"]), PremiseValues.of(source)
    )


def lot_area_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's areas as validity periods, for point-in-time lookups."""
    source = open_source(spark, source)
    return build_area_periods(
        snapshot_lookup(source, ["premise"]), PremiseValues.of(source)
    )


def premise_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored parameters that each version set, cleared or changed, per room."""
    source = open_source(spark, source)
    snapshots = source.choice(snapshot_lookup(source, ["premise"]).rows)
    return build_change_log(snapshots, PremiseValues.of(source, snapshots))


def quantity_version_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the element count and volume per structure type and stored volume model version."""
    source = open_source(spark, source)
    return compute_quantity_trend(
        snapshot_lookup(source, ["volumes"]), get_named_elements(source, "volume")
    )


def element_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the structural elements that each version kept, modified, added or removed."""
    source = open_source(spark, source)
    comparable_df = snapshot_lookup(source, ["volumes"]).rows.where(IS_IN_A_STEP)
    snapshots = source.choice(
        comparable_df.select("calc_id", *STEP_KEY, "next_version_index")
    )
    # If the lookup is too large to broadcast, join it to the elements, not their many value rows.
    elements_df = all_elements(source, calcs=snapshots if snapshots.is_small else None)
    return lineage.element_lineage(snapshots, elements_df)
