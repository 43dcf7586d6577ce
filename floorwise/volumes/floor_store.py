"""Persisted floor sums, refreshed incrementally for only the objects affected by new uploads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup
from floorwise.sinks.folder import Folder
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract
from floorwise.volumes.standards import FLOOR_SUM_KEY, PEER_GROUP_KEY, floor_sums

OBJECT_ID = "construction_object_id"

# In addition to its floor sums, an object has one lineage row (only `calc_id` set) per source
# calculation. An object with no remaining calculations keeps one tombstone row of nulls.
SCHEMA = (
    "construction_object_id string, calc_id string, sk_name string, section string, "
    "floor_title string, morphotype string, floor_type string, measure string, total double"
)


class FloorSumStore:
    """Floor sums keyed by object, stored with the ids of their source calculations.

    Only a change of calculations triggers recomputation. After editing the structure sheet or the
    directories, create a store in a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            Folder(spark, folder), (OBJECT_ID,), SCHEMA, spread_by="section"
        )

    def sums(self) -> DataFrame:
        """Return a snapshot of the floor sums that is unaffected by later refreshes."""
        sums_df = self._table.read().where("sk_name IS NOT NULL")
        return sums_df.select(*FLOOR_SUM_KEY, "measure", "total")

    def refresh(self, source: Warehouse) -> bool:
        """Upsert the objects whose current calculations changed; return False if none did."""
        extract = StructuralExtract.of(source)
        current_calcs = extract.calcs.rows.select(OBJECT_ID, "calc_id")
        stored_calcs = (
            self._table.read().where("calc_id IS NOT NULL").select(OBJECT_ID, "calc_id")
        )
        symmetric_diff = (
            current_calcs.union(stored_calcs)
            .groupBy(OBJECT_ID, "calc_id")
            .count()
            .where("count = 1")
        )
        changed_objects = Lookup.measured(
            symmetric_diff.select(OBJECT_ID).distinct(), (OBJECT_ID,)
        )
        if changed_objects.rows.isEmpty():
            return False
        calcs = source.choice(changed_objects.restrict(extract.calcs.rows))
        lineage_df = changed_objects.rows.join(current_calcs, OBJECT_ID, "left")
        sums_df = floor_sums(replace(extract, calcs=calcs))
        self._table.upsert(lineage_df.unionByName(sums_df, allowMissingColumns=True))
        return True


def compare_standards(old_sums: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Compare each peer group's floor count and standard between two snapshots of floor sums."""
    combined_df = old_sums.withColumn("is_new", F.lit(False)).unionByName(
        new_sums.withColumn("is_new", F.lit(True))
    )
    return combined_df.groupBy(*PEER_GROUP_KEY).agg(
        *aliased_columns(
            old_floors="count_if(NOT is_new)",
            new_floors="count_if(is_new)",
            old_standard="avg(total) FILTER (WHERE NOT is_new)",
            new_standard="avg(total) FILTER (WHERE is_new)",
        )
    )
