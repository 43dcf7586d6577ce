"""Jobs that incrementally update stored tables, to be scheduled after uploads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.history.register import LotRegister
from floorwise.sources.warehouse import Source, open_source
from floorwise.volumes.floor_store import FloorSumStore, compare_standards

log = logging.getLogger(__name__)


def update_lot_register(
    spark: SparkSession, source: Source, *, folder: str
) -> DataFrame:
    """Load the premise versions missing from the lot register in `folder`, and return its lots."""
    source = open_source(spark, source)
    register = LotRegister(spark, folder)
    pending_snapshots = register.not_yet_loaded(
        snapshot_lookup(source, ["premise"])
    ).materialized()
    if pending_snapshots.rows.isEmpty():
        log.info("the lot register is up to date")
    else:
        register.load(source, pending_snapshots)
    return register.lots()


def refresh_standards(spark: SparkSession, source: Source, *, folder: str) -> DataFrame:
    """Refresh the floor sums stored in `folder`, and return the standards before and after."""
    store = FloorSumStore(spark, folder)
    previous_sums_df = store.sums()
    if not store.refresh(open_source(spark, source)):
        log.info("the floor sums are up to date")
    return compare_standards(previous_sums_df, store.sums())
