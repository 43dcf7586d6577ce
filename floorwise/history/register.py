"""A persistent, incrementally loaded register of all current and removed lots of each model."""

from pyspark.sql import DataFrame, SparkSession

from floorwise.functions import aliased_columns
from floorwise.history.lots import MODEL_LOT_KEY
from floorwise.operators.lookup import Lookup
from floorwise.premises.parts import PremiseValues
from floorwise.premises.saleable import saleable_lots
from floorwise.sinks.folder import Folder
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.sources.warehouse import Warehouse

MODEL_KEY = ("model_id",)

# Order versions by these two columns instead of `seq`, which shifts when a version arrives late.
VERSION_EXPR = "struct(version_index, model_version_id)"
VERSION_TYPE = "struct<version_index bigint, model_version_id string>"

# In addition to its lot rows, a model has one marker row per loaded version, with only `loaded` set.
SCHEMA = (
    f"model_id string, loaded {VERSION_TYPE}, sale_group string, premise_no string, "
    "first_version bigint, is_removed boolean, "
    f"latest struct<version {VERSION_TYPE}, parts_area double, full_area double>"
)


class LotRegister:
    """Stores each lot's first and last version, latest areas and soft-delete flag.

    Merges use only min and max, so loads are idempotent and may overlap or arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            Folder(spark, folder), MODEL_KEY, SCHEMA, spread_by="premise_no"
        )

    def lots(self) -> DataFrame:
        """Return the registered lots as of the last completed load."""
        return (
            self._table.read()
            .where("premise_no IS NOT NULL")
            .selectExpr(
                *MODEL_LOT_KEY,
                "first_version",
                "latest.version.version_index AS last_version",
                "latest.parts_area",
                "latest.full_area",
                "is_removed",
            )
        )

    def not_yet_loaded(self, snapshots: Lookup) -> Lookup:
        """Return the `snapshots` that no completed load has ingested."""
        loaded_df = (
            self._table.read()
            .where("loaded IS NOT NULL")
            .select("loaded.model_version_id")
        )
        return snapshots.with_rows(
            snapshots.rows.join(loaded_df, "model_version_id", "left_anti")
        )

    def load(self, source: Warehouse, snapshots: Lookup) -> None:
        """Upsert premise `snapshots`, processing only their values and their models' rows."""
        snapshots = source.choice(snapshots.rows)
        model_lookup = Lookup(
            snapshots.rows.select("model_id"), MODEL_KEY, snapshots.is_small
        )
        existing_df = model_lookup.restrict(self._table.read(), "premise_no")
        versions_df = (
            snapshots.rows.select("model_id", *aliased_columns(loaded=VERSION_EXPR))
            .union(existing_df.where("loaded IS NOT NULL").select("model_id", "loaded"))
            .distinct()
        )
        incoming_df = _build_register_rows(source, snapshots)
        lots_df = (
            incoming_df.union(
                existing_df.where("premise_no IS NOT NULL").select(*incoming_df.columns)
            )
            .groupBy(*MODEL_LOT_KEY)
            .agg(
                *aliased_columns(
                    first_version="min(first_version)", latest="max(latest)"
                )
            )
        )
        latest_versions_df = versions_df.groupBy("model_id").agg(
            *aliased_columns(newest="max(loaded)")
        )
        joined_df = model_lookup.with_rows(latest_versions_df).attach(lots_df)
        flagged_df = joined_df.select(
            *lots_df.columns, *aliased_columns(is_removed="latest.version < newest")
        )
        self._table.upsert(
            versions_df.unionByName(flagged_df, allowMissingColumns=True)
        )


def _build_register_rows(source: Warehouse, snapshots: Lookup) -> DataFrame:
    """Return one unmerged register row per lot and snapshot."""
    lots_df = snapshots.attach(
        saleable_lots(PremiseValues.of(source, snapshots), "full_area")
    )
    latest_expr = f"struct({VERSION_EXPR} AS version, parts_area, full_area)"
    return lots_df.select(
        *MODEL_LOT_KEY,
        *aliased_columns(first_version="version_index", latest=latest_expr),
    )
