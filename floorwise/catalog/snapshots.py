"""Model snapshots: historical model versions whose values are still stored."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.operators.lookup import Lookup
from floorwise.operators.picks import first_per_group
from floorwise.sources.schemas import VALUE_TABLES
from floorwise.sources.warehouse import Warehouse

SNAPSHOT_COLUMNS = (
    "model_id",
    "seq",
    "model_type",
    "model_version_id",
    "version_index",
    "created_at",
    "calc_id",
)

# Same rule as current reports: latest calculation for volume versions, earliest for premise ones.
CALC_PRIORITY_ORDER = (
    "if(model_type = 'volumes', calculated_at, NULL) DESC NULLS LAST, "
    "calculated_at NULLS LAST, calc_id"
)


def snapshot_lookup(
    source: Warehouse, model_types: Sequence[str] = tuple(VALUE_TABLES)
) -> Lookup:
    """Build a lookup, keyed by `calc_id`, of model versions that have a calculation with values.

    `seq` numbers each model's snapshots from 1 in version order. `next_version_index` and
    `next_created_at` refer to the next snapshot and are null for the last one. Archived models
    are included.
    """
    versions_df = source.table("model_versions")
    models_df = source.table("bim_models").select("model_id", "model_type")
    calcs_df = reduce(
        DataFrame.union,
        (_get_calcs_with_values(source, model_type) for model_type in model_types),
    )
    candidates_df = calcs_df.join(versions_df, "model_version_id").join(
        models_df, ["model_id", "model_type"]
    )
    version_window = Window.partitionBy("model_id").orderBy(
        "version_index", "model_version_id"
    )
    snapshots_df = (
        first_per_group(candidates_df, ["model_version_id"], CALC_PRIORITY_ORDER)
        .withColumn("seq", F.row_number().over(version_window))
        .select(
            *SNAPSHOT_COLUMNS,
            F.lead("version_index").over(version_window).alias("next_version_index"),
            F.lead("created_at").over(version_window).alias("next_created_at"),
        )
    )
    return Lookup(snapshots_df, ("calc_id",), source.is_small("calcs"))


def _get_calcs_with_values(source: Warehouse, model_type: str) -> DataFrame:
    calc_ids_df = source.table(VALUE_TABLES[model_type]).select("calc_id").distinct()
    return (
        source.table("calcs")
        .where(f"calc_type = '{model_type}'")
        .join(calc_ids_df, "calc_id")
        .selectExpr(
            "calc_id",
            "model_version_id",
            "calc_type AS model_type",
            "created_at AS calculated_at",
        )
    )
