"""Query models by stage and select those configured in the object sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import join_title
from floorwise.sources.warehouse import Warehouse

OBJECT_STAGE_KEY = ("construction_object_id", "stage")

# A premise model is active unless archived; a volume model is active only if `is_archived` is null.
IS_ACTIVE_PREMISE_MODEL = "(model_type = 'premise' AND is_archived IS NOT TRUE)"
IS_ACTIVE_VOLUME_MODEL = "(model_type = 'volumes' AND is_archived IS NULL)"


def get_models_with_stage(source: Warehouse, how: str = "inner") -> DataFrame:
    """Return models with their `stage` title. A left join keeps models with an unknown stage."""
    return join_title(source, source.table("bim_models"), "stage_id", "stage", how)


def get_object_names(source: Warehouse, *group_keys: str) -> DataFrame:
    """Return the minimum `object_name` per group, ignoring object sheet rows with nulls."""
    objects_df = source.table("object_sheet").dropna()
    return objects_df.groupBy(*group_keys).agg(
        F.min("object_name").alias("object_name")
    )


def active_models(source: Warehouse) -> DataFrame:
    """Return active premise and volume models for the objects and stages in the object sheet."""
    return (
        get_models_with_stage(source)
        .where(f"{IS_ACTIVE_PREMISE_MODEL} OR {IS_ACTIVE_VOLUME_MODEL}")
        .join(get_object_names(source, *OBJECT_STAGE_KEY), list(OBJECT_STAGE_KEY))
        .select(
            "model_id",
            "construction_object_id",
            "object_name",
            "stage",
            "model_name",
            "model_type",
        )
    )


def build_catalog_hierarchy(source: Warehouse) -> DataFrame:
    """Left-join every model to its versions and their calculations, with nulls where missing."""
    calcs_df = source.table("calcs").withColumnRenamed("created_at", "calc_created_at")
    return (
        get_models_with_stage(source, how="left")
        .join(source.table("model_versions"), "model_id", "left")
        .join(calcs_df, "model_version_id", "left")
        .select(
            *OBJECT_STAGE_KEY,
            "model_id",
            "model_name",
            "model_type",
            "is_archived",
            "model_version_id",
            "version_index",
            "calc_id",
            "calc_type",
            "calc_created_at",
        )
    )
