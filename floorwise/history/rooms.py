"""Diff every room's stored parameters between consecutive snapshots."""

from pyspark.sql import DataFrame

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.functions import aliased_columns
from floorwise.history.steps import expand_to_step_sides
from floorwise.operators.lookup import Lookup
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.premises.parts import HAS_VALUE, PremiseValues
from floorwise.session import materialize_as_parquet

# The room key is a struct so that joins are null-safe on the part number.
ROOM_STEP_KEY = ["model_id", "seq", "room"]


def build_change_log(snapshots: Lookup, values: PremiseValues) -> DataFrame:
    """Return one row per step for each added or removed room and each other room's changed parameter.

    Elements with the same room and part number count as one room, which takes the first stored
    value of each parameter. Values are compared as raw strings.
    """
    rooms_df = materialize_as_parquet(
        values.parts("room_no", "part_no")
        .where("room_no IS NOT NULL")
        .selectExpr(*ELEMENT_KEY, "struct(room_no, part_no) AS room")
    )
    change_type = (
        "if(bool_and(is_new), 'room_added', if(bool_or(is_new), NULL, 'room_removed'))"
    )
    added_or_removed_df = (
        expand_to_step_sides(snapshots, rooms_df, "element_id")
        .where("seq > 1")
        .groupBy(*ROOM_STEP_KEY)
        .agg(*aliased_columns(change=change_type))
        .where("change IS NOT NULL")
    )
    return (
        _get_changed_cells(snapshots, values, rooms_df)
        .join(added_or_removed_df, ROOM_STEP_KEY, "left_anti")
        .unionByName(added_or_removed_df, allowMissingColumns=True)
        .select(
            "model_id", "seq", "room.*", "title", "change", "old_value", "new_value"
        )
    )


def _get_changed_cells(
    snapshots: Lookup, values: PremiseValues, rooms_df: DataFrame
) -> DataFrame:
    room_values_df = values.rows().where(HAS_VALUE).join(rooms_df, list(ELEMENT_KEY))
    params_df = dictionary_lookup(values.source, "param_id", "title").attach(
        room_values_df, spread_by="element_id"
    )
    first_value_aggs = aliased_columns(
        old_value="min_by(param_value, value_id) FILTER (WHERE NOT is_new)",
        new_value="min_by(param_value, value_id) FILTER (WHERE is_new)",
    )
    change_type = (
        "if(old_value IS NULL, 'set', if(new_value IS NULL, 'cleared', 'changed'))"
    )
    return (
        expand_to_step_sides(snapshots, params_df, "element_id")
        .where("seq > 1")
        .groupBy(*ROOM_STEP_KEY, "title")
        .agg(*first_value_aggs)
        .where("old_value IS DISTINCT FROM new_value")
        .select("*", *aliased_columns(change=change_type))
    )
