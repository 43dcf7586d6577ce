"""Track lots across a model's snapshots, keyed by sale group and premise number."""

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import round_number
from floorwise.history.steps import STEP_KEY, expand_to_step_sides
from floorwise.operators.lookup import Lookup
from floorwise.operators.runs import group_consecutive_runs
from floorwise.premises.parts import Premises
from floorwise.premises.saleable import LOT_KEY, saleable_lots

MODEL_LOT_KEY = ("model_id", "sale_group", "premise_no")


def get_lot_changes(snapshots: Lookup, premises: Premises) -> DataFrame:
    """Return the lots added, removed or resized in each snapshot after a model's first."""
    change_type = """CASE WHEN old_area IS NULL THEN 'added'
                     WHEN new_area IS NULL THEN 'removed'
                     ELSE 'resized' END"""
    area_aggs = aliased_columns(
        old_area="max(if(is_new, NULL, area))", new_area="max(if(is_new, area, NULL))"
    )
    return (
        expand_to_step_sides(snapshots, _get_lot_areas(premises))
        .where("seq > 1")
        .groupBy(*STEP_KEY, "sale_group", "premise_no")
        .agg(*area_aggs)
        .where("old_area IS DISTINCT FROM new_area")
        .select(
            *STEP_KEY,
            "sale_group",
            "premise_no",
            *aliased_columns(change=change_type),
            "old_area",
            "new_area"
        )
    )


def build_area_periods(snapshots: Lookup, premises: Premises) -> DataFrame:
    """Return one validity period (SCD type 2) per lot and run of snapshots with the same area.

    `valid_to` is the upload time of the next snapshot, or null if there is none yet.
    """
    lots_df = snapshots.attach(_get_lot_areas(premises))
    period_aggs = aliased_columns(
        first_seq="min(seq)",
        last_seq="max(seq)",
        valid_from="min_by(created_at, seq)",
        valid_to="max_by(next_created_at, seq)",
    )
    return (
        group_consecutive_runs(lots_df, (*MODEL_LOT_KEY, "area"), "seq")
        .agg(*period_aggs)
        .select(
            *MODEL_LOT_KEY, "first_seq", "last_seq", "area", "valid_from", "valid_to"
        )
    )


def _get_lot_areas(premises: Premises) -> DataFrame:
    return saleable_lots(premises).select(
        *LOT_KEY, *aliased_columns(area=round_number("parts_area"))
    )
