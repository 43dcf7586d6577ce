"""Current and month-end lot counts and saleable area for the whole portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.directory import release_lookup_by_object
from floorwise.catalog.models import get_models_with_stage
from floorwise.catalog.snapshots import snapshot_lookup
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.functions.text import MISSING_LABEL
from floorwise.functions.times import utc_month
from floorwise.premises.parts import Premises, PremiseValues
from floorwise.premises.saleable import saleable_lots
from floorwise.sources.warehouse import Warehouse


def rollup_lots(source: Warehouse) -> DataFrame:
    """Roll up current lots by stage, release and sale group.

    `rollup_level` is 0 for sale group rows, 1 for release subtotals and 2 for stage subtotals.
    There is no grand total, because the stages describe the same buildings.
    """
    calc_lookup = premise_calc_lookup(source)
    calc_totals_df = calc_lookup.attach(
        _aggregate_lot_totals(PremiseValues.of(source, calc_lookup), "sale_group")
    )
    group_columns = ["stage", "release_name", "sale_group"]
    agg_exprs = aliased_columns(
        rollup_level="int(grouping(release_name) + grouping(sale_group))",
        objects="count(DISTINCT construction_object_id)",
        lots="sum(lots)",
        area="sum(area)",
    )
    return (
        release_lookup_by_object(source)
        .attach(calc_totals_df, how="left")
        .fillna({"release_name": MISSING_LABEL})
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(*agg_exprs)
        .select("stage", "rollup_level", *group_columns[1:], "objects", "lots", "area")
        .withColumn("mean_lot_area", F.expr("area / lots"))
    )


def month_end_totals(source: Warehouse) -> DataFrame:
    """Return model counts, lot counts and area by stage as of the end of each UTC month.

    Each snapshot is exploded into the months in which it was its model's latest. This yields at
    most one row per model and month and avoids a cross join of months and snapshots.
    """
    last_month = (
        source.table("model_versions")
        .agg(F.expr(utc_month("max(created_at)")))
        .scalar()
    )
    latest_first_window = Window.partitionBy("model_id").orderBy(F.desc("seq"))
    later_snapshots_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_month_sql = utc_month("least(superseded_at, archived_at)")
    validity_ranges_df = (
        snapshot_lookup(source, ["premise"])
        .rows.withColumn(
            "superseded_at", F.min("created_at").over(later_snapshots_window)
        )
        .join(
            get_models_with_stage(source).select("model_id", "stage", "archived_at"),
            "model_id",
        )
        .withColumns(
            {
                "first_month": F.expr(utc_month("created_at")),
                "last_month": F.least(
                    F.expr(f"add_months({end_month_sql}, -1)"), last_month
                ),
            }
        )
    )
    month_sequence_sql = "sequence(first_month, last_month, INTERVAL 1 MONTH)"
    valid_months_sql = f"if(first_month <= last_month, {month_sequence_sql}, NULL)"
    return (
        validity_ranges_df.join(
            _aggregate_lot_totals(PremiseValues.of(source)), "calc_id", "left"
        )
        .selectExpr(
            f"explode({valid_months_sql}) AS month_start", "stage", "lots", "area"
        )
        .groupBy("month_start", "stage")
        .agg(
            *aliased_columns(models="count(*)", lots=total("lots"), area=total("area"))
        )
    )


def _aggregate_lot_totals(premises: Premises, *extra_group_columns: str) -> DataFrame:
    agg_exprs = aliased_columns(lots="count(*)", area="sum(parts_area)")
    return (
        saleable_lots(premises).groupBy("calc_id", *extra_group_columns).agg(*agg_exprs)
    )
