"""Find objects with a similar area programme, whose budgets can serve as proxies for each other."""

from pyspark.sql import DataFrame

from floorwise.catalog.current import premise_calc_lookup
from floorwise.operators.neighbours import find_nearest_neighbours
from floorwise.premises.areas import area_programmes
from floorwise.premises.parts import PremiseValues
from floorwise.session import materialize_as_parquet
from floorwise.sources.warehouse import Warehouse


def find_analogues(source: Warehouse, limit: int) -> DataFrame:
    """Return each object's `limit` nearest neighbours within a stage, by their six main areas."""
    calc_lookup = premise_calc_lookup(source)
    programmes_df = calc_lookup.attach(
        area_programmes(PremiseValues.of(source, calc_lookup))
    )
    points_df = programmes_df.selectExpr(
        "stage `group`", "construction_object_id id", "programme point"
    )
    return find_nearest_neighbours(materialize_as_parquet(points_df), limit).selectExpr(
        "id AS construction_object_id",
        "`group` AS stage",
        "rank_no",
        "neighbour AS analogue_object_id",
        "distance",
    )
