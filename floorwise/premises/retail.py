"""Classification of retail units by floor level, which determines their value per square metre."""

from functools import reduce

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import round_number, total
from floorwise.premises.parts import Premises, PremiseValues
from floorwise.premises.rules import HAS_PREMISE_NO, IS_RETAIL
from floorwise.sources.warehouse import Warehouse

# A multi-level unit changes class when its basement or upper-floor area share exceeds these values.
BASEMENT_SHARE_THRESHOLD = 0.3
UPPER_SHARE_THRESHOLD = 0.5

LEVEL_CLASS = f"""CASE WHEN highest_floor < 0 THEN 'basement'
                       WHEN lowest_floor > 1 THEN 'upper'
                       WHEN basement_share > {BASEMENT_SHARE_THRESHOLD} THEN 'large_basement_part'
                       WHEN upper_share > {UPPER_SHARE_THRESHOLD} THEN 'large_upper_part'
                       WHEN lowest_floor < 0 THEN 'small_basement_part'
                       WHEN highest_floor > 1 THEN 'small_upper_part'
                       ELSE 'ground' END"""


def load_all_rooms(source: Warehouse) -> list[Premises]:
    """Load the model rooms, plus the separately delivered retail rooms if the source has them."""
    datasets = [PremiseValues.of(source)]
    if source.has_delivery("retail_values"):
        datasets.append(PremiseValues(source, source.verified_table("retail_values")))
    return datasets


def retail_levels(*datasets: Premises) -> DataFrame:
    """Return each retail unit's floor range, basement and upper-floor area shares, and level class.

    Value and element IDs are only unique within a dataset, so each dataset is pivoted separately
    before the parts are unioned and aggregated by unit. Parts with a null floor are excluded.
    """
    parameters = ("destination", "sale_type", "premise_no", "floor", "part_area")
    total_area = total("part_area")
    aggregations = aliased_columns(
        lowest_floor="min(floor)",
        highest_floor="max(floor)",
        area=total_area,
        basement_share=round_number(
            f"try_divide({total('part_area', 'floor < 0')}, {total_area})"
        ),
        upper_share=round_number(
            f"try_divide({total('part_area', 'floor > 1')}, {total_area})"
        ),
    )
    return (
        reduce(
            DataFrame.unionByName,
            (premises.parts(*parameters) for premises in datasets),
        )
        .where(f"{IS_RETAIL} AND {HAS_PREMISE_NO} AND floor IS NOT NULL")
        .groupBy("calc_id", "premise_no")
        .agg(*aggregations)
        .select("*", *aliased_columns(level_class=LEVEL_CLASS))
    )
