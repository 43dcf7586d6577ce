"""Match each CRM row to the model lot at the same location with the nearest area.

Each model area is assigned the range of areas it is nearest to, so a range join returns one row and
needs no aggregation over candidate pairs, which a stream could not do. All lots of an object with
no section, floor or index share one location. Such hot keys are bucketed by area, and the bucket
(`band`) is part of the join key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import difference
from floorwise.operators.lookup import Lookup
from floorwise.sales.lots import LOCATION_KEY
from floorwise.session import materialize

# A location with more distinct areas than this is a hot key.
HOT_KEY_THRESHOLD = 64

# Buckets are under one percent wide; the last holds everything from about 3,000 square metres up.
MAX_BUCKET = 1023

AREA_OR_ZERO = "coalesce(total_area, 0)"


def _area_bucket_sql(area_sql: str) -> str:
    return f"if(is_crowded, int(least(floor(128 * log1p(greatest({area_sql}, 0))), {MAX_BUCKET})), 0)"


@dataclass(frozen=True)
class NearestAreas:
    """Lookup tables for matching CRM rows to the model lot with the nearest area."""

    crowded: Lookup
    ranges: Lookup

    @classmethod
    def of(cls, model_df: DataFrame) -> "NearestAreas":
        areas_df = materialize(
            model_df.groupBy(
                F.struct(*LOCATION_KEY).alias("place"),
                *aliased_columns(model_area=AREA_OR_ZERO),
            ).agg(*aliased_columns(lots="count(*)", model_no="min(model_no)"))
        )
        locations_df = areas_df.groupBy("place").agg(
            *aliased_columns(is_crowded=f"count(*) > {HOT_KEY_THRESHOLD}")
        )
        hot_key_lookup = Lookup.measured(locations_df.where("is_crowded"), ("place",))
        bucketed_df = hot_key_lookup.attach(
            areas_df, how="left", spread_by="model_area"
        ).select(
            "place",
            "lots",
            *aliased_columns(
                band=_area_bucket_sql("model_area"), lot="struct(model_area, model_no)"
            ),
        )
        return cls(
            hot_key_lookup,
            Lookup.measured(_build_area_ranges(bucketed_df), ("place", "band")),
        )

    def attach(self, crm_df: DataFrame) -> DataFrame:
        """Add the nearest `model_area` and its `model_no` to batch or streaming CRM rows.

        `matches` counts the model lots at the location. All three are null if there are none. Ties
        go to the larger area, then to the smallest lot number.
        """
        keyed_df = crm_df.withColumn("place", F.struct(*LOCATION_KEY))
        flagged_df = self.crowded.attach(keyed_df, how="left", spread_by="row_no")
        bucketed_df = flagged_df.withColumn(
            "band", F.expr(_area_bucket_sql(AREA_OR_ZERO))
        )
        return (
            self.ranges.attach(bucketed_df, how="left", spread_by="row_no")
            .where(
                f"({AREA_OR_ZERO} < range_from OR {AREA_OR_ZERO} >= range_to) IS NOT TRUE"
            )
            .select(*crm_df.columns, "matches", "model_area", "model_no")
        )


def classify_matches(crm_df: DataFrame, nearest_areas: NearestAreas) -> DataFrame:
    """Classify each batch or streaming CRM row by how its location and area match the models."""
    area_gap_sql = (
        f"if(matches IS NULL, NULL, abs({difference('total_area', 'model_area')}))"
    )
    verdict_sql = """CASE WHEN matches = 0 THEN 'not_in_model'
                      WHEN area_gap = 0 THEN 'ok'
                      ELSE 'area_differs' END"""
    metrics = aliased_columns(matches="coalesce(matches, 0)", area_gap=area_gap_sql)
    return (
        nearest_areas.attach(crm_df)
        .select("construction_object_id", "row_no", "code", "crm_no", *metrics)
        .withColumn("verdict", F.expr(verdict_sql))
    )


def _build_area_ranges(bucketed_df: DataFrame) -> DataFrame:
    """Build non-overlapping ranges that cover all areas in every bucket of every location.

    The nearest area may be in another bucket, so each bucket's smallest lot is replicated to lower
    buckets and its largest to higher ones, up to and including the next non-empty bucket.
    """
    location_window = "OVER (PARTITION BY place ORDER BY band)"
    last_bucket = f"if(max(band) OVER (PARTITION BY place) > 0 OR areas > {HOT_KEY_THRESHOLD}, {MAX_BUCKET}, 0)"
    replication_columns = aliased_columns(
        matches="sum(lots) OVER (PARTITION BY place)",
        downwards=f"sequence(coalesce(lag(band) {location_window}, 0), band)",
        upwards=f"sequence(band, coalesce(lead(band) {location_window}, {last_bucket}))",
    )
    replicated_df = (
        bucketed_df.groupBy("place", "band")
        .agg(
            *aliased_columns(
                lots="sum(lots)",
                areas="count(*)",
                smallest="min(lot)",
                largest="max(lot)",
            )
        )
        .select("place", "smallest", "largest", *replication_columns)
        .selectExpr(
            "*", "stack(2, smallest, downwards, largest, upwards) AS (lot, bands)"
        )
        .selectExpr("place", "explode(bands) AS band", "lot", "matches")
    )
    bucket_partition = "PARTITION BY place, band"
    lower_bound, upper_bound = (
        f"model_area / 2 + {window_func}(model_area) OVER ({bucket_partition} ORDER BY model_area) / 2"
        for window_func in ("lag", "lead")
    )
    range_columns = aliased_columns(
        matches=f"max(matches) OVER ({bucket_partition})",
        range_from=lower_bound,
        range_to=upper_bound,
    )
    return (
        bucketed_df.unionByName(replicated_df, allowMissingColumns=True)
        .groupBy("place", "band", "lot.model_area", "lot.model_no")
        .agg(*aliased_columns(matches="max(matches)"))
        .select("place", "band", "model_area", "model_no", *range_columns)
    )
