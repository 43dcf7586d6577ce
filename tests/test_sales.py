"""Tests for reconciling CRM lots with model lots."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.operators import lookup
from floorwise.plans.crm_reconciliation import crm_reconciliation_job
from floorwise.sales import queries
from floorwise.sales.lots import LOCATION_KEY
from floorwise.sales.nearest import NearestAreas
from floorwise.session import temporary_setting
from tests.tables import collect_sorted_rows


@pytest.fixture
def house(tables):
    """Create a current model with flats 'Ж1.2.1' to 'Ж1.2.4', each 50 square metres."""
    tables.current("c1", "premise")
    for index in range(1, 5):
        tables.flat(f"Ж1.2.{index}", section_int=1, flat_index=index, full_area=50)
    return tables


def add_sale(
    tables, code: str, lot_number: str | None, flat_index: int | None, **overrides
) -> None:
    location = {"section_int": 1, "floor_no": "02", "flat_index": flat_index}
    tables.sale(
        code, lot_name=lot_number and f"ЖК-{lot_number}", **location | overrides
    )


@pytest.mark.parametrize(
    ("how", "statuses"),
    [
        ("inner", ["matched"]),
        ("left", ["crm_only", "matched"]),
        ("right", ["matched", *["model_only"] * 4]),
    ],
)
def test_join_types_use_null_safe_equality(spark, house, how, statuses):
    house.flat("Ж1.2.9", section_int=1, full_area=50)
    add_sale(house, "no index", None, None, total_area="50.5")
    add_sale(house, "surplus", "Ж1.2.7", 7)
    add_sale(house, None, "Ж1.2.1", 1)
    rows = collect_sorted_rows(
        crm_reconciliation_job(spark, house.write(), how=how), "status", "area_delta"
    )
    assert [status for status, _ in rows] == statuses
    assert dict(rows)["matched"] == 0.5


def test_rejects_unknown_join_type(spark, house):
    with pytest.raises(UsageError, match="sideways"):
        crm_reconciliation_job(spark, house.write(), how="sideways")


def test_shifted_lot_numbers_form_one_cluster(spark, house):
    add_sale(house, "a", "Ж1.2.2", 1)
    add_sale(house, "b", "Ж1.2.3", 2)
    add_sale(house, "b again", None, 2)
    add_sale(house, "stray", "Ж9", 9)
    add_sale(house, "stray twin", "Ж9", 9)
    clusters_df = queries.crm_lot_clusters(spark, house.write())
    assert collect_sorted_rows(
        clusters_df, "lot_ref", "first_model_no", "crm_nodes", "model_nodes"
    ) == [
        *((code, "Ж1.2.1", 3, 3) for code in ("a", "b", "b again")),
        ("stray", None, 1, 0),
        ("stray twin", None, 1, 0),
        *((f"Ж1.2.{index}", "Ж1.2.1", 3, 3) for index in (1, 2, 3)),
        ("Ж1.2.4", "Ж1.2.4", 0, 1),
    ]


def test_crm_area_matching_earlier_version_is_flagged_as_outdated(spark, house):
    house.upload("c2", "model-c1", 2)
    for index, crm_area in enumerate((50, 51, 52), 1):
        house.flat(f"Ж1.2.{index}", "c2", section_int=1, flat_index=index, full_area=52)
        add_sale(house, f"lot {index}", None, index, total_area=crm_area)
    outdated_df = queries.crm_outdated_areas(spark, house.write())
    assert collect_sorted_rows(outdated_df, "crm_area", "matching_version") == [
        (50, 1),
        (51, None),
    ]


def test_matching_lots_with_same_location_count_once_and_are_not_outdated(
    spark, tables
):
    tables.current("c1", "premise")
    for index in (1, 2, 3):
        tables.flat(f"Ж1.2.{index}", section_int=1, full_area=10 * index)
        add_sale(tables, f"lot {index}", f"Ж1.2.{index}", None, total_area=10 * index)
    source = tables.write()
    summary_df = queries.crm_reconciliation_summary(spark, source)
    assert collect_sorted_rows(summary_df) == [("o1", "Квартира", 3, 0, 0, 0, 0, 0)]
    assert queries.crm_outdated_areas(spark, source).isEmpty()


def test_summary_counts_each_lot_and_area_once(spark, house):
    add_sale(house, "entered twice", "Ж1.2.1", 1, total_area=50)
    add_sale(house, "entered twice", "Ж1.2.1", 1, total_area=50)
    add_sale(house, "renumbered", "Ж9", 2, total_area=50)
    add_sale(house, "no number or area", None, 3)
    (summary,) = queries.crm_reconciliation_summary(spark, house.write()).collect()
    expected_counts = {
        "matched": 3,
        "renumbered": 2,
        "resized": 1,
        "crm_only": 1,
        "model_only": 1,
    }
    assert (
        summary.asDict().items()
        >= (expected_counts | {"area_delta": 150 - 200}).items()
    )


def test_crm_row_matches_by_lot_number_then_by_nearest_area(spark, tables):
    tables.current("c1", "premise")
    for index in (1, 2, 3):
        tables.flat(f"Ж1.2.{index}", section_int=1, full_area=10 * index)
    add_sale(tables, "numbered", "Ж1.2.1", None, total_area=30)
    add_sale(tables, "halfway", None, None, total_area=25)
    outdated_df = queries.crm_outdated_areas(spark, tables.write())
    expected = [(25, "Ж1.2.3", None), (30, "Ж1.2.1", None)]
    assert (
        collect_sorted_rows(outdated_df, "crm_area", "model_no", "matching_version")
        == expected
    )


def test_nearest_area_join_is_correct_and_balanced_with_skewed_location(
    spark, monkeypatch
):
    def make_lots(area_expr: str):
        return spark.range(3000).selectExpr(
            "'o1' AS construction_object_id",
            "'Квартира' AS lot_kind",
            *(
                f"int(if(id < 1000, NULL, id DIV 2)) AS {name}"
                for name in LOCATION_KEY[2:]
            ),
            "id AS row_no",
            "string(id) AS model_no",
            f"double({area_expr}) AS total_area",
        )

    model_df = make_lots("if(id % 2 = 0, 20 + id % 300 / 7, 200 + id % 90)")
    areas_by_flat_index = defaultdict(list)
    for row in model_df.collect():
        areas_by_flat_index[row.flat_index].append(row.total_area)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        nearest = NearestAreas.of(model_df)
        crm_df = make_lots("if(id % 9 = 0, NULL, pow(id % 977, 2) / 200 - 5)").drop(
            "model_no"
        )
        rows = (
            nearest.attach(crm_df).withColumn("task", F.spark_partition_id()).collect()
        )
    assert sorted(row.row_no for row in rows) == list(range(3000))
    for row in rows:
        diffs = [
            abs(area - (row.total_area or 0))
            for area in areas_by_flat_index[row.flat_index]
        ]
        assert (row.matches, abs(row.model_area - (row.total_area or 0))) == (
            len(diffs),
            min(diffs),
        )
    assert max(Counter(row.task for row in rows).values()) < 1.3 * 3000 / 8
    assert (
        nearest.ranges.rows.groupBy("place", "band")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10
    )
