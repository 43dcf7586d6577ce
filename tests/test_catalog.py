"""Tests for the catalog queries and the selection of the calculations that reports read."""

from floorwise import ParquetWarehouse
from floorwise.catalog import queries
from floorwise.catalog.current import premise_calc_lookup
from tests.tables import collect_sorted_rows


def test_premise_calcs_select_earliest_calc_of_highest_active_version(spark, tables):
    tables.model("archived", "premise", is_archived=True)
    tables.upload("of archived", "archived", 9)
    tables.model("a", "premise", is_archived=False)
    tables.upload("old", "a", 1)
    tables.upload("later", "a", 2, "2024-03-02")
    tables.model("b", "premise")
    tables.upload("first", "b", 2, "2024-03-01")
    tables.calc("a timeless one", "version-first", "premise", None)
    source = tables.write()
    assert collect_sorted_rows(
        queries.current_premise_calcs(spark, source), "calc_id"
    ) == [("first",)]
    assert collect_sorted_rows(
        queries.current_premise_calcs(spark, source, version=1), "calc_id"
    ) == [("old",)]


def test_current_calcs_do_not_fall_back_to_older_version(spark, tables):
    for model_type in ("premise", "volumes"):
        tables.current(model_type, model_type)
        tables.version(f"uncalculated {model_type}", f"model-{model_type}", 2)
    source = tables.write()
    assert queries.current_premise_calcs(spark, source).isEmpty()
    assert queries.current_volume_calcs(spark, source).isEmpty()


def test_premise_calc_lookup_filters_by_object_and_stage(spark, tables):
    tables.current("wanted", "premise", "o1", "working")
    tables.current("other stage", "premise", "o1", "design")
    tables.current("other object", "premise", "o2", "working")
    lookup = premise_calc_lookup(
        ParquetWarehouse(spark, tables.write()), ["o1"], "Стадия РД"
    )
    assert collect_sorted_rows(lookup.rows, "calc_id") == [("wanted",)]


def test_volume_calcs_select_latest_calc_per_model_name(spark, tables):
    tables.current("superseded", "volumes", "o1")
    tables.add("object_sheet", "o2", "Second", "Стадия П")
    tables.model("namesake", "volumes", "o2", model_name="model-superseded")
    tables.upload("early", "namesake", 2)
    tables.calc("late", "version-early", "volumes", "2024-05-01", recognized=False)
    tables.model("once archived", "volumes", is_archived=False)
    tables.upload("ignored", "once archived")
    result_df = queries.current_volume_calcs(spark, tables.write())
    assert collect_sorted_rows(result_df, "object_name", "calc_id") == [
        ("Second", "late")
    ]


def test_snapshots_skip_versions_without_values(spark, tables):
    tables.model("m", "premise", is_archived=True)
    for calc_id, index in (("newest", 7), ("emptied", 5), ("oldest", 2)):
        tables.upload(calc_id, "m", index)
    tables.part("newest", name=None)
    tables.part("oldest", name="Кухня")
    result_df = queries.version_snapshots(spark, tables.write())
    assert collect_sorted_rows(result_df, "seq", "calc_id") == [
        (1, "oldest"),
        (2, "newest"),
    ]


def test_structure_sheet_check_classifies_errors(spark, tables):
    tables.add("structure_sheet", 1, "Стена", None, "Марка")
    tables.add("structure_sheet", 2, "Стена", "Объем ; Количество", "Тип этажа")
    tables.add("structure_sheet", 3, "Стена", "Объем;", "Уклон, Уклон")
    assert collect_sorted_rows(
        queries.structure_sheet_check(spark, tables.write())
    ) == [
        (1, "Стена", "incomplete", None, False),
        (2, "Стена", "ok", None, False),
        (3, "Стена", "unknown_title", "|Уклон", True),
    ]


def test_catalog_hierarchy_keeps_childless_rows_and_drops_orphans(spark, tables):
    tables.model("bare", "premise", stage="unknown")
    tables.model("m", "volumes")
    tables.upload("calculated", "m", 1)
    tables.version("waiting", "m", 2)
    tables.calc("orphan", None, "volumes")
    result_df = queries.catalog_chain(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "model_id", "stage", "version_index", "calc_id"
    ) == [
        ("bare", None, None, None),
        ("m", "Стадия П", 1, "calculated"),
        ("m", "Стадия П", 2, None),
    ]


def test_object_sheet_check_reports_first_matching_error(spark, tables):
    tables.current("v1", "volumes", "a")
    tables.current("c1", "premise", "b")
    for row in [
        ("c", "C", "Стадия П"),
        ("d", "D", "Стадия П "),
        *[("e", None, "?")] * 2,
    ]:
        tables.add("object_sheet", *row)
    result_df = queries.object_sheet_check(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "construction_object_id", "copies", "status"
    ) == [
        ("a", 1, "ok"),
        ("b", 1, "no_active_volume_model"),
        ("c", 1, "no_models"),
        ("d", 1, "unknown_stage"),
        ("e", 2, "incomplete"),
    ]


def test_floor_directory_and_releases_cover_listed_objects(spark, tables):
    for row in [
        ("o1", "Дом", "Стадия П"),
        ("o2", "Дом", None),
        ("o3", "Парк", "Стадия П"),
    ]:
        tables.add("object_sheet", *row)
    for row in [("o1", "release_2"), ("o2", "release_1"), ("o3", "unknown")]:
        tables.add("object_meta", *row)
    tables.building("o1", floors=1)
    tables.building("o2")
    tables.add("object_sections", "empty", "o3", "Паркинг", None)
    source = tables.write()
    columns = ("section", "morphotype", "floor_title", "floor_type")
    assert collect_sorted_rows(queries.floor_directory(spark, source), *columns) == [
        ("Паркинг", None, None, None),
        ("Секция 1", "Башня >13", "Этаж 1", "Типовой"),
    ]
    assert collect_sorted_rows(queries.object_releases(spark, source)) == [
        ("Дом", "Выпуск 1"),
        ("Парк", None),
    ]
