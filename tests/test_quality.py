"""Tests for data quality audits and profiles."""

import pytest

from floorwise.quality import queries
from tests.tables import collect_sorted_rows


def test_misspellings_map_to_most_frequent_value(spark, tables):
    # Synthetic typos: wrong case, a no-break space, and a trailing Latin 'e'.
    typos = ["жилье", "Жилье\u00a0", "Жильe"]
    for destination in ("Жилье", "Жилье", "Ритейл", *typos):
        tables.part(destination=destination)
    result_df = queries.misspelt_values(spark, tables.write())
    assert dict(
        collect_sorted_rows(result_df, "param_value", "usual_value")
    ) == dict.fromkeys(typos, "Жилье")


def test_audits_return_zero_counts_for_empty_tables(spark, tables):
    source = tables.write()
    assert [
        row[1:] for row in collect_sorted_rows(queries.dangling_id_audit(spark, source))
    ] == [(0,) * 4] * 11
    assert [
        row[1:] for row in collect_sorted_rows(queries.null_profile(spark, source))
    ] == [(0, 0)] * 21


def test_element_count_audit_compares_stored_and_declared_counts(spark, tables):
    for calc_id, declared_count in (
        ("complete", 2),
        ("short", 5),
        ("surplus", 1),
        ("unknown", None),
    ):
        if declared_count:
            tables.version(calc_id, "m", 1, elements_count=declared_count)
        tables.calc(calc_id, calc_id, "premise")
        tables.part(calc_id, "in both tables", name=None, floor=1)
        tables.element(calc_id, "in both tables", volume=1)
        tables.element(calc_id, volume=1)
    assert collect_sorted_rows(
        queries.element_count_audit(spark, tables.write()).drop("calc_id")
    ) == [
        (None, 2, None, "unknown"),
        (1, 2, -1, "surplus"),
        (2, 2, 0, "complete"),
        (5, 2, 3, "short"),
    ]


def test_premise_coverage_gives_reason_for_missing_report(spark, tables):
    for object_id in ("empty", "fine", "waiting"):
        tables.current(object_id, "premise", object_id)
    for calc_id in ("fine", "waiting"):
        tables.part(calc_id, name="Кухня")
    tables.version("not yet calculated", "model-waiting", 2)
    tables.model("bare", "premise", "bare")
    assert collect_sorted_rows(
        queries.premise_coverage(spark, tables.write()).drop("stage")
    ) == [
        ("bare", None, None, None, "no_versions"),
        ("empty", 1, None, "empty", "no_values"),
        ("fine", 1, 1, "fine", "ok"),
        ("waiting", 2, 1, None, "not_calculated"),
    ]
