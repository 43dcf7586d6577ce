"""Tests for the value archive and number repair jobs, and the pre-report lot and bill checks."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from floorwise import ParquetWarehouse, current_output
from floorwise.cli import COMMANDS, main
from floorwise.errors import (
    IncompleteCopyError,
    NoPublishedOutputError,
    ReconciliationError,
)
from floorwise.operators import lookup, sieve
from floorwise.plans.lot_acceptance import lot_acceptance_job
from floorwise.plans.number_repair import number_repair_job
from floorwise.plans.structural import bill_completeness_job
from floorwise.plans.value_archive import value_archive_job
from floorwise.sinks.calc_store import CalcStore
from floorwise.statements import load_statement
from floorwise.volumes import completeness
from tests.comparison import assert_matches_sql
from tests.interruptions import stopped_before_finishing
from tests.tables import read_csv_rows, collect_sorted_rows


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


def test_archive_assigns_tiers_and_rerun_reflects_catalogue_changes(
    spark, tables, folder, caplog
):
    tables.current("old", "volumes")
    tables.calc("retry", "version-old", "volumes", "2023-01-01")
    tables.upload("new", "model-old", 2)
    for calc_id in ("old", "retry", "new", "stray"):
        tables.element(calc_id, sk_name="Стена", mark=None, material="")
    tables.rows["volume_values"] += tables.rows["volume_values"][:2]
    source = ParquetWarehouse(spark, tables.write())
    with stopped_before_finishing(folder):
        value_archive_job(spark, source, folder=folder)
    with pytest.raises(NoPublishedOutputError):
        source.with_values(folder)

    expected_tiers = {
        "new": "current",
        "old": "history",
        "retry": "unused",
        "stray": "orphan",
    }
    assert collect_sorted_rows(value_archive_job(spark, source, folder=folder)) == [
        ("volume_values", calc_id, tier, 3, 1, 1, 5, 2 * (calc_id == "old"))
        for calc_id, tier in expected_tiers.items()
    ]
    orphans_df = spark.read.parquet(
        f"{current_output(spark, folder)}/volume_values/tier=orphan"
    )
    assert collect_sorted_rows(orphans_df, "calc_id") == [("stray",)] * 3
    assert source.with_values(folder).verified_table("premise_values").count() == 0
    assert "catalogue has changed" not in caplog.text

    tables.upload("stray", "model-old", 3)
    updated_source = ParquetWarehouse(spark, tables.write()).with_values(folder)
    assert "catalogue has changed" in caplog.text
    actual_tiers = collect_sorted_rows(
        value_archive_job(spark, updated_source, folder=folder), "calc_id", "tier"
    )
    assert dict(actual_tiers) == expected_tiers | {"new": "history", "stray": "current"}


def test_extracts_prune_archived_tier_partitions(spark, messy, folder, monkeypatch):
    value_archive_job(spark, messy, folder=folder)
    archived_files = list(
        Path(current_output(spark, folder)).glob("*/tier=[!c]*/*/*.parquet")
    )
    for file in archived_files:
        # Corrupt the file so that any attempt to read it fails the test.
        file.write_bytes(b"unreadable")
    assert len(archived_files) == 6
    monkeypatch.setattr(lookup, "LISTED_KEYS", 1)
    source = ParquetWarehouse(spark, messy).with_values(folder)
    for job_name in ("premise_extract_job", "volumes_extract_job"):
        assert_matches_sql(
            COMMANDS[job_name](spark, source), messy, load_statement(job_name)
        )


def test_archive_with_missing_rows_is_not_published(spark, tables, folder, monkeypatch):
    tables.part(name="Кухня", floor=1)
    original_write = CalcStore.write

    def lossy_write(store, rows, calcs, **kwargs):
        return original_write(store, rows.where("param_id = 'name'"), calcs, **kwargs)

    monkeypatch.setattr(CalcStore, "write", lossy_write)
    with pytest.raises(IncompleteCopyError, match="has 2 rows, but 1 were stored"):
        value_archive_job(spark, tables.write(), folder=folder)
    with pytest.raises(NoPublishedOutputError):
        current_output(spark, folder)


def test_archive_drops_only_exact_duplicates_and_rejects_null_calc_id(spark, tables):
    # The null and duplicate keys are synthetic test data.
    for value_id, param_value in [
        (1, "a"),
        (1, "a"),
        (1, "bc"),
        (None, None),
        (None, None),
        (None, ""),
    ]:
        tables.add(
            "volume_values", value_id, "v1", None, "standard", "mark", param_value
        )
    tables.add("premise_values", None, "c1", "a", "name", "a")
    assert collect_sorted_rows(value_archive_job(spark, tables.write())) == [
        ("premise_values", "c1", "orphan", 1, 1, 0, 1, 0),
        ("volume_values", "v1", "orphan", 4, 0, 1, 3, 2),
    ]
    tables.add("premise_values", 2, None, "a", "name", "a")
    with pytest.raises(IncompleteCopyError, match="has 2 rows, but 1 were stored"):
        value_archive_job(spark, tables.write())


def test_number_repair_fixes_values_logs_changes_and_is_idempotent(
    spark, tables, folder, capsys
):
    # The malformed numbers are synthetic test data.
    tables.part(
        "c1", "a", part_area="1 250,5 м²", floor="2,5", name="1,5 м", rooms=" 3 "
    )
    tables.part("c1", "a", floor="7")
    tables.part("c1", "b", part_area="4")
    tables.element("v1", "a", thickness="200 мм", mass="5 м", volume="2м3м3")
    tables.rows["volume_values"] *= 2
    source = tables.write()
    assert collect_sorted_rows(number_repair_job(spark, source, folder=folder)) == [
        ("premise_values", "c1", "floor", 0, 1, 0, 7),
        ("premise_values", "c1", "part_area", 1, 0, 4, 1254.5),
        ("volume_values", "v1", "mass", 0, 1, 0, 0),
        ("volume_values", "v1", "thickness", 1, 0, 0, 200),
        ("volume_values", "v1", "volume", 0, 1, 0, 0),
    ]
    changes_df = spark.read.parquet(
        f"{current_output(spark, folder)}/changes/premise_values"
    )
    expected_changes = [(1, "1 250,5 м²", "1250.5"), (2, "2,5", None)]
    assert (
        collect_sorted_rows(changes_df, "value_id", "old_text", "new_text")
        == expected_changes
    )

    repaired_source = ParquetWarehouse(spark, source).with_values(folder)
    values_by_id = dict(
        collect_sorted_rows(
            repaired_source.table("premise_values"), "value_id", "param_value"
        )
    )
    assert list(values_by_id.values()) == ["1250.5", None, "1,5 м", " 3 ", "7", "4"]
    assert repaired_source.table("volume_values").count() == 6
    assert number_repair_job(spark, repaired_source).isEmpty()
    assert main(["volume_elements", "--source", source, "--values", folder]) == 0
    assert "200.0" in capsys.readouterr().out


def test_repaired_totals_handle_null_keys_and_duplicate_ids(spark, tables):
    # The malformed numbers and the null and duplicate keys are synthetic test data.
    for value_id, calc_id, element_id, param_value in [
        (1, None, "a", "1,5"),
        (2, "no element", None, "2,5"),
        (3, "no element", None, "4"),
        (4, "no element", "a", "8"),
        (5, "same id", "a", "5"),
        (5, "same id", "a", "\xa01,5"),
        (6, "no id", "a", None),
        (7, "no id", "a", "3"),
        (None, "no id", "a", ""),
    ]:
        tables.add(
            "volume_values",
            value_id,
            calc_id,
            element_id,
            "calculation",
            "volume",
            param_value,
        )
    result_df = number_repair_job(spark, tables.write()).drop("table_name", "code")
    assert collect_sorted_rows(result_df) == [
        (None, 1, 0, 0, 0),
        ("no element", 1, 0, 8, 10.5),
        ("no id", 0, 1, 0, 3),
        ("same id", 1, 0, 5, 1.5),
    ]


def test_valid_elements_count_once_despite_bloom_filter_false_positives(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    # The malformed numbers are synthetic test data.
    for volume in ["0,5"] * 30 + ["2"] * 100:
        tables.element(volume=volume)
    result_df = number_repair_job(spark, tables.write())
    assert collect_sorted_rows(
        result_df, "repaired", "total_before", "total_after"
    ) == [(30, 200, 215)]


def test_each_rule_flags_invalid_lots_and_valid_models_have_no_findings(
    spark, tables, folder
):
    def add_flat(premise_no: str, calc_id="c1", **overrides) -> None:
        defaults = {
            "section_int": 1,
            "floor": 2,
            "flat_index": premise_no[-1],
            "part_no": f"{premise_no}.1",
        }
        tables.flat(premise_no, calc_id, **defaults | overrides)

    for suffix in "123":
        tables.current(f"c{suffix}", "premise", f"o{suffix}")
    add_flat("Ж1.2.1", "c2")
    add_flat("Ж1.2.1", full_area="0"), add_flat(
        "Ж1.2.1", full_area="-0", part_no="Ж1.2.1.2", floor=3
    )
    add_flat("Ж1.2.2", rooms=1), add_flat("Ж1.2.2", rooms=2)
    add_flat("Ж1.5.3")
    add_flat("Ж1.2.4"), add_flat("Ж1.2.5", flat_index=4)
    tables.part(premise_no="П1", room_kind="Машино-место", section_int=1, flat_index=1)
    source = tables.write()
    findings_df = lot_acceptance_job(spark, source, folder=folder)
    assert collect_sorted_rows(findings_df, "premise_no", "rule", "field", "found") == [
        ("Ж1.2.2", "first_part", "part_no", 2),
        ("Ж1.2.2", "parts_disagree", "rooms", 2),
        ("Ж1.2.4", "shared_place", "premise_no", 2),
        ("Ж1.2.5", "shared_place", "premise_no", 2),
        ("Ж1.5.3", "wrong_floor", "floor_no", 5),
        ("П1", "no_place", "floor_no", None),
        ("П1", "no_place", "position", None),
    ]
    output_path = Path(current_output(spark, folder))
    assert len(read_csv_rows(output_path / "findings")) == 7
    assert sorted(
        tuple(row.values()) for row in read_csv_rows(output_path / "counts")
    ) == [
        ("o1", "Стадия П", "6", "5"),
        ("o2", "Стадия П", "1", "0"),
        ("o3", "Стадия П", "0", "0"),
    ]
    lot_acceptance_job(spark, source, objects=["o2"], folder=folder)
    assert read_csv_rows(Path(current_output(spark, folder)) / "findings") == []


def test_each_element_has_one_outcome_and_counts_reconcile(
    spark, tables, folder, monkeypatch
):
    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    tables.add("structure_sheet", 2, "Свая", "Глубина", "Этаж")
    tables.current("superseded", "volumes")
    tables.upload("billed", "model-superseded", 2)
    tables.current("no_current_values", "volumes", "o2")
    tables.upload("still empty", "model-no_current_values", 2)
    tables.model("archived", "volumes", is_archived=False)
    tables.model("not_listed", "volumes", "o9")
    tables.model("name_taken", "volumes", "o2", model_name="model-superseded")
    for model_id in ("archived", "not_listed", "name_taken"):
        tables.upload(model_id, model_id)
    for calc_id in ("billed", *completeness.CALC_EXCLUSION_RULES):
        tables.element(calc_id, calc_id, sk_name="Стена", volume=2)
    tables.element("billed", "unrecognised", volume=2)
    tables.element("billed", "type_not_billed", sk_name="Свая", volume=2)
    source = tables.write()
    result_df = bill_completeness_job(spark, source, folder=folder)
    outcomes = sorted({row["element_id"] for row in tables.rows["volume_values"]})
    assert collect_sorted_rows(result_df, "outcome", "elements", "volume") == [
        (outcome, 1, 2) for outcome in outcomes
    ]
    published_path = current_output(spark, folder)
    excluded_rows = {
        row["outcome"]: row for row in read_csv_rows(Path(published_path) / "left_out")
    }
    assert len(excluded_rows) == 8 and all(
        row["element_id"] == outcome for outcome, row in excluded_rows.items()
    )
    assert excluded_rows["name_taken"]["model_name"] == "model-superseded"

    original_billed_elements = completeness.billed_elements
    id_override = {"element_id": F.lit("never stored")}
    monkeypatch.setattr(
        completeness,
        "billed_elements",
        lambda src: original_billed_elements(src).withColumns(id_override),
    )
    with pytest.raises(ReconciliationError, match="1 billed and 9 left-out"):
        bill_completeness_job(spark, source, folder=folder)
    assert current_output(spark, folder) == published_path
