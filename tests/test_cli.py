"""Tests for the command-line interface."""

import pytest

from floorwise.cli import COMMANDS, MONITORS, main
from tests.tables import collect_sorted_rows, write_rows


@pytest.mark.parametrize("command", [[], ["premise_lookup_job"], ["watch_crm_export"]])
def test_help_lists_commands_and_options(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in (["--source"] if command else [*COMMANDS, *MONITORS])
    )


def test_passes_options_to_job_and_writes_result(spark, tables, tmp_path, capsys):
    for object_id in ("o1", "o2", "o3"):
        tables.current(object_id, "premise", object_id)
        tables.flat("Ж1", object_id, rooms=2)
    job_args = "--objects o1 o3 --version 999 --pattern Ж --parameters rooms".split()
    output_args = ["--format", "parquet", "--output", str(tmp_path / "found")]
    assert (
        main(
            ["premise_lookup_job", "--source", tables.write(), *job_args, *output_args]
        )
        == 0
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted_rows(result_df, "construction_object_id", "rooms") == [
        ("o1", 2),
        ("o3", 2),
    ]


def test_monitor_processes_landing_folder(spark, tables, tmp_path, capsys):
    tables.part("stranger", name="Кухня")
    table = "premise_values"
    write_rows(table, tables.rows[table], tmp_path / table / "0.parquet")
    folder_args = ["--landing", str(tmp_path), "--folder", str(tmp_path / "monitor")]
    assert main(["watch_premise_values", "--source", tables.write(), *folder_args]) == 0
    assert "unknown_calc" in capsys.readouterr().out


def test_user_error_prints_message_and_exits_nonzero(spark, messy, capsys):
    assert (
        main(
            ["active_models", "--source", messy, "--object-sheet", "/no/such/sheet.csv"]
        )
        == 1
    )
    assert capsys.readouterr().err.startswith(
        "floorwise: cannot read object_sheet from"
    )
    assert main(["tep_sheet_job", "--source", messy, "--stage", "стадия п"]) == 1
    assert "choose from Стадия П, Стадия РД" in capsys.readouterr().err
