"""Tests that skewed keys, large files and long sheets cause neither task skew nor extra Spark jobs."""

import csv
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from floorwise import current_output
from floorwise.cli import COMMANDS
from floorwise.operators.lookup import Lookup
from floorwise.operators.tiled_join import tiled_join
from floorwise.plans.structural import EMPTY_EXTRACT_WARNING
from floorwise.sales.lots import LOCATION_KEY
from floorwise.sales.reconciliation import reconcile
from floorwise.session import temporary_setting
from floorwise.sinks import csv as csv_sink
from floorwise.sources import csv as csv_source
from floorwise.sources.sheets import HEADER_MAPPINGS, read_sheet
from tests.plans import counted_jobs


def parse_csv_file(file: Path) -> list[list[str]]:
    with file.open(encoding="utf-8", newline="") as lines:
        return list(csv.reader(lines, delimiter=";"))


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_tiled_join_matches_brute_force_join(spark, how):
    rng = random.Random(1)
    left, right = (
        [
            (rng.choice([None, 1, unmatched_key, rng.randrange(60)]), rng.choice("ab"))
            for _ in range(150)
        ]
        for unmatched_key in (-1, -2)
    )
    expected = [
        (key, (a,), (b,))
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key
    ]
    if how in ("left", "outer"):
        expected += [(key, (a,), None) for key, a in left if key not in dict(right)]
    if how in ("right", "outer"):
        expected += [(key, None, (b,)) for key, b in right if key not in dict(left)]
    input_dfs = (
        spark.createDataFrame(rows, "key int, serial string") for rows in (left, right)
    )
    joined_df = tiled_join(*input_dfs, ["key"], how, strip_rows=1).select(
        "key.key", "left", "right"
    )
    assert Counter(joined_df.collect()) == Counter(expected)


@pytest.mark.parametrize("model_lots_there", [1, 1000])
def test_reconcile_distributes_skewed_location_key_across_tasks(
    spark, model_lots_there
):
    def make_lots(number_column: str, null_key_count: int):
        location_exprs = (
            f"if(id < {null_key_count}, NULL, id) AS {name}" for name in LOCATION_KEY
        )
        return spark.range(3000).selectExpr(
            *location_exprs, f"'Ж1' AS {number_column}", "1D AS total_area"
        )

    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        reconciled_df = reconcile(
            make_lots("crm_no", 1000), make_lots("model_no", model_lots_there)
        )
        skewed_df = reconciled_df.withColumn("task", F.spark_partition_id()).where(
            "floor_no IS NULL"
        )
        pair_counts = [
            row["count"] for row in skewed_df.groupBy("task").count().collect()
        ]
    assert sum(pair_counts) == 1000 * model_lots_there and max(pair_counts) < 0.4 * sum(
        pair_counts
    )


@pytest.mark.parametrize(
    ("encoding", "line_break", "in_cell"),
    [("utf-8-sig", "\r\n", ""), ("windows-1251", "\n", ""), ("utf-8", "\n", "\n")],
)
def test_large_csv_is_split_unless_it_has_multiline_cells(
    spark, tmp_path, monkeypatch, encoding, line_break, in_cell
):
    rules = [
        (f'Тип "{number}"', "Объем; Масса", f" {number} ") for number in range(2, 3000)
    ]
    rules[2500] = (f"a{in_cell}b", None, "c")
    path = tmp_path / "structures.csv"
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, delimiter=";", lineterminator=line_break)
        writer.writerows(
            [HEADER_MAPPINGS["structure_sheet"], *rules[:70], (), *rules[70:]]
        )
    monkeypatch.setattr(csv_source, "SMALL_EXPORT_BYTES", 1000)
    encoding = encoding.removesuffix("-sig")
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        export_df = csv_source.read_export(spark, str(path), encoding)
        partition_count = export_df.select(F.spark_partition_id()).distinct().count()
        actual = sorted(
            read_sheet(spark, "structure_sheet", str(path), encoding).collect()
        )
    assert partition_count == 1 if in_cell else partition_count > 4
    assert actual == [(row_no, *rule) for row_no, rule in enumerate(rules, 2)]


@pytest.mark.parametrize("is_small", [True, False])
def test_every_csv_part_file_starts_with_its_table_header(
    spark, tmp_path, monkeypatch, is_small
):
    monkeypatch.setattr(csv_sink, "ROWS_PER_FILE", 100)
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('я;"\\\n\r ', repeat=length)
    ]
    headers = {"long": ["ы", 'a;"b"', "c"], "short": ["one", "two"], "empty": ["x"]}
    rows = [*(("long", [text, None, "1"]) for text in texts), ("short", ["", None])]
    headers_df, rows_df = (
        spark.createDataFrame(list(records), "table string, cells array<string>")
        for records in (headers.items(), rows)
    )
    csv_sink.write_csv_tables(
        Lookup(headers_df, ("table",), is_small), rows_df, str(tmp_path / "out")
    )
    files = {
        name: sorted(tmp_path.glob(f"out/table={name}/part-*")) for name in headers
    }
    assert [len(part_files) for part_files in files.values()] == [4, 1, 1]
    assert all(
        parse_csv_file(file)[0] == headers[name]
        for name in files
        for file in files[name]
    )
    actual = [row for file in files["long"] for row in parse_csv_file(file)[1:]]
    assert sorted(actual) == sorted([text, "", "1"] for text in texts)
    assert files["short"][0].read_text() == 'one;two\n"";\n'


def test_nomenclature_export_job_count_is_independent_of_sheet_size(
    spark, tables, tmp_path, caplog
):
    tables.current("v1", "volumes")
    tables.building()
    tables.add("object_meta", "o1", "release_1")
    job_counts = []
    for row_numbers in (range(5), range(5, 500)):
        for row_no in row_numbers:
            group_by = ", ".join(["Марка", "Этаж", "Секция"][: row_no % 3 + 1])
            tables.add("structure_sheet", row_no, f"Тип {row_no}", "Объем", group_by)
            tables.add("structure_sheet", -1 - row_no, "Свая", None, None)
            tables.element(sk_name=f"Тип {row_no}", volume=row_no)
        source = tables.write()
        folder = str(tmp_path / "bill")
        # Disable AQE and auto-broadcast, which add Spark jobs depending on timing and data size.
        with (
            temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
            temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
            counted_jobs(spark) as jobs,
        ):
            COMMANDS["nomenclature_export_job"](spark, source, folder=folder)
        job_counts.append(len(jobs))
    assert job_counts[0] == job_counts[1]
    tables_dir = Path(current_output(spark, folder)) / "tables"
    assert len(list(tables_dir.glob("*/part-*"))) == 500
    (file,) = tables_dir.glob("table=Тип 499-row499/part-*")
    header, row = parse_csv_file(file)
    assert header[3:-1] == ["Марка", "Этаж", "Объем"] and row[-2] == "499.0"
    assert "skipping 480 more rows" in caplog.text
