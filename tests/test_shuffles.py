"""Tests that jobs shuffle and write no more data than necessary."""

import gzip
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import pytest

from floorwise import ParquetWarehouse, current_output
from floorwise.cli import COMMANDS
from floorwise.operators import sieve
from floorwise.sinks import calc_store
from floorwise.statements import load_statement
from floorwise.volumes.elements import ElementPivot
from tests.comparison import assert_matches_sql, assert_same_tables, run_sql
from tests.work import measured_work

ELEMENT_COUNT = 1000
VALUE_COUNT = 5 * ELEMENT_COUNT


@pytest.fixture
def walls(tables):
    """Create one current calculation with many elements and two duplicate value rows."""
    tables.current("v1", "volumes")
    tables.add("structure_sheet", 1, "Стена", "Объем", "Этаж")
    for volume in range(ELEMENT_COUNT):
        tables.element(sk_name="Стена", mark="СМ-1", volume=volume, area=2, length=3)
    tables.rows["volume_values"] += tables.rows["volume_values"][:2]
    return tables


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(calc_store, "BUCKET_ROWS", 2000)
    monkeypatch.setattr(calc_store, "SMALLEST_FILE_ROWS", 100, raising=False)
    monkeypatch.setattr(calc_store, "SHARD_ROWS", 1000, raising=False)


def shuffled_rows(spark, command: str, source: str, **options) -> int:
    """Run a command, assert that it matches its reference SQL, and return the shuffled row count."""
    with measured_work(spark) as metrics:
        actual = COMMANDS[command](spark, source, **options).toArrow()
    assert_same_tables(actual, run_sql(source, load_statement(command)))
    return metrics.shuffled_rows


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_duplicate_counts_are_exact_regardless_of_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    ids = [
        *range(-70, 300),
        -1,
        63,
        130,
        130,
        200,
        201,
        201,
        201,
        *[None, -(2**63), 2**63 - 1] * 2,
    ]
    rows = [*((row_id, "a") for row_id in ids), (5, "b"), (None, "b")]
    unique_df, deduplicated_df = sieve.split_duplicates(
        spark.createDataFrame(rows, "id long, text string"), "id"
    )
    expected = Counter((*row, count) for row, count in Counter(rows).items())
    assert Counter(map(tuple, unique_df.union(deduplicated_df).collect())) == expected


@pytest.mark.usefixtures("small_files")
def test_archive_shuffles_only_duplicates(spark, walls, tmp_path):
    source = walls.write()
    folder = str(tmp_path / "archive")
    assert (
        shuffled_rows(spark, "value_archive_job", source, folder=folder)
        < 1.5 * ELEMENT_COUNT
    )
    archive = ParquetWarehouse(spark, source).with_values(folder)
    command = "recognized_values"
    assert_matches_sql(
        COMMANDS[command](spark, archive), source, load_statement(command)
    )


@pytest.mark.parametrize(("copies", "passes"), [(2, 5), (0, 4)])
def test_archive_counts_once_and_rescans_only_when_duplicates_exist(
    spark, walls, copies, passes
):
    del walls.rows["volume_values"][VALUE_COUNT + copies :]
    source = walls.write()
    with measured_work(spark) as metrics:
        actual = COMMANDS["value_archive_job"](spark, source).toArrow()
    assert_same_tables(actual, run_sql(source, load_statement("value_archive_job")))
    assert metrics.read_rows < (passes + 0.5) * VALUE_COUNT


def test_lineage_shuffles_unchanged_elements_only_for_pivot_and_matching(spark, walls):
    walls.model("m", "volumes")
    for version, calc_id in enumerate(("old", "new"), 1):
        walls.upload(calc_id, "m", version)
        for volume in range(100):
            walls.element(
                calc_id,
                sk_name="Стена",
                volume=volume,
                area="0" if version == 1 else "-0",
            )
    with measured_work(spark) as metrics:
        lineage_rows = COMMANDS["element_lineage"](spark, walls.write()).collect()
    assert Counter(row.change for row in lineage_rows) == {"unchanged": 100}
    assert metrics.shuffled_rows < 2.5 * 200


def test_number_repair_pivots_only_changed_data(spark, walls):
    # The malformed number is synthetic test data.
    walls.element("v2", volume="2,5")
    walls.element("v2", volume=4)
    assert shuffled_rows(spark, "number_repair_job", walls.write()) < ELEMENT_COUNT / 10


def test_number_repair_computes_both_totals_in_one_scan_and_shuffles_valid_elements_once(
    spark, walls
):
    # The malformed number is synthetic test data.
    walls.element(volume="2,5")
    source = walls.write()
    with measured_work(spark) as metrics:
        actual = COMMANDS["number_repair_job"](spark, source).toArrow()
    assert_same_tables(actual, run_sql(source, load_statement("number_repair_job")))
    assert metrics.read_rows < 3.5 * VALUE_COUNT
    assert metrics.shuffled_rows < 1.5 * ELEMENT_COUNT


def test_premise_extract_is_gzip_compressed(spark, tables, tmp_path):
    tables.current("c1", "premise")
    for area in range(ELEMENT_COUNT):
        tables.part(name="Кухня", part_area=area)
    folder = str(tmp_path / "extract")
    assert (
        COMMANDS["premise_extract_job"](spark, tables.write(), folder=folder).count()
        == 2000
    )
    (file,) = Path(current_output(spark, folder)).glob("values/part-*")
    csv_bytes = gzip.decompress(file.read_bytes())
    assert (
        csv_bytes.startswith(b"value_id;construction_object_id;")
        and csv_bytes.count(b"\n") == 2001
    )
    assert file.stat().st_size < len(csv_bytes) / 5


def test_recognized_values_are_shuffled_once(spark, walls):
    assert (
        shuffled_rows(spark, "recognized_values", walls.write())
        < VALUE_COUNT + 2.5 * ELEMENT_COUNT
    )


def test_packed_cells_shuffle_fewer_bytes_than_structs(spark, walls):
    source = ParquetWarehouse(spark, walls.write())
    pivot = ElementPivot()
    cells_df = pivot.cells(pivot.slotted(source, source.table("volume_values")))
    with measured_work(spark) as struct_metrics:
        expected = pivot.typed(cells_df).toArrow()
    with measured_work(spark) as packed_metrics:
        actual = COMMANDS["volume_elements"](spark, source).toArrow()
    assert_same_tables(actual, expected)
    assert packed_metrics.shuffled_bytes < 0.95 * struct_metrics.shuffled_bytes


def test_packed_cells_preserve_family_and_id_sort_order(spark, tables):
    families = ("recognition", "standard", "calculation", "location", None)
    ids = (None, -(2**63), -1, 0, 127, 128, 256, 2**63 - 1)
    expected = {}
    for index, pair in enumerate(combinations(product(families, ids), 2)):
        element_id = f"e{index}"
        expected[element_id] = ("", " Стена\n", "\0я")[index % 3]
        for (family, value_id), text in zip(
            reversed(pair), ("\0", expected[element_id])
        ):
            tables.add(
                "volume_values", value_id, "v1", element_id, family, "mark", text
            )
    elements_df = COMMANDS["volume_elements"](spark, tables.write())
    assert dict(elements_df.select("element_id", "mark").collect()) == expected
