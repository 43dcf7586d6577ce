"""Tests for sources and sinks."""

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from floorwise import ParquetWarehouse, Warehouse, current_output
from floorwise.errors import NoPublishedOutputError, SourceError, UsageError
from floorwise.sinks.csv import write_csv
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder
from floorwise.sinks.keyed_table import KeyedTable
from floorwise.sources.csv import read_internal_csv, union_exports
from floorwise.sources.sheets import HEADER_MAPPINGS, read_sheet
from tests.comparison import assert_same_rows
from tests.tables import collect_sorted_rows

SPECIAL_CHARACTERS = 'я;"\\\n\r\t #\0\ufeff'


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    short_texts = (
        "".join(chars)
        for n in range(5)
        for chars in product(SPECIAL_CHARACTERS, repeat=n)
    )
    texts = [None, "\\N", "null", 'long;"\n' * 20_000, *short_texts]
    df = spark.createDataFrame(
        pa.table({"first": texts, "no": range(len(texts)), "last": texts})
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_same_rows(read_internal_csv(spark, str(tmp_path / "rows"), df.schema), df)


def test_exports_are_unioned_by_column_name_in_any_order(spark, tmp_path):
    rooms_path = tmp_path / "rooms.csv"
    windows_path = tmp_path / "windows.csv"
    rooms_path.write_bytes('id;floor;name\n1;3;" a;\r\nb "\n2;x;""\n'.encode())
    windows_path.write_bytes("\ufeffside;id\r\nЮ;3\r\n".encode())
    expected = [
        ("1", 3, " a;\r\nb ", None),
        ("2", None, None, None),
        ("3", None, None, "Ю"),
    ]
    for paths in ([rooms_path, windows_path], [windows_path, rooms_path]):
        union_df = union_exports(
            spark, list(map(str, paths)), {"floor": "int", "absent": "int"}
        )
        assert collect_sorted_rows(union_df, "id", "floor", "name", "side") == expected
    with pytest.raises(UsageError):
        union_exports(spark, [])


def test_read_sheet_adds_row_numbers_and_object_id_from_file_name(spark, tmp_path):
    header = ";".join(HEADER_MAPPINGS["crm_export"])
    for object_id in ("o1", "o2"):
        (tmp_path / f"{object_id}.csv").write_bytes(
            f"{header}\n;Дом\n007;ЖК-{object_id}\n".encode()
        )
    export_df = read_sheet(spark, "crm_export", str(tmp_path)).where("code IS NOT NULL")
    assert collect_sorted_rows(
        export_df, "construction_object_id", "row_no", "code", "lot_name"
    ) == [
        ("o1", 1, "007", "ЖК-o1"),
        ("o2", 1, "007", "ЖК-o2"),
    ]


def test_unreadable_sheet_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "short.csv").write_text("construction_object_id;stage\no1;x\n")
    (tmp_path / "broken.parquet").write_text("not Parquet")
    expected_errors = {
        "short.csv": "object_name is missing",
        "broken.parquet": "cannot",
        "gone": "cannot",
    }
    for file_name, message in expected_errors.items():
        with pytest.raises(SourceError, match=message):
            read_sheet(spark, "object_sheet", str(tmp_path / file_name))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (ParquetWarehouse(spark, str(tmp_path)), Warehouse(spark)):
        with pytest.raises(SourceError, match="no table calcs"):
            source.table("calcs")


def test_is_small_respects_broadcast_thresholds(spark, messy, monkeypatch):
    monkeypatch.setattr("floorwise.sources.warehouse.BROADCAST_BYTES", 20_000)
    monkeypatch.setattr("floorwise.operators.lookup.BROADCAST_ROWS", 5)
    source = ParquetWarehouse(spark, messy)
    assert source.is_small("calcs")
    assert not source.is_small("premise_values")
    assert not source.replacing(calcs=source.table("calcs")).is_small("calcs")


def test_interrupted_publish_keeps_previous_output_current(spark, tmp_path):
    editions = Editions(Folder(spark, str(tmp_path)))
    with pytest.raises(NoPublishedOutputError):
        current_output(spark, str(tmp_path))
    with editions.publish(stage="Стадия П") as first:
        pass
    with pytest.raises(InterruptedError), editions.publish():
        raise InterruptedError
    assert editions.current() == first
    with editions.publish() as third:
        pass
    assert (third.number, current_output(spark, str(tmp_path))) == (
        3,
        third.folder.path,
    )


def test_upsert_replaces_all_rows_for_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("floorwise.sinks.keyed_table.BROADCAST_BYTES", 0)
    folder = Folder(spark, str(tmp_path))
    table = KeyedTable(
        folder, ("key",), "key string, n int", spread_by="n", max_layers=2
    )
    assert table.read().isEmpty()
    expected_by_batch = {
        "('a', 1), ('a', 2), ('b', 3)": [("a", 1), ("a", 2), ("b", 3)],
        "('a', 4), ('c', 5)": [("a", 4), ("b", 3), ("c", 5)],
        "('c', 6)": [("a", 4), ("b", 3), ("c", 6)],
    }
    for batch, expected in expected_by_batch.items():
        table.upsert(spark.sql(f"SELECT * FROM VALUES {batch} AS rows(key, n)"))
        assert collect_sorted_rows(table.read()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), ("id",), "id bigint, n int", max_layers=2
    )
    table.upsert(spark.range(50_000).selectExpr("id", "0 AS n"))
    base_files = set(table.read().inputFiles())
    for n in (1, 2):
        table.upsert(spark.range(n, n + 2).selectExpr("id", f"{n} AS n"))
    assert collect_sorted_rows(table.read().where("id < 5")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 0),
    ]
    assert (
        len({Path(file).parent for file in set(table.read().inputFiles()) - base_files})
        == 1
    )
    assert base_files < set(table.read().inputFiles())
