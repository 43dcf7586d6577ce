"""Tests that parallel reads of large multiline CSV files match a sequential read."""

import csv
import io
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from floorwise.session import temporary_setting
from floorwise.sources import csv as csv_source
from floorwise.sources.csv import CSV_OPTIONS, read_export, read_export_with_row_numbers
from floorwise.sources.csv_rows import read_multiline_rows


@pytest.fixture(autouse=True)
def every_file_is_long(spark, monkeypatch):
    monkeypatch.setattr(csv_source, "SMALL_EXPORT_BYTES", 0)
    monkeypatch.setattr(csv_source, "LONG_FILE_BYTES", 0)
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "5k"):
        yield


def to_csv_text(rows, line_break: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_break).writerows(rows)
    return buffer.getvalue()


def read_multiline_csv(spark, path) -> list:
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(str(path)).collect()


def is_parquet_backed(df) -> bool:
    return all(file.endswith(".parquet") for file in df.inputFiles())


@pytest.mark.parametrize(
    ("encoding", "line_break"), [("utf-8-sig", "\n"), ("windows-1251", "\r\n")]
)
def test_preserves_rows_and_row_numbers_across_splits(
    spark, tmp_path, encoding, line_break
):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product('я;"\\\n\r ', repeat=size)
    ]
    texts.append('a cell that spans splits;"\n\n' * 500)
    random.Random(1).shuffle(texts)
    input_rows = [
        (text, str(number), texts[number - 1]) for number, text in enumerate(texts)
    ]
    path = tmp_path / "room export.csv"
    header = ["Имя", "no.", "last `cell`"]
    lines = [header, *input_rows[:70], (), *input_rows[70:]]
    path.write_bytes(to_csv_text(lines, line_break).encode(encoding))

    df = read_export_with_row_numbers(spark, str(path), encoding.removesuffix("-sig"))
    assert is_parquet_backed(df) and df.columns == [*header, "_file", "_row"]
    assert sorted(df.collect(), key=lambda row: row["_row"]) == [
        (
            *(cell.replace(line_break, "\n") or None for cell in row),
            "room%20export.csv",
            number,
        )
        for number, row in enumerate(input_rows)
    ]


def test_parallel_read_matches_sequential_read(spark, tmp_path):
    # Synthetic data: too few or too many fields, blanks, an inch mark and a stray carriage return.
    malformed = '1\n2;a;b;c\n \n\n3;5" pipe;""\n4;a;b\r\n#5;"a\r\nb";"\n"\n'
    rows = to_csv_text(
        (number, f"line {number}\nand the next", "x") for number in range(1500)
    )
    (tmp_path / "unix.csv").write_bytes(
        f"id;remark;mark\n{malformed}{rows}{malformed}6;last".encode()
    )
    crlf_text = f"id;remark;mark\n{malformed}7;last".replace("\n", "\r\n")
    (tmp_path / "windows.csv").write_bytes(crlf_text.encode())
    (tmp_path / "bare.csv").write_bytes(b"id;remark;mark\n")
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        df = read_export(spark, str(tmp_path))
        actual = df.withColumn("task", F.spark_partition_id()).collect()
    assert is_parquet_backed(df)
    assert Counter(row[:-1] for row in actual) == Counter(
        read_multiline_csv(spark, tmp_path)
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


# Synthetic data: files with malformed quoting, CR-only line endings and mixed line endings.
@pytest.mark.parametrize(
    "text",
    [
        'id;remark\n1;"left open\n2;b\n',
        'id;remark\n1;"a\nb" and more\n2;c\n',
        'id;remark\n1;5"\n2;"a\nb"\n3;6"\n',
        'id;remark\r1;"a\nb"\r2;c\r',
        'id;remark\r\n1\n2;a\r\n3;"a\nb"\r\n',
    ],
)
def test_ambiguous_row_boundaries_fall_back_to_sequential_read(spark, tmp_path, text):
    path = tmp_path / "rooms.csv"
    path.write_bytes(text.encode())
    df = read_export(spark, str(path))
    assert not is_parquet_backed(df) and df.collect() == read_multiline_csv(spark, path)


def test_files_with_different_headers_are_not_unioned_by_position(spark, tmp_path):
    (tmp_path / "first.csv").write_text('id;"area\nnet"\n1;2\n')
    (tmp_path / "second.csv").write_text('id;"area\ngross"\n3;4\n')
    assert read_multiline_rows(spark, str(tmp_path), "UTF-8") is None
