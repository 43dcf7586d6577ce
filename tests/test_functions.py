"""Tests for scalar and aggregate expressions."""

from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import (
    as_double,
    as_int,
    decimal_sum,
    round_to_hundredths,
    total,
)
from floorwise.functions.text import (
    floor_title,
    folder_name,
    concat_with_repeats,
    split_and_trim,
)
from floorwise.functions.times import utc_day, utc_month
from floorwise.premises.registers import equipment_of
from tests.tables import at


def evaluate_expression(spark, build_expr, inputs) -> dict:
    """Map each input to the result of the SQL expression `build_expr('x')`."""
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return dict(
        zip(inputs, (row[0] for row in df.selectExpr(build_expr("x")).collect()))
    )


def test_as_double_parses_only_finite_numeric_literals(spark):
    valid = {"12.5": 12.5, " -3 ": -3.0, "+.5": 0.5, "7.": 7.0, "1.5E-3": 0.0015}
    invalid = [
        "1,5",
        "3 м",
        "NaN",
        "",
        " ",
        "5d",
        "0x10",
        "inf",
        "1e999",
        "2\n",
        "1e",
        ".",
    ]
    expected = valid | dict.fromkeys([None, *invalid])
    assert evaluate_expression(spark, as_double, expected) == expected


def test_as_int_returns_null_for_fractional_or_out_of_range_values(spark):
    expected = {"3.0": 3, "03": 3, "1e2": 100, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "2.5", "1e999", "NaN", None])
    assert evaluate_expression(spark, as_int, expected) == expected


def test_floor_title_is_extracted_verbatim(spark):
    expected = {
        "Этаж -02 (отм. -7.200)": "Этаж -02",
        "Корпус 1, Этаж\u00a014, Этаж 15": "Этаж\u00a014",
        "Этаж -02": "Этаж -02",
        **dict.fromkeys(["Этаж  3", "этаж 3", "Кровля", "NaN", None], "NaN"),
    }
    assert evaluate_expression(spark, floor_title, expected) == expected


def test_equipment_uses_first_matching_rule(spark):
    expected = {
        "ИТП и Венткамера": "Сети вентиляции",
        "Помещение СС": "Сети связи",
        "Помещение ТП": "Сети теплоснабжения",
        "Помещение трансформаторов": "Сети электроснабжения",
        "Мусорокамера": "Промежуточный пункт для вывоза мусора",
        "венткамера": "",
        None: "",
    }
    assert evaluate_expression(spark, equipment_of, expected) == expected


def test_folder_names_are_sanitized_without_collisions(spark):
    names = [
        "Колонна",
        "a/b",
        "a<b",
        "a_b",
        "..",
        "",
        " a",
        "_hidden",
        "я" * 300,
        "я" * 301,
    ]
    folders = evaluate_expression(spark, folder_name, names)
    assert folders["Колонна"] == "Колонна"
    assert len(set(folders.values())) == len(names)
    for folder in folders.values():
        assert not set(folder) & set('/\\<>:"|?*')
        assert folder[0] not in "._ "
        assert len(folder.encode()) < 200


def test_split_and_trim_keeps_empty_items(spark):
    expected = {" a ;b;": ["a", "b", ""], "": [""], None: None}
    assert (
        evaluate_expression(spark, lambda column: split_and_trim(column, ";"), expected)
        == expected
    )


def test_utc_day_and_month_ignore_session_time_zone(spark):
    month_end = at("2024-01-31 23:59:59")
    pre_epoch = at("1969-12-31 23:59:59.5")
    assert evaluate_expression(spark, utc_day, [month_end, pre_epoch]) == {
        month_end: month_end.date(),
        pre_epoch: pre_epoch.date(),
    }
    assert evaluate_expression(spark, utc_month, [month_end]) == {
        month_end: date(2024, 1, 1)
    }


def test_concat_with_repeats_sorts_by_item_value(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES (10, 1), (2, 3) AS counted(item, copies)"
    )
    assert (
        counts_df.agg(F.expr(concat_with_repeats("item", "copies"))).first()[0]
        == "2,2,2,10"
    )


def test_decimal_sums_round_half_to_even_and_handle_overflow(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('down', 0.1D), ('down', 0.025D), ('up', 1.005D), ('up', 0.01D),"
        " ('absurd', 1e30D), ('absurd', 1D), ('nothing', NULL) AS rows(name, x)"
    )
    sums_df = df.groupBy("name").agg(
        *aliased_columns(sum=round_to_hundredths(decimal_sum("x"), total("x")))
    )
    assert dict(sums_df.collect()) == {
        "down": 0.12,
        "up": 1.02,
        "absurd": 1e30,
        "nothing": 0,
    }
