"""Tests for the JDBC source. Spark temp views mock the database and run the SQL sent to it."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise import JdbcWarehouse, ParquetWarehouse
from floorwise.catalog.current import volume_calc_lookup
from floorwise.errors import SourceError
from floorwise.premises.parameters import PARAMETER_TYPES as PREMISE_TYPES
from floorwise.premises.parts import PremiseValues
from floorwise.session import temporary_setting
from floorwise.sources import jdbc
from floorwise.sources.schemas import DATABASE_SCHEMAS, STRUCTURAL_FAMILIES
from floorwise.volumes.elements import COLUMN_TYPES as STRUCTURAL_TYPES
from floorwise.volumes.queries import recognized_values
from tests.comparison import assert_same_rows


def dictionary(kind: str, columns: str) -> str:
    return f"(SELECT entry_id AS {columns} FROM dict_entries WHERE kind = '{kind}')"


def values(param_column: str, from_clause: str, *extra_columns: str) -> str:
    id_columns = ", ".join(
        ["calc_id", "element_id AS model_version_element_id", *extra_columns]
    )
    return f"(SELECT {id_columns}, param_id AS {param_column}, param_value AS value FROM {from_clause})"


MODEL_STAGE_ID_EXPR = "construction_object_id || stage_id AS model_stage_id"
SECTION_ID_EXPR = "section_id AS construction_object_section_id"

# The sample tables decomposed into the normalized schema.
NORMALIZED_TABLES = {
    "bim.stages": dictionary("stage", "stage_id, title"),
    "dict.section_types": dictionary(
        "section_type", "section_type_id, title, is_parking"
    ),
    "dict.floor_types": dictionary("floor_type", "floor_type_id, title, is_parking"),
    "release.releases": dictionary("release", "release_id, title AS name"),
    "prem.params": dictionary("premise", "param_id, title"),
    **{
        f"param.{kind}": dictionary(kind, f"{kind}_id, title")
        for kind in STRUCTURAL_FAMILIES
    },
    "cp.construction_objects_meta": "object_meta",
    "sections.construction_object_sections": (
        f"(SELECT {SECTION_ID_EXPR}, * EXCEPT (section_id) FROM object_sections)"
    ),
    "sections.construction_object_floors": (
        f"(SELECT {SECTION_ID_EXPR}, title, floor_type_id FROM section_floors)"
    ),
    "bim.model_stages": (
        f"(SELECT DISTINCT {MODEL_STAGE_ID_EXPR}, construction_object_id, stage_id FROM bim_models)"
    ),
    "bim.models": (
        f"(SELECT {MODEL_STAGE_ID_EXPR}, model_name AS name,"
        " * EXCEPT (construction_object_id, stage_id, model_name) FROM bim_models)"
    ),
    "bim.model_versions": "model_versions",
    "calcp.calcs": "(SELECT * EXCEPT (calc_type) FROM calcs WHERE calc_type = 'premise')",
    "calc.calcs": "(SELECT * EXCEPT (calc_type) FROM calcs WHERE calc_type = 'volumes')",
    "calcp.calcs_j_param": values(
        "param_id", "premise_values", "value_id AS calcs_j_param_id"
    ),
    **{
        f"calc.calcs_j_param_{family}": values(
            f"{family}_id", f"volume_values WHERE param_family = '{family}'"
        )
        for family in STRUCTURAL_FAMILIES
    },
}


@pytest.fixture
def stored(spark, data_dir, monkeypatch):
    """Yield the Parquet warehouse whose tables back the mock database."""
    source = ParquetWarehouse(spark, str(data_dir / "sf0.001"))
    for name in DATABASE_SCHEMAS:
        source.table(name).createOrReplaceTempView(name)

    def fake_load(
        self, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        queries = (
            f"SELECT * FROM {relation} WHERE {predicate}"
            for predicate in predicates or ["true"]
        )
        return reduce(
            DataFrame.union, (spark.sql(query).coalesce(1) for query in queries)
        )

    monkeypatch.setattr(JdbcWarehouse, "_load", fake_load)
    # Keep one task per statement, as with a real JDBC connection.
    with temporary_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
        yield source


@pytest.mark.parametrize(
    "table", ["volume_values", "calcs", "model_versions", "section_floors"]
)
def test_partitioned_read_returns_each_row_exactly_once(spark, stored, table):
    df = JdbcWarehouse(spark, "jdbc:none", connections=3).table(table)
    assert df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert_same_rows(df, stored.table(table))


def count_rows_per_connection(df: DataFrame) -> list[int]:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [row["count"] for row in partition_ids_df.groupBy("task").count().collect()]


@pytest.mark.parametrize("ids", ["if(id = 0, 9000000000000000000, id)", "id * id * id"])
def test_partitions_are_balanced_with_outlier_or_skewed_ids(spark, stored, ids):
    filler_columns = (
        f"'x' AS {name}" for name in DATABASE_SCHEMAS["premise_values"].names[1:]
    )
    input_df = spark.range(40_000).selectExpr(f"{ids} AS value_id", *filler_columns)
    input_df.createOrReplaceTempView("premise_values")
    result_df = JdbcWarehouse(spark, "jdbc:none", connections=4).table("premise_values")
    sizes = count_rows_per_connection(result_df)
    assert sum(sizes) == 40_000 and len(sizes) == 4 and max(sizes) < 12_000


@pytest.mark.parametrize("wave", [1000, 3])
def test_pushes_down_any_number_of_calc_ids(spark, stored, monkeypatch, wave):
    monkeypatch.setattr(jdbc, "IDS_PER_STATEMENT", 2)
    monkeypatch.setattr(jdbc, "IDS_PER_WAVE", wave)
    calcs = volume_calc_lookup(stored)
    values_df = stored.table("volume_values")
    assert (
        calcs.rows.count() > 3 and calcs.restrict(values_df).count() < values_df.count()
    )
    result_df = JdbcWarehouse(spark, "jdbc:none", connections=2).narrowed(
        "volume_values", calcs
    )
    assert_same_rows(result_df, calcs.restrict(values_df))


def test_single_calc_is_partitioned_across_all_connections(spark, stored):
    source = JdbcWarehouse(spark, "jdbc:none", connections=4)
    single_calc = stored.choice(
        stored.table("premise_values").selectExpr("max(calc_id) AS calc_id")
    )
    sizes = count_rows_per_connection(source.narrowed("premise_values", single_calc))
    assert len(sizes) == 4 and max(sizes) < 0.3 * sum(sizes)
    assert (
        source.narrowed(
            "premise_values", stored.choice(single_calc.rows.limit(0))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "layout", [{}, {"normalized": True, "relations": NORMALIZED_TABLES}]
)
def test_pushes_down_element_type_filter(spark, stored, layout):
    calcs = volume_calc_lookup(stored)
    values_df = calcs.restrict(stored.table("volume_values")).drop("value_id")
    names_df = values_df.where("param_family = 'recognition'").withColumnRenamed(
        "param_value", "sk_name"
    )
    types_df = names_df.selectExpr("mode(sk_name, true) AS sk_name")
    expected_df = values_df.join(
        names_df.join(types_df, "sk_name"), ["calc_id", "element_id"], "left_semi"
    )
    assert 0 < expected_df.count() < values_df.count() / 2
    source = JdbcWarehouse(spark, "jdbc:none", connections=1, **layout)
    assert_same_rows(
        source.narrowed("volume_values", calcs, types_df).drop("value_id"), expected_df
    )


def test_type_containing_quote_is_not_pushed_down_and_loses_no_rows(spark, stored):
    # Simulate a SQL injection attempt through the structure sheet.
    injection_df = spark.sql(
        "VALUES (999L, :name, 'Объем', 'Этаж')", {"name": "x') OR (\\"}
    )
    sheets = {
        "object_sheet": stored.table("object_sheet"),
        "structure_sheet": stored.table("structure_sheet").union(injection_df),
    }
    source = JdbcWarehouse(spark, "jdbc:none", connections=1).replacing(**sheets)
    assert_same_rows(recognized_values(spark, source), recognized_values(spark, stored))


def test_reconstructs_tables_from_normalized_schema(spark, stored):
    layout = {"normalized": True, "relations": NORMALIZED_TABLES}
    source = JdbcWarehouse(spark, "jdbc:none", connections=3, **layout)
    derived_columns = ("value_id", "floor_id", "code")
    for name in DATABASE_SCHEMAS:
        assert_same_rows(
            source.table(name).drop(*derived_columns),
            stored.table(name).drop(*derived_columns),
        )
    report_params_filter = f"code IN {(*PREMISE_TYPES, *STRUCTURAL_TYPES)} AND title != 'Свободное примечание'"
    assert_same_rows(
        *(
            warehouse.table("dict_entries").where(report_params_filter)
            for warehouse in (source, stored)
        )
    )
    with pytest.raises(SourceError, match="supply it as a sheet"):
        source.table("object_sheet")


def test_duplicate_values_keep_distinct_ids(spark, stored):
    single_row_df = stored.table("premise_values").limit(1)
    duplicated_df = single_row_df.withColumn("value_id", F.explode(F.lit([1, 2])))
    duplicated_df.createOrReplaceTempView("premise_values")
    layout = {"normalized": True, "relations": NORMALIZED_TABLES, "connections": 1}
    result_df = JdbcWarehouse(spark, "jdbc:none", **layout).table("premise_values")
    assert result_df.select("value_id").distinct().count() == 2


def test_unknown_title_is_logged_unless_mapped_by_caller(spark, stored, caplog):
    retitled_columns = (
        "param_id, if(code = 'sale_type', 'Тип для \"продаж\"', title) AS title"
    )
    relations = NORMALIZED_TABLES | {
        "prem.params": dictionary("premise", retitled_columns)
    }

    def count_sale_types(**options) -> int:
        layout = {"normalized": True, "relations": relations, "connections": 1}
        source = JdbcWarehouse(spark, "jdbc:none", **layout, **options)
        return PremiseValues.of(source).parts("sale_type").count()

    assert count_sale_types(titles={'Тип для "продаж"': "sale_type"}) > 0
    assert "sale_type" not in caplog.text
    assert count_sale_types() == 0
    assert "no parameter coded sale_type" in caplog.text


def test_unreachable_database_raises_source_error(spark):
    with pytest.raises(SourceError, match="cannot read calcs from the database"):
        JdbcWarehouse(spark, "jdbc:none").table("calcs")
