"""Referential integrity checks, count reconciliation and table profiling."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.sources.schemas import DATABASE_SCHEMAS, SCHEMAS, VALUE_TABLES
from floorwise.sources.warehouse import Warehouse

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "bim_models.stage_id": "dict_entries",
    "premise_values.param_id": "dict_entries",
    "volume_values.param_id": "dict_entries",
    "object_sections.section_type_id": "dict_entries",
    "section_floors.floor_type_id": "dict_entries",
    "object_meta.release_id": "dict_entries",
    "premise_values.calc_id": "calcs",
    "volume_values.calc_id": "calcs",
    "calcs.model_version_id": "model_versions",
    "model_versions.model_id": "bim_models",
    "section_floors.section_id": "object_sections",
}


def find_dangling_ids(source: Warehouse) -> DataFrame:
    """Count the null and dangling references per foreign key, which joins would silently drop.

    IDs are aggregated before the join, so a hot key contributes only one row and causes no skew.
    """
    foreign_keys_df = _union_all(
        _select_foreign_key_values(source, foreign_key) for foreign_key in FOREIGN_KEYS
    )
    primary_keys_df = _union_all(
        source.table(table).selectExpr(
            f"'{table}' AS target",
            f"{SCHEMAS[table].names[0]} AS id",
            "true AS is_known",
        )
        for table in dict.fromkeys(FOREIGN_KEYS.values())
    )
    placeholders_df = source.spark.sql(
        f"SELECT explode(array{tuple(FOREIGN_KEYS)}) AS link"
    )
    is_dangling = "id IS NOT NULL AND is_known IS NULL"
    aggregations = aliased_columns(
        row_count=total("count"),
        null_rows=total("count", "id IS NULL"),
        dangling_rows=total("count", is_dangling),
        dangling_ids=f"count_if({is_dangling})",
    )
    return (
        foreign_keys_df.groupBy("link", "target", "id")
        .count()
        .join(primary_keys_df, ["target", "id"], "left")
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(*aggregations)
    )


def compare_element_counts(source: Warehouse) -> DataFrame:
    """Reconcile stored element counts with the model version's, for each calculation with values."""
    declared_counts_df = (
        source.table("calcs")
        .join(source.table("model_versions"), "model_version_id")
        .selectExpr("calc_id", "elements_count AS declared_elements")
    )
    status = """CASE WHEN declared_elements IS NULL THEN 'unknown'
                     WHEN stored_elements < declared_elements THEN 'short'
                     WHEN stored_elements > declared_elements THEN 'surplus'
                     ELSE 'complete' END"""
    result_columns = aliased_columns(
        missing_elements="declared_elements - stored_elements", status=status
    )
    return (
        _union_all(
            source.table(table).select(*ELEMENT_KEY) for table in VALUE_TABLES.values()
        )
        .groupBy("calc_id")
        .agg(*aliased_columns(stored_elements="count(DISTINCT element_id)"))
        .join(declared_counts_df, "calc_id", "left")
        .select("calc_id", "declared_elements", "stored_elements", *result_columns)
    )


def profile_tables(source: Warehouse) -> DataFrame:
    """Return exact counts of rows, distinct IDs and null cells for each database table."""
    placeholders_df = source.spark.sql(
        f"SELECT explode(array{tuple(DATABASE_SCHEMAS)}) AS table_name"
    )
    return (
        _union_all(_encode_id_bitmaps(source, table) for table in DATABASE_SCHEMAS)
        .groupBy("table_name", "text_id", "id_block")
        .agg(
            *aliased_columns(
                rows="count(*)", ids="bit_count(bit_or(id_bit))", nulls="sum(nulls)"
            )
        )
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                row_count=total("rows"),
                distinct_keys=total("ids"),
                null_cells=total("nulls"),
            )
        )
    )


def _encode_id_bitmaps(source: Warehouse, table: str) -> DataFrame:
    """Return each row's null count and its ID encoded as one bit of a bitmap block.

    IDs in the value tables are mostly consecutive integers, so packing them into 64-bit blocks
    shuffles one row per block instead of 64.
    """
    primary_key, *_ = columns = SCHEMAS[table].names
    if table in VALUE_TABLES.values():
        bitmap_columns = aliased_columns(
            text_id="NULL",
            id_block=f"{primary_key} >> 6",
            id_bit=f"1L << int({primary_key} & 63)",
        )
    else:
        bitmap_columns = aliased_columns(
            text_id=primary_key,
            id_block="NULL",
            id_bit=f"bigint({primary_key} IS NOT NULL)",
        )
    null_count = " + ".join(f"int({column} IS NULL)" for column in columns)
    return source.table(table).select(
        *aliased_columns(table_name=f"'{table}'", nulls=null_count), *bitmap_columns
    )


def _select_foreign_key_values(source: Warehouse, foreign_key: str) -> DataFrame:
    table, column = foreign_key.split(".")
    return source.table(table).selectExpr(
        f"'{foreign_key}' AS link",
        f"'{FOREIGN_KEYS[foreign_key]}' AS target",
        f"{column} AS id",
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
