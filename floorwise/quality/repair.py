"""Repair numeric values that were entered with decimal commas, spaces or units."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import as_double, as_int, total
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.operators.sieve import with_bloom_filter_flag
from floorwise.premises import parameters
from floorwise.premises.parts import PremiseValues
from floorwise.sources.schemas import SCHEMAS
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes import elements

# Unit suffix patterns by parameter. Other parameters default to metres, plain, square or cubic.
UNITS = {"thickness": "мм", "mass": "кг"}
METRE_UNIT_PATTERN = "м[2²3³]?"

# Regular and no-break spaces are both used as thousands separators.
SPACE_PATTERN = r"[\x20\xA0]"


def _filter_numeric_types(types: Mapping[str, str]) -> dict[str, str]:
    return {
        code: data_type for code, data_type in types.items() if data_type != "string"
    }


# For each value table, the parameters that reports read as numbers, and their data types.
NUMERIC_TYPES_BY_TABLE = {
    "premise_values": _filter_numeric_types(parameters.PARAMETER_TYPES),
    "volume_values": _filter_numeric_types(elements.COLUMN_TYPES),
}

# One-letter state tags for an element: before cleaning, after cleaning, or the same in both.
OLD, NEW, UNCHANGED = "o", "n", "u"

CLEAN_TEXT = "if(is_faulty, new_text, param_value)"


def clean_values(source: Warehouse, table: str) -> DataFrame:
    """Return the full table with unparseable numbers repaired or set to null. Needs no shuffle."""
    flagged_df = _flag_and_repair(_coded(source, table))
    return flagged_df.withColumn("param_value", F.expr(CLEAN_TEXT)).select(
        SCHEMAS[table].names
    )


def get_changed_values(source: Warehouse, table: str) -> DataFrame:
    """Return the distinct rows that `clean_values` changes, with `old_text` and `new_text`."""
    columns = (
        "value_id",
        "calc_id",
        "element_id",
        "code",
        "param_value AS old_text",
        "new_text",
    )
    invalid_df = _flag_and_repair(_coded(source, table)).where("is_faulty")
    return invalid_df.selectExpr(f"'{table}' AS table_name", *columns).distinct()


def compare_repair_totals(
    changes_df: DataFrame, source: Warehouse, table: str
) -> DataFrame:
    """Return change counts and the totals before and after repair per calculation and parameter."""
    metrics = {
        "repaired": "count(new_text)",
        "cleared": "count(old_text) - count(new_text)",
        "total_before": f"sum(subtotal) FILTER (WHERE state != '{NEW}')",
        "total_after": f"sum(subtotal) FILTER (WHERE state != '{OLD}')",
    }
    subtotals_df = _compute_subtotals(
        _filter_to_affected(changes_df, source, table), table
    )
    return (
        changes_df.unionByName(subtotals_df, allowMissingColumns=True)
        .groupBy("calc_id", "code")
        .agg(*aliased_columns(**metrics))
        .where("repaired + cleared > 0")
        .selectExpr(f"'{table}' AS table_name", "calc_id", "code", *metrics)
        .fillna(0, ["total_before", "total_after"])
    )


def _coded(source: Warehouse, table: str) -> DataFrame:
    """Return all rows, adding `code` and the integer flag `whole` for numeric parameters."""
    types = NUMERIC_TYPES_BY_TABLE[table]
    is_integer = (
        F.col("code")
        .isin([code for code in types if types[code] == "int"])
        .alias("whole")
    )
    code_lookup = dictionary_lookup(
        source, "param_id", "code", is_integer, where=f"code IN {tuple(types)}"
    )
    return code_lookup.attach(source.table(table), how="left", spread_by="value_id")


def _flag_and_repair(df: DataFrame, where: str = "true") -> DataFrame:
    """Add `is_faulty` and `new_text` to `_coded` rows, flagging only those that match `where`."""

    def parse_number_sql(column: str) -> str:
        return f"if(whole, {as_int(column)}, {as_double(column)})"

    unit_cases = " ".join(
        f"WHEN '{code}' THEN '{unit}'" for code, unit in UNITS.items()
    )
    unit_pattern = (
        f"concat(CASE code {unit_cases} ELSE '{METRE_UNIT_PATTERN}' END, r'\\z')"
    )
    without_spaces = f"regexp_replace(param_value, r'{SPACE_PATTERN}', '')"
    repaired_sql = (
        f"replace(regexp_replace({without_spaces}, {unit_pattern}, ''), ',', '.')"
    )
    is_numeric = "code IS NOT NULL AND param_value IS NOT NULL"
    is_faulty = (
        f"{where} AND {is_numeric} AND {parse_number_sql('param_value')} IS NULL"
    )
    # Store the repaired text in a column so it is evaluated once, however often
    # `parse_number_sql` references it.
    return (
        df.withColumn("is_faulty", F.expr(is_faulty))
        .withColumn("mended", F.expr(f"if(is_faulty, {repaired_sql}, NULL)"))
        .withColumn(
            "new_text",
            F.expr(f"if({parse_number_sql('mended')} IS NULL, NULL, mended)"),
        )
    )


def _filter_to_affected(
    changes_df: DataFrame, source: Warehouse, table: str
) -> Warehouse:
    """Filter the source to changed (calculation, parameter) pairs, plus Bloom false positives.

    An element that may have changed is emitted twice, as `OLD` and `NEW`, and any other once, so
    one scan and one pivot give both totals. Prefixing `calc_id` with the state keeps the two apart.
    """
    numeric_df = _coded(source, table).where("code IS NOT NULL")
    affected_df = (
        with_bloom_filter_flag(numeric_df, changes_df, ["calc_id", "code"])
        .where("is_caught")
        .drop("is_caught")
    )
    flagged_df = _flag_and_repair(
        with_bloom_filter_flag(affected_df, changes_df, ELEMENT_KEY), where="is_caught"
    )
    old_and_new_sql = f"map('{OLD}', param_value, '{NEW}', {CLEAN_TEXT})"
    explode_sql = f"explode(if(is_caught, {old_and_new_sql}, map('{UNCHANGED}', param_value))) AS (state, text)"
    tagged_df = flagged_df.selectExpr("*", explode_sql).withColumns(
        {"calc_id": F.concat("state", "calc_id"), "param_value": F.col("text")}
    )
    return source.replacing(**{table: tagged_df})


def _compute_subtotals(affected_source: Warehouse, table: str) -> DataFrame:
    """Sum `_filter_to_affected` output into a `subtotal` per calculation, parameter and `state`."""
    codes = NUMERIC_TYPES_BY_TABLE[table]
    if table == "premise_values":
        typed_df = PremiseValues.of(affected_source).parts(*codes)
    else:
        typed_df = elements.all_elements(affected_source, *codes)
    group_key = aliased_columns(state="left(calc_id, 1)", calc_id="substr(calc_id, 2)")
    sums = aliased_columns(**{code: total(f"double({code})") for code in codes})
    return (
        typed_df.groupBy(*group_key)
        .agg(*sums)
        .unpivot(["state", "calc_id"], None, "code", "subtotal")
    )
