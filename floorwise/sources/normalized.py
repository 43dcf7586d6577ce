"""Builds the source tables from a normalized database schema.

In that schema, each dictionary and each value family has its own table, premise and volume
calculations are stored separately, and models join to their object and stage via a link table.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.errors import SourceError
from floorwise.sources.schemas import SCHEMAS, STRUCTURAL_FAMILIES
from floorwise.sources.titles import PREMISE_CODES, STRUCTURAL_CODES

TableReader = Callable[[str], DataFrame]

ELEMENT_ID = "model_version_element_id"
SECTION_ID = "construction_object_section_id"
RECOGNITION_TABLE = "calc.calcs_j_param_recognition"


def build_source_table(
    table: str, read: TableReader, titles: Mapping[str, str]
) -> DataFrame:
    """Build the source table `table` from the database tables that `read` loads by name.

    Schema columns missing from the database are null. `titles` maps non-standard parameter titles
    to their codes.
    """
    if table not in TABLE_READERS:
        raise SourceError(f"the database has no {table}; supply it as a sheet")
    rows = reduce(
        DataFrame.union, (df.to(SCHEMAS[table]) for df in TABLE_READERS[table](read))
    )
    return (
        rows.withColumn("code", _map_title_to_code(titles, "code"))
        if table == "dict_entries"
        else rows
    )


def _read_dictionaries(read: TableReader) -> Iterator[DataFrame]:
    yield _to_dict_entries(read("bim.stages"), "stage", "stage_id")
    yield _to_dict_entries(
        read("dict.section_types"), "section_type", "section_type_id"
    )
    yield _to_dict_entries(read("dict.floor_types"), "floor_type", "floor_type_id")
    releases = read("release.releases").withColumnRenamed("name", "title")
    yield _to_dict_entries(releases, "release", "release_id")
    yield _to_dict_entries(read("prem.params"), "premise", "param_id", PREMISE_CODES)
    for family in STRUCTURAL_FAMILIES:
        yield _to_dict_entries(
            read(f"param.{family}"), family, f"{family}_id", STRUCTURAL_CODES
        )


def _to_dict_entries(
    df: DataFrame, kind: str, id_col: str, codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert a dictionary table to `dict_entries` rows; the code defaults to the title."""
    return df.select(
        F.col(id_col).alias("entry_id"),
        F.lit(kind).alias("kind"),
        _map_title_to_code(codes or {}, "title").alias("code"),
        *(name for name in ("title", "is_parking") if name in df.columns),
    )


def _map_title_to_code(codes: Mapping[str, str], fallback_col: str) -> Column:
    code_by_title = F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values())))
    return F.coalesce(
        code_by_title.cast("map<string, string>")[F.col("title")], fallback_col
    )


def _read_models(read: TableReader) -> Iterator[DataFrame]:
    model_stages = read("bim.model_stages").select(
        "model_stage_id", "construction_object_id", "stage_id"
    )
    yield read("bim.models").withColumnRenamed("name", "model_name").join(
        model_stages, "model_stage_id"
    )


def _read_calcs(read: TableReader) -> Iterator[DataFrame]:
    yield read("calcp.calcs").selectExpr("*", "'premise' AS calc_type")
    yield read("calc.calcs").selectExpr("*", "'volumes' AS calc_type")


def _read_premise_values(read: TableReader) -> Iterator[DataFrame]:
    yield _to_value_rows(read("calcp.calcs_j_param"), "param_id", "calcs_j_param_id")


def _read_volume_values(read: TableReader) -> Iterator[DataFrame]:
    for family in STRUCTURAL_FAMILIES:
        table = f"calcs_j_param_{family}"
        rows = _to_value_rows(read(f"calc.{table}"), f"{family}_id", f"{table}_id")
        yield rows.selectExpr("*", f"'{family}' AS param_family")


def _to_value_rows(df: DataFrame, param_col: str, id_col: str) -> DataFrame:
    """Convert a value table to value rows, with a hash as the `value_id`.

    The database does not record value order, so the hash breaks ties between a cell's values. It
    is based on the row's id; only if the table has no id are equal rows treated as duplicates.
    """
    row_key = id_col if id_col in df.columns else f"calc_id, {ELEMENT_ID}, value"
    return df.selectExpr(
        f"xxhash64({param_col}, {row_key}) AS value_id",
        "calc_id",
        f"{ELEMENT_ID} AS element_id",
        f"{param_col} AS param_id",
        "value AS param_value",
    )


def _read_sections(read: TableReader) -> Iterator[DataFrame]:
    yield read("sections.construction_object_sections").withColumnRenamed(
        SECTION_ID, "section_id"
    )


def _read_floors(read: TableReader) -> Iterator[DataFrame]:
    floor_id = f"md5(to_json(struct({SECTION_ID}, title, floor_type_id))) AS floor_id"
    floors = read("sections.construction_object_floors")
    yield floors.selectExpr(
        floor_id, f"{SECTION_ID} AS section_id", "title", "floor_type_id"
    )


# Maps each source table to a reader of the DataFrames that are unioned to build it.
TABLE_READERS = {
    "dict_entries": _read_dictionaries,
    "object_meta": lambda read: [read("cp.construction_objects_meta")],
    "object_sections": _read_sections,
    "section_floors": _read_floors,
    "bim_models": _read_models,
    "model_versions": lambda read: [read("bim.model_versions")],
    "calcs": _read_calcs,
    "premise_values": _read_premise_values,
    "volume_values": _read_volume_values,
}
