"""Schemas of all source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from floorwise.errors import SourceError

TEXT = StringType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Tables in the BIM database. The first column of each is its primary key.
DATABASE_SCHEMAS = {
    "dict_entries": _build_schema(
        entry_id=TEXT, kind=TEXT, code=TEXT, title=TEXT, is_parking=FLAG
    ),
    "object_meta": _build_schema(construction_object_id=TEXT, release_id=TEXT),
    "object_sections": _build_schema(
        section_id=TEXT, construction_object_id=TEXT, title=TEXT, section_type_id=TEXT
    ),
    "section_floors": _build_schema(
        floor_id=TEXT, section_id=TEXT, title=TEXT, floor_type_id=TEXT
    ),
    "bim_models": _build_schema(
        model_id=TEXT,
        construction_object_id=TEXT,
        stage_id=TEXT,
        model_name=TEXT,
        model_type=TEXT,
        is_archived=FLAG,
        created_at=TIME,
        archived_at=TIME,
    ),
    "model_versions": _build_schema(
        model_version_id=TEXT,
        model_id=TEXT,
        version_index=LONG,
        elements_count=LONG,
        total_elements_count=LONG,
        description=TEXT,
        created_at=TIME,
    ),
    "calcs": _build_schema(
        calc_id=TEXT,
        model_version_id=TEXT,
        calc_type=TEXT,
        recognized=FLAG,
        created_at=TIME,
    ),
    "premise_values": _build_schema(
        value_id=LONG, calc_id=TEXT, element_id=TEXT, param_id=TEXT, param_value=TEXT
    ),
    "volume_values": _build_schema(
        value_id=LONG,
        calc_id=TEXT,
        element_id=TEXT,
        param_family=TEXT,
        param_id=TEXT,
        param_value=TEXT,
    ),
}

# Tables that are manually maintained or exported as spreadsheets.
SHEET_SCHEMAS = {
    "structure_sheet": _build_schema(
        row_no=LONG, sk_name=TEXT, sum_params=TEXT, group_params=TEXT
    ),
    "object_sheet": _build_schema(
        construction_object_id=TEXT, object_name=TEXT, stage=TEXT
    ),
    "crm_export": _build_schema(
        construction_object_id=TEXT,
        row_no=LONG,
        code=TEXT,
        lot_name=TEXT,
        room_kind=TEXT,
        section_int=TEXT,
        floor_no=TEXT,
        flat_index=TEXT,
        rooms=TEXT,
        total_area=TEXT,
        area_no_balcony=TEXT,
        balcony_area=TEXT,
        loggia_area=TEXT,
        terrace_area=TEXT,
        sale_type=TEXT,
        flat_type=TEXT,
    ),
}

LOT_AREA_COLUMNS = (
    "total_area",
    "area_no_balcony",
    "balcony_area",
    "loggia_area",
    "terrace_area",
)

# String columns of each sheet that hold numbers, mapped to the type they are parsed as.
NUMERIC_SHEET_COLUMNS = {
    "structure_sheet": {},
    "object_sheet": {},
    "crm_export": {
        **dict.fromkeys(("section_int", "floor_no", "flat_index", "rooms"), "int"),
        **dict.fromkeys(LOT_AREA_COLUMNS, "double"),
    },
}

# Optional tables that are delivered separately from the database.
DELIVERY_SCHEMAS = {"retail_values": DATABASE_SCHEMAS["premise_values"]}

SCHEMAS = DATABASE_SCHEMAS | SHEET_SCHEMAS | DELIVERY_SCHEMAS

# Maps each model and calculation type to its parameter value table.
VALUE_TABLES = {"premise": "premise_values", "volumes": "volume_values"}

# Maps each value table to the snapshot table that stores its pivoted elements.
PIVOTED_TABLES = {"premise_values": "premise_parts", "volume_values": "volume_elements"}

# Structural parameter families, in order of precedence.
STRUCTURAL_FAMILIES = ("recognition", "standard", "calculation", "location")


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns, raising `SourceError` if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table_name]
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SourceError(
            f"{table_name} does not have its declared columns: {'; '.join(errors)}"
        )
    return df.select(*expected_types)
