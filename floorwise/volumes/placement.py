"""Fallback directory matching on normalized names, for elements with no exact floor match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.directory import join_section_and_floor
from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract

OBJECT_ID = "construction_object_id"

# Matches a regular or non-breaking space.
SPACE_PATTERN = r"[ \x{A0}\x{2007}\x{202F}]"


def normalize_section_name(section: str) -> str:
    """Build SQL to lowercase a section name, remove spaces and abbreviate it: 'Секция 3' becomes 'с3'."""
    return f"replace(regexp_replace(lower({section}), r'{SPACE_PATTERN}', ''), 'секция', 'с')"


def parse_floor_number(label: str) -> str:
    """Build SQL to parse a label's floor number, as a string to avoid overflow; null if absent."""
    number_expr = (
        f"nullif(regexp_extract({label}, r'(?iu)этаж{SPACE_PATTERN}(-?[0-9]+)'), '')"
    )
    return f"regexp_replace({number_expr}, r'^(?:-?0*(?=0$)|(-?)0*)', '$1')"


def placements(extract: StructuralExtract) -> DataFrame:
    """Return elements with no exact floor match, with any ids found by matching normalized names."""
    source = extract.source
    section_lookup = _build_min_id_lookup(
        source, "object_sections", OBJECT_ID, short_form=normalize_section_name("title")
    )
    floor_lookup = _build_min_id_lookup(
        source, "section_floors", "section_id", level=parse_floor_number("title")
    )
    unmatched_df = (
        join_section_and_floor(
            source, extract.elements("section", "floor_label"), "element_id"
        )
        .where("floor_id IS NULL")
        .select(
            "*",
            *aliased_columns(
                short_form=normalize_section_name("section"),
                level=parse_floor_number("floor_label"),
            ),
        )
    )
    for lookup, id_column in (
        (section_lookup, "section_id"),
        (floor_lookup, "floor_id"),
    ):
        joined_df = lookup.attach(unmatched_df, how="left", spread_by="element_id")
        unmatched_df = joined_df.withColumn(
            id_column, F.coalesce(id_column, "found_id")
        ).drop("found_id")
    outcome_expr = """CASE WHEN section_id IS NULL THEN 'no_section'
                      WHEN floor_id IS NULL THEN 'no_floor'
                      ELSE 'placed' END"""
    output_columns = (
        *ELEMENT_KEY,
        OBJECT_ID,
        "section",
        "floor_label",
        "section_id",
        "floor_id",
    )
    return unmatched_df.select(*output_columns, *aliased_columns(outcome=outcome_expr))


def _build_min_id_lookup(
    source: Warehouse, table: str, parent_key: str, **key_exprs: str
) -> Lookup:
    """Build a lookup of the smallest id in a directory table per `parent_key` and normalized title."""
    directory_df = source.table(table)
    lookup_df = directory_df.groupBy(parent_key, *aliased_columns(**key_exprs)).agg(
        F.min(directory_df[0]).alias("found_id")
    )
    return Lookup(lookup_df, (parent_key, *key_exprs), source.is_small(table))
