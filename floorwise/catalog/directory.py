"""Reference data for sections, floors and product releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import dictionary_lookup, join_title
from floorwise.functions import aliased_columns
from floorwise.operators.lookup import Lookup
from floorwise.operators.picks import first_per_group
from floorwise.sources.warehouse import Warehouse


def get_sections(source: Warehouse) -> DataFrame:
    """Return all sections with their morphotype, which is null if the type is null or unknown."""
    type_columns = aliased_columns(morphotype="title", section_is_parking="is_parking")
    sections_df = source.table("object_sections").withColumnRenamed("title", "section")
    return (
        dictionary_lookup(source, "section_type_id", *type_columns)
        .attach(sections_df, how="left")
        .select(
            "construction_object_id",
            "section_id",
            "section",
            "morphotype",
            "section_is_parking",
        )
    )


def get_floors(source: Warehouse) -> DataFrame:
    """Return all floors with their floor type, which is null if the type is null or unknown."""
    type_columns = aliased_columns(floor_type="title", floor_is_parking="is_parking")
    floors_df = source.table("section_floors").withColumnRenamed("title", "floor_title")
    return (
        dictionary_lookup(source, "floor_type_id", *type_columns)
        .attach(floors_df, how="left")
        .select(
            "section_id", "floor_id", "floor_title", "floor_type", "floor_is_parking"
        )
    )


def build_floor_directory(source: Warehouse) -> DataFrame:
    """Return the sections of the objects in the object sheet, left-joined to their floors."""
    object_ids_df = (
        source.table("object_sheet")
        .dropna()
        .select("construction_object_id")
        .distinct()
    )
    sections_df = get_sections(source).join(
        object_ids_df, "construction_object_id", "left_semi"
    )
    floors_df = get_floors(source)
    return sections_df.join(floors_df, "section_id", "left").select(
        *sections_df.columns, *floors_df.columns[1:]
    )


def join_section_and_floor(
    source: Warehouse, df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add section and floor ids and types, joining on object, `section` and `floor_title`.

    Each directory is deduplicated on its join key, keeping the smallest id, so the joins never fan
    out. Unmatched rows are kept with nulls.
    """
    join_specs = (
        (
            get_sections(source),
            ("construction_object_id", "section"),
            "section_id",
            "object_sections",
        ),
        (
            get_floors(source),
            ("section_id", "floor_title"),
            "floor_id",
            "section_floors",
        ),
    )
    for directory_df, join_keys, id_column, table in join_specs:
        lookup = Lookup(
            first_per_group(directory_df, join_keys, id_column),
            join_keys,
            source.is_small(table),
        )
        df = lookup.attach(df, how="left", spread_by=spread_by)
    return df


def release_lookup_by_object(source: Warehouse) -> Lookup:
    """Build a lookup from each object to the minimum title among its known product releases."""
    join_key = "construction_object_id"
    releases_df = join_title(
        source, source.table("object_meta"), "release_id", how="inner"
    )
    lookup_df = releases_df.groupBy(join_key).agg(F.min("title").alias("release_name"))
    return Lookup(lookup_df, (join_key,), source.is_small("object_meta"))


def release_lookup_by_name(source: Warehouse) -> Lookup:
    """Build a lookup from each object sheet name to its minimum release title, null if unknown."""
    objects_df = source.table("object_sheet").dropna(
        subset=["construction_object_id", "object_name"]
    )
    lookup_df = (
        release_lookup_by_object(source)
        .attach(objects_df, how="left")
        .groupBy("object_name")
        .agg(F.min("release_name").alias("release_name"))
    )
    return Lookup(lookup_df, ("object_name",), source.is_small("object_sheet"))
