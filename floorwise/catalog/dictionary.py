"""Resolve dictionary ids to display titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwise.errors import UsageError
from floorwise.operators.lookup import Lookup
from floorwise.sources.warehouse import Warehouse

# Titles of the two design stages that reports refer to explicitly.
DESIGN_STAGE = "Стадия П"
WORKING_STAGE = "Стадия РД"


def dictionary_lookup(
    source: Warehouse, join_key: str, *columns: Column | str, where: str = "true"
) -> Lookup:
    """Build a lookup of dictionary `columns`, with the entry id aliased to `join_key`."""
    entries_df = source.table("dict_entries").select(
        F.expr(f"entry_id AS {join_key}"), *columns
    )
    return Lookup(entries_df.where(where), (join_key,), source.is_small("dict_entries"))


def join_title(
    source: Warehouse,
    df: DataFrame,
    join_key: str,
    title_column: str = "title",
    how: str = "left",
) -> DataFrame:
    """Add the dictionary title for `join_key` to `df`. An inner join drops unknown ids."""
    return dictionary_lookup(
        source, join_key, F.expr(f"title AS {title_column}")
    ).attach(df, how=how)


def get_titles_by_kind(source: Warehouse, *kinds: str) -> list[str]:
    """Return the sorted, distinct titles of dictionary entries of the given kinds."""
    return sorted({entry.title for entry in source.dictionary() if entry.kind in kinds})


def validate_stage(source: Warehouse, stage: str) -> None:
    """Raise `UsageError` for an unknown stage title, which would otherwise give an empty report."""
    valid_stages = get_titles_by_kind(source, "stage")
    if stage not in valid_stages:
        raise UsageError(
            f"unknown stage {stage!r}; choose from {', '.join(valid_stages)}"
        )
