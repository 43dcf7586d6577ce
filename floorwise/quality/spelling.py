"""Detect spelling variants, which exact-match reports would drop or count separately."""

from functools import reduce

from pyspark.sql import DataFrame

from floorwise.catalog.dictionary import dictionary_lookup
from floorwise.functions import aliased_columns
from floorwise.operators.picks import first_per_group
from floorwise.session import materialize
from floorwise.sources.schemas import VALUE_TABLES
from floorwise.sources.warehouse import Warehouse

# The parameters whose values reports filter or group by.
CATEGORICAL_PARAMETERS = (
    *(
        "destination",
        "room_kind",
        "category",
        "name",
        "section_no",
        "flat_type",
        "sale_type",
    ),
    *("sk_name", "material", "section"),
)

# Latin letters and their Cyrillic homoglyphs, which look alike in upper or lower case.
LATIN = "abcehkmoptxy"
CYRILLIC = "авсенкмортху"

WHITESPACE_NORMALIZED = r"trim(regexp_replace(param_value, r'\p{IsWhite_Space}+', ' '))"
SPELLING_KEY = f"translate(lower({WHITESPACE_NORMALIZED}), '{LATIN}', '{CYRILLIC}')"


def find_misspelt_values(source: Warehouse) -> DataFrame:
    """Find values that differ from a more frequent one only in case, whitespace or homoglyphs.

    Spellings are joined on a normalized key, so each is compared only with its most frequent form.
    """
    code_lookup = dictionary_lookup(
        source, "param_id", "code", where=f"code IN {CATEGORICAL_PARAMETERS}"
    )
    columns = ("value_id", "param_id", "param_value")
    value_dfs = (
        source.table(table).select(*columns) for table in VALUE_TABLES.values()
    )
    values_df = reduce(DataFrame.union, value_dfs).where("param_value IS NOT NULL")
    spellings_df = materialize(
        code_lookup.attach(values_df, spread_by="value_id")
        .groupBy("code", "param_value")
        .agg(*aliased_columns(row_count="count(*)", skeleton=SPELLING_KEY))
    )
    join_key = ["code", "skeleton"]
    canonical_df = first_per_group(
        spellings_df, join_key, "row_count DESC, param_value"
    ).select(
        *join_key, *aliased_columns(usual_value="param_value", usual_count="row_count")
    )
    return (
        spellings_df.join(canonical_df, join_key)
        .where("param_value != usual_value")
        .drop("skeleton")
    )
