"""The structural extract with an inferred schema that includes undeclared parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwise.catalog.dictionary import get_titles_by_kind
from floorwise.functions.numbers import cast_text
from floorwise.operators.inference import infer_types
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.session import materialize
from floorwise.sources.schemas import STRUCTURAL_FAMILIES
from floorwise.volumes.extract import MODEL_COLUMNS, StructuralExtract

CONTEXT_COLUMNS = (
    *ELEMENT_KEY,
    *MODEL_COLUMNS,
    "floor_title",
    "morphotype",
    "floor_type",
)


def inferred_extract(extract: StructuralExtract) -> DataFrame:
    """Return each element's model and floor, plus one column per parameter title in use.

    A column is inferred as numeric if all its values are numeric.
    """
    titles = get_titles_by_kind(extract.source, *STRUCTURAL_FAMILIES)
    elements = materialize(extract.wide(titles).select(*CONTEXT_COLUMNS, "by_title"))
    types_by_title = infer_types(
        elements.selectExpr("explode(by_title) AS (title, param_value)").dropna()
    )
    text_columns = [
        F.col("by_title")[title].alias(f"text_{index}")
        for index, title in enumerate(types_by_title)
    ]
    cast_exprs = [
        cast_text(f"text_{index}", data_type)
        for index, data_type in enumerate(types_by_title.values())
    ]
    return (
        elements.select(*CONTEXT_COLUMNS, *text_columns)
        .selectExpr(*CONTEXT_COLUMNS, *cast_exprs)
        .toDF(*CONTEXT_COLUMNS, *types_by_title)
    )
