"""Data quality log for the structural extract: its contents and unresolved sections and floors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from floorwise.catalog.directory import join_section_and_floor
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.volumes.extract import StructuralExtract

MODEL_KEY = ("construction_object_id", "model_name", "version_index")
DETAIL_COLUMNS = ("model_name", "version_index", "section", "morphotype", "floor_title")


@dataclass(frozen=True)
class QualityCheck:
    """A count of elements matching a condition, grouped by the `DETAIL_COLUMNS` that locate the issue."""

    name: str
    by: tuple[str, ...] = ()
    condition: str = "true"

    def entry(self) -> str:
        """Build a SQL struct expression for the log row that an element is counted in.

        The expression is null if the condition is not met or any `by` column is null.
        """
        predicate = " AND ".join(
            [self.condition, *(f"{column} IS NOT NULL" for column in self.by)]
        )
        detail_exprs = ", ".join(
            column if column in self.by else f"NULL AS {column}"
            for column in DETAIL_COLUMNS
        )
        return f"if({predicate}, struct('{self.name}' AS check_name, {detail_exprs}), NULL)"


CHECKS = (
    QualityCheck("models", ("model_name", "version_index")),
    QualityCheck("sections", ("model_name", "section", "morphotype")),
    QualityCheck("no_section", condition="section IS NULL"),
    QualityCheck("no_floor", condition="lacks_level"),
    QualityCheck(
        "unresolved_sections",
        ("model_name", "section", "floor_title"),
        "morphotype IS NULL",
    ),
    QualityCheck(
        "unresolved_floors",
        ("model_name", "section", "floor_title"),
        "floor_type IS NULL",
    ),
)


def build_extract_log(extract: StructuralExtract) -> DataFrame:
    """Run all `CHECKS` in a single pass. Ungrouped checks are reported even when their count is 0."""
    floor_counts_df = (
        extract.elements("section", "floor_label")
        .groupBy(
            *MODEL_KEY,
            "section",
            "floor_title",
            *aliased_columns(lacks_level="floor_label IS NULL"),
        )
        .count()
    )
    ungrouped_check_names = tuple(check.name for check in CHECKS if not check.by)
    placeholders_df = extract.source.spark.sql(
        f"SELECT explode(array{ungrouped_check_names}) AS check_name"
    )
    return (
        join_section_and_floor(extract.source, floor_counts_df)
        .selectExpr(
            f"inline(array({', '.join(check.entry() for check in CHECKS)}))", "count"
        )
        .where("check_name IS NOT NULL")
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("check_name", *DETAIL_COLUMNS)
        .agg(*aliased_columns(elements=total("count")))
    )
