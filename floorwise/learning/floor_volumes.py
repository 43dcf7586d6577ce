"""Estimate a floor's structural volumes from its gross area, before structures are modelled."""

from pyspark.sql import DataFrame, Row

from floorwise.catalog.current import premise_calc_lookup
from floorwise.catalog.directory import join_section_and_floor
from floorwise.catalog.models import OBJECT_STAGE_KEY
from floorwise.functions import aliased_columns
from floorwise.functions.numbers import total
from floorwise.functions.text import MISSING_LABEL
from floorwise.learning.contexts import ContextHierarchy
from floorwise.learning.holdout import train_test_split_column
from floorwise.operators.lookup import Lookup
from floorwise.premises.areas import gross_floor_area
from floorwise.premises.parts import PremiseValues
from floorwise.sources.warehouse import Warehouse
from floorwise.volumes.extract import StructuralExtract
from floorwise.volumes.standards import FLOOR_KEY

EXAMPLE_KEY = (*OBJECT_STAGE_KEY, "section", "floor_title", "sk_name")

CONTEXTS = ContextHierarchy(
    [
        (),
        ("sk_name",),
        ("sk_name", "morphotype"),
        ("sk_name", "morphotype", "floor_type"),
    ]
)

# Pseudo-count: the parent context's estimate is weighted as this many floors of the child context.
PRIOR_WEIGHT = 4


def examples(source: Warehouse) -> DataFrame:
    """Return `volume` per floor and structure type, for floors with known types and `gross_area`."""
    totals_df = (
        StructuralExtract.of(source)
        .elements("section", "floor_label", "volume")
        .groupBy(*EXAMPLE_KEY)
        .agg(*aliased_columns(volume=total("volume")))
    )
    volumes_df = (
        join_section_and_floor(source, totals_df)
        .where(f"morphotype != '{MISSING_LABEL}' AND floor_type != '{MISSING_LABEL}'")
        .select(
            "*",
            *aliased_columns(
                floor="try_cast(regexp_substr(floor_title, '-?[0-9]+') AS int)"
            ),
        )
    )
    calcs = premise_calc_lookup(source)
    areas_df = calcs.attach(
        gross_floor_area(PremiseValues.of(source, calcs)), *OBJECT_STAGE_KEY
    )
    return (
        volumes_df.join(
            areas_df.withColumnRenamed("section_no", "section"),
            [*OBJECT_STAGE_KEY, "section", "floor"],
        )
        .where("volume > 0 AND gross_area > 0")
        .select(*EXAMPLE_KEY, "morphotype", "floor_type", "gross_area", "volume")
    )


def fit_and_predict(floors_df: DataFrame) -> DataFrame:
    """Split the `examples` by floor, fit on 'train' and add `predicted_volume` to every row."""
    floors_df = floors_df.withColumn(
        "split", train_test_split_column(floors_df, FLOOR_KEY)
    )
    predictions_df = predict(fit(floors_df.where("split = 'train'")), floors_df)
    return predictions_df.select(
        *EXAMPLE_KEY, "gross_area", "volume", "split", "predicted_volume"
    )


def fit(floors_df: DataFrame) -> DataFrame:
    """Compute the median volume per square metre by context; unit errors would skew a mean."""
    stats_expr = (
        "struct(percentile_approx(intensity, 0.5) AS intensity, count(*) AS floors)"
    )
    intensities_df = CONTEXTS.spread(floors_df, "volume / gross_area AS intensity")
    return intensities_df.groupBy("context").agg(*aliased_columns(learned=stats_expr))


def predict(model_df: DataFrame, floors_df: DataFrame) -> DataFrame:
    """Add `predicted_volume` to rows with a structure type, floor types and `gross_area`.

    Uses hierarchical shrinkage: from coarsest to finest, each context moves the estimate towards
    its own median, with a weight that grows with its number of training floors.
    """
    adjustment = (
        f"(seen.intensity - so_far) * seen.floors / (seen.floors + {PRIOR_WEIGHT})"
    )
    merge_lambda = (
        f"(so_far, seen) -> coalesce(so_far + {adjustment}, so_far, seen.intensity)"
    )
    intensity = f"coalesce(aggregate(learned, double(NULL), {merge_lambda}), 0)"
    prediction_cols = aliased_columns(predicted_volume=f"gross_area * {intensity}")
    return CONTEXTS.look_up(floors_df, model_df).select(
        *floors_df.columns, *prediction_cols
    )


def evaluate_holdout_errors(predictions_df: DataFrame) -> Row:
    """Return the test row count, model MAE and baseline MAE (using each type's training mean)."""
    means_df = (
        predictions_df.where("split = 'train'")
        .groupBy("sk_name")
        .agg(*aliased_columns(mean="avg(volume)"))
    )
    test_df = predictions_df.where("split = 'test'")
    with_baseline_df = Lookup.measured(means_df, ("sk_name",)).attach(
        test_df, how="left"
    )
    metrics = aliased_columns(
        rows="count(*)",
        error="avg(abs(predicted_volume - volume))",
        baseline_error="avg(abs(coalesce(mean, 0) - volume))",
    )
    return with_baseline_df.agg(*metrics).first()
