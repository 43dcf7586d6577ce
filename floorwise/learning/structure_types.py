"""Predict a structure type for elements that recognition left unlabelled."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from floorwise.functions import aliased_columns
from floorwise.learning.contexts import ContextHierarchy
from floorwise.learning.holdout import train_test_split_column
from floorwise.operators.pivot import ELEMENT_KEY
from floorwise.volumes.elements import QUANTITIES

INPUT_COLUMNS = ("material", "thickness", *QUANTITIES)

# The null pattern of the quantities distinguishes slabs, beams and walls. Thickness (in log-scale
# bins about an eighth wide) and order of magnitude of size distinguish types with the same shape.
FEATURES = {
    "shape": f"concat({', '.join(f'int({name} IS NULL)' for name in QUANTITIES)})",
    "substance": "trim(material)",
    "thickness_class": "rint(8 * log1p(abs(thickness)))",
    "size_class": "rint(log1p(abs(coalesce(area, length, volume, mass))))",
}

CONTEXTS = ContextHierarchy(
    [
        (),
        ("shape",),
        ("shape", "thickness_class"),
        ("shape", "substance"),
        ("shape", "substance", "thickness_class"),
        ("shape", "substance", "thickness_class", "size_class"),
    ]
)


def classify(elements_df: DataFrame) -> DataFrame:
    """Return every element with its `split` and a prediction fitted on the 'train' rows only."""
    is_labelled = F.col("sk_name").isNotNull()
    split_col = train_test_split_column(elements_df.where(is_labelled), ELEMENT_KEY)
    elements_df = elements_df.withColumn(
        "split", F.when(is_labelled, split_col).otherwise("unlabelled")
    )
    predictions_df = predict(fit(elements_df.where("split = 'train'")), elements_df)
    return predictions_df.select(
        *ELEMENT_KEY, "sk_name", "split", "predicted_sk_name", "confidence"
    )


def fit(elements_df: DataFrame) -> DataFrame:
    """Compute each context's most frequent label, with a smoothed confidence of count / (total + 1).

    Smoothing prevents a context with a single example from getting full confidence.
    """
    top_label = "max(struct(count, sk_name))"
    stats_expr = f"struct(max(count) / (sum(count) + 1) AS confidence, {top_label}.sk_name AS label)"
    labels_df = CONTEXTS.spread(_add_features(elements_df), "sk_name")
    label_counts_df = labels_df.groupBy("context", "sk_name").count()
    return label_counts_df.groupBy("context").agg(*aliased_columns(learned=stats_expr))


def predict(model_df: DataFrame, elements_df: DataFrame) -> DataFrame:
    """Add `predicted_sk_name` and `confidence` from the finest context seen in training."""
    finest_match = "try_element_at(array_compact(learned), -1)"
    prediction_cols = aliased_columns(
        predicted_sk_name=f"{finest_match}.label",
        confidence=f"coalesce({finest_match}.confidence, 0)",
    )
    return CONTEXTS.look_up(_add_features(elements_df), model_df).select(
        *elements_df.columns, *prediction_cols
    )


def evaluate_holdout_accuracy(predictions_df: DataFrame) -> Row:
    """Return the test set's row count (`rows`), `accuracy` and majority-class `baseline`."""
    label_stats_df = (
        predictions_df.where("split = 'test'")
        .groupBy("sk_name")
        .agg(
            *aliased_columns(
                size="count(*)", hits="count_if(predicted_sk_name = sk_name)"
            )
        )
    )
    metrics = aliased_columns(
        rows="coalesce(sum(size), 0)",
        accuracy="sum(hits) / sum(size)",
        baseline="max(size) / sum(size)",
    )
    return label_stats_df.agg(*metrics).first()


def _add_features(elements_df: DataFrame) -> DataFrame:
    return elements_df.select("*", *aliased_columns(**FEATURES))
