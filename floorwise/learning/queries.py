"""ML queries. Each reads a source and returns a DataFrame; holdout metrics are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog.current import (
    premise_calc_lookup,
    volume_calc_lookup,
    join_object_stage,
)
from floorwise.learning import floor_volumes, structure_types
from floorwise.learning.segments import FEATURE_COLUMNS, segment_flats
from floorwise.premises.flats import aggregate_flats
from floorwise.premises.parts import PremiseValues
from floorwise.session import materialize
from floorwise.sources.warehouse import Source, open_source
from floorwise.volumes.elements import all_elements

log = logging.getLogger(__name__)


def floor_volume_estimator(spark: SparkSession, source: Source) -> DataFrame:
    """Return each floor's volume per structure type and the prediction from its area and types."""
    floors_df = materialize(floor_volumes.examples(open_source(spark, source)))
    predictions_df = materialize(floor_volumes.fit_and_predict(floors_df))
    metrics = floor_volumes.evaluate_holdout_errors(predictions_df)
    log.info(
        "floor volumes on %s test rows: mean absolute error %s, baseline %s", *metrics
    )
    return predictions_df


def structure_type_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a structure type for every element of the current volume calculations."""
    source = open_source(spark, source)
    elements_df = all_elements(
        source,
        "sk_name",
        *structure_types.INPUT_COLUMNS,
        calcs=volume_calc_lookup(source)
    )
    predictions_df = materialize(structure_types.classify(materialize(elements_df)))
    metrics = structure_types.evaluate_holdout_accuracy(predictions_df)
    log.info(
        "structure types on %s test rows: accuracy %s, commonest label %s", *metrics
    )
    return predictions_df


def flat_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster the current flats into product segments, dropping those with missing values."""
    source = open_source(spark, source)
    calcs = premise_calc_lookup(source)
    flats_df = aggregate_flats(
        PremiseValues.of(source, calcs), *FEATURE_COLUMNS
    ).dropna()
    return segment_flats(
        materialize(join_object_stage(calcs, flats_df).drop("calc_id")), segments
    )
