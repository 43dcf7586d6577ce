"""Tests for the ML models, with supervised models evaluated on held-out rows."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorwise.learning import floor_volumes, queries
from floorwise.learning.segments import FEATURE_COLUMNS
from tests.tables import collect_sorted_rows


def test_floor_volume_estimator_beats_per_type_mean_baseline(spark, sample, caplog):
    caplog.set_level(logging.INFO, "floorwise")
    predictions = queries.floor_volume_estimator(spark, sample).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    mae = (test.predicted_volume - test.volume).abs().mean()
    baseline_mae = (
        (test.sk_name.map(train.groupby("sk_name").volume.mean()) - test.volume)
        .abs()
        .mean()
    )
    assert 0.15 < len(test) / len(predictions) < 0.25
    assert mae < 0.9 * baseline_mae
    assert caplog.records[-1].args == pytest.approx((len(test), mae, baseline_mae))
    assert (predictions.predicted_volume >= 0).all()
    by_floor = predictions.groupby(["construction_object_id", "section", "floor_title"])
    assert (by_floor.split.nunique() == 1).all()


def test_floor_volume_estimator_has_no_test_set_leakage(spark):
    common_fields = {
        "construction_object_id": "o1",
        "stage": "П",
        "section": "1",
        "sk_name": "Стена",
    }
    floor_numbers = np.arange(1, 61)
    floors_df = spark.createDataFrame(
        pd.DataFrame(
            common_fields
            | {
                "floor_title": floor_numbers.astype(str),
                "morphotype": floor_numbers.astype(str),
            }
            | {
                "floor_type": "Типовой",
                "gross_area": floor_numbers * 10.0,
                "volume": floor_numbers * 2.0,
            }
        )
    )
    holdout_df = floor_volumes.fit_and_predict(floors_df).where("split = 'test'")
    holdout_titles = [
        title for (title,) in collect_sorted_rows(holdout_df, "floor_title")
    ]
    corrupted_volume = F.when(F.col("floor_title").isin(holdout_titles), 1e6).otherwise(
        F.col("volume")
    )
    predictions = floor_volumes.fit_and_predict(
        floors_df.withColumn("volume", corrupted_volume)
    ).toPandas()
    assert (
        sorted(predictions[predictions.split == "test"].floor_title)
        == holdout_titles
        != []
    )
    assert list(predictions.predicted_volume) == pytest.approx(
        list(predictions.gross_area * 0.2)
    )


def test_structure_type_classifier_is_accurate_on_test_set(spark, sample, caplog):
    caplog.set_level(logging.INFO, "floorwise")
    predictions = queries.structure_type_classifier(spark, sample).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    accuracy = (test.predicted_sk_name == test.sk_name).mean()
    majority_baseline = test.sk_name.value_counts(normalize=True).max()
    assert accuracy > 0.9
    assert caplog.records[-1].args == pytest.approx(
        (len(test), accuracy, majority_baseline)
    )
    assert 0.18 < len(test) / (len(train) + len(test)) < 0.22
    assert ((predictions.split == "unlabelled") == predictions.sk_name.isna()).all()
    assert set(predictions.predicted_sk_name) <= set(train.sk_name)
    assert predictions.confidence.between(0, 1).all()


def test_classifier_has_no_label_leakage_and_handles_unseen_or_missing_features(
    spark, tables
):
    tables.current("v1", "volumes")
    for index in range(40):
        tables.element(sk_name=f"type {index}", material=f"material {index}", volume=1)
    tables.element(material="never seen", thickness=-1, mass="1e300")
    tables.element(note="no inputs at all")
    predictions = queries.structure_type_classifier(spark, tables.write()).toPandas()
    train = predictions[predictions.split == "train"]
    assert set(predictions.split) == {"train", "test", "unlabelled"}
    assert len(predictions) == 42
    assert set(predictions.predicted_sk_name) == set(train.sk_name)
    assert (train.predicted_sk_name == train.sk_name).all()


def test_segments_are_compact_and_ordered_by_area(spark, sample):
    flats = queries.flat_segments(spark, sample).toPandas()
    features = flats[list(FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(flats.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(flats)), flats.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.full_area.is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.98
    assert assigned_sq_distances.sum() < 0.3 * (scaled.to_numpy() ** 2).sum()


def test_segmentation_handles_fewer_distinct_flats_than_clusters(spark, tables):
    tables.current("c1", "premise")
    for premise_no, area in {
        "large": 90,
        "small": 30,
        "twin": 30,
        "unreadable": "30,5",
    }.items():
        tables.flat(premise_no, full_area=area, living_area=20, summer_area=0, rooms=1)
    result_df = queries.flat_segments(spark, tables.write())
    assert collect_sorted_rows(result_df, "premise_no", "segment") == [
        ("large", 2),
        ("small", 1),
        ("twin", 1),
    ]
