"""Cluster flats into product segments."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("full_area", "living_area", "summer_area", "rooms")

SEED = 1
MAX_ITERATIONS = 100
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def segment_flats(flats_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` using k-means on the standardised `FEATURE_COLUMNS`, which must not be null.

    Segments are numbered from 1 by ascending mean area. `flats_df` is evaluated several times.
    """
    if flats_df.isEmpty():
        return flats_df.withColumn("segment", F.lit(None).cast("int"))
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        # The default solver fails when initialised with fewer than k distinct centroids.
        KMeans(
            k=num_segments,
            solver="row",
            seed=SEED,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ),
    ]
    clustered_df = Pipeline(stages=stages).fit(flats_df).transform(flats_df)
    mean_areas = (
        clustered_df.groupBy("prediction")
        .agg(F.avg("full_area").alias("area"))
        .collect()
    )
    clusters_by_area = [
        row.prediction
        for row in sorted(mean_areas, key=lambda row: (row.area, row.prediction))
    ]
    segment = F.array_position(F.lit(clusters_by_area), F.col("prediction")).cast("int")
    return clustered_df.select(*flats_df.columns, segment.alias("segment"))
