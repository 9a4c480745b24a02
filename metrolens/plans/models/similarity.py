"""Metro similarity and clustering by size, income, growth, ownership and vacancy."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.neighbours import nearest_neighbours
from metrolens.operators.regression import standardize_columns
from metrolens.operators.series import latest_value, value_at_month_offset
from metrolens.runtime import materialize, run_concurrently
from metrolens.sources.feeds import Feeds

_FEATURES = {
    "size": "ln(totpop_cy)",
    "income": "ln(medhinc_cy)",
    "growth": "popgrw10cy",
    "ownership": "try_divide(owner_cy, tothu_cy)",
    "vacancy": "try_divide(vacant_cy, tothu_cy)",
}
_KMEANS_RUNS = 3


def demographic_points(attributes: DataFrame) -> DataFrame:
    """Return an ``id`` and a z-score feature array (``point``) for each metro with all five features."""
    features = attributes.filter(F.col("tothu_cy") > 0).select(
        "geo_id",
        *[F.expr(sql_expr).alias(name) for name, sql_expr in _FEATURES.items()],
    )
    z_scores = standardize_columns(features.dropna(), list(_FEATURES))
    return z_scores.select(
        F.col("geo_id").alias("id"), F.array(*_FEATURES).alias("point")
    )


def peer_metros(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Find each listed metro's nearest demographic neighbours, for comparison in its report."""
    points = demographic_points(Feeds(spark, data_dir).metro_attributes())
    return nearest_neighbours(points, len(_FEATURES), count).withColumnRenamed(
        "id", "geo_id"
    )


def peer_growth_comparison(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Compare each metro's latest year-over-year home-value growth with its peers' mean for the same month.

    For a small or atypical metro, peers are a better benchmark than the national figure.
    """
    home_values = Feeds(spark, data_dir).monthly("home_value")
    yoy_ratio = F.col("home_value") / value_at_month_offset("home_value", -12)
    growth = home_values.select(
        "geo_id", "month", yoy_ratio.alias("year_ratio")
    ).dropna()
    return (
        latest_value(growth, "year_ratio")
        .withColumnRenamed("year_ratio_month", "month")
        .join(peer_metros(spark, data_dir, count=count), "geo_id")
        .join(
            growth.toDF("peer_id", "month", "peer_ratio"), ["peer_id", "month"], "left"
        )
        .groupBy("geo_id", "month", "year_ratio")
        .agg(
            F.count("peer_ratio").cast("int").alias("peers"),
            F.avg("peer_ratio").alias("peer_year_ratio"),
        )
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add each point's Euclidean distance from its segment centroid."""
    dimensions = range(len(_FEATURES))
    point = F.col("point")
    centroids = assignments.groupBy("segment").agg(
        F.array(*[F.avg(point[i]) for i in dimensions]).alias("mean")
    )
    distance = F.sqrt(sum(F.pow(point[i] - F.col("mean")[i], 2) for i in dimensions))
    return (
        assignments.join(F.broadcast(centroids), "segment")
        .withColumn("distance", distance)
        .drop("mean")
    )


def _fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Fill each empty segment with the point farthest from its centroid, without emptying another segment."""
    used_ids = {
        segment for (segment,) in assignments.select("segment").distinct().collect()
    }
    for empty_id in sorted(set(range(segments)) - used_ids):
        splittable = (
            assignments.groupBy("segment")
            .agg((F.min("point") != F.max("point")).alias("mixed"))
            .filter("mixed")
        )
        farthest_point = (
            _with_centroid_distance(assignments)
            .join(F.broadcast(splittable), "segment")
            .agg(F.max_by("point", "distance"))
        )
        new_segment = F.when(
            F.col("point") == farthest_point.scalar(), empty_id
        ).otherwise(F.col("segment"))
        assignments = materialize(assignments.withColumn("segment", new_segment))
    return assignments


def _fit_k_means(points: DataFrame, segments: int) -> DataFrame:
    """Assign segments from the lowest-cost k-means run, since a single run can converge to a poor local optimum.

    Segments are numbered in ascending order of metro size to keep their IDs stable across runs.
    """
    # Spark's k-means fails unless initialization finds enough distinct points; each init step adds at least one.
    if points.select("point").distinct().limit(segments + 1).count() <= segments:
        return points.withColumn("segment", F.lit(0))
    params = {"k": segments, "initSteps": segments, "maxIter": 50, "tol": 5e-3}
    estimators = [
        KMeans(featuresCol="point", predictionCol="segment", seed=seed, **params)
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    segments_by_size = sorted(
        range(len(centroids)), key=lambda segment: tuple(centroids[segment])
    )
    renumbered = (
        F.array_position(F.lit(segments_by_size), F.col("segment")).cast("int") - 1
    )
    return best_model.transform(points).withColumn("segment", renumbered)


def metro_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster the listed metros with k-means, returning each metro's market segment and centroid distance."""
    points = materialize(demographic_points(Feeds(spark, data_dir).metro_attributes()))
    assignments = _fill_empty_segments(_fit_k_means(points, segments), segments)
    return _with_centroid_distance(assignments).select(
        F.col("id").alias("geo_id"), "segment", "distance"
    )
