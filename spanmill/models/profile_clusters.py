"""Cluster operations by their normalized latency histograms using k-means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.spans import span_kind
from spanmill.operators.span_metrics import aggregate_histograms
from spanmill.storage import materialize_with_metric

Centres = list[tuple[float, ...]]

_SEED = 1
_PROFILES_PER_TASK = 500_000
_ROUNDING_DIGITS = 13


def build_latency_profiles(
    spans: DataFrame, min_spans: int, buckets: LatencyBuckets = LatencyBuckets()
) -> DataFrame:
    """Compute the ``profile`` (fraction of spans per bucket) of each operation with at least ``min_spans`` spans."""
    operation_key = ["service_name", "span_name", "span_kind"]
    profile = array(*(col(name) / col("calls") for name in buckets.columns))
    return (
        aggregate_histograms(
            spans.withColumn("span_kind", span_kind()), operation_key, buckets
        )
        .filter(col("calls") >= min_spans)
        .select(
            *operation_key, col("calls").alias("span_count"), profile.alias("profile")
        )
    )


def fit_centres(profiles: DataFrame, clusters: int) -> Centres:
    """Fit k-means and return the sorted centres, fewer than ``clusters`` if there are too few distinct profiles.

    MLlib does the initial fit, but may stop just short of convergence or leave a cluster empty. Lloyd iterations
    then run until the centres converge, reseeding any empty cluster with the profile farthest from its centre.
    """
    weighted, count = materialize_with_metric(
        profiles.groupBy("profile").agg(F.count("*").alias("weight")), F.count("*")
    )
    if count <= clusters:
        return sorted(tuple(row["profile"]) for row in weighted.collect())
    # MLlib's random sampling depends on partitioning and row order, so derive both from the data for determinism.
    ordered = weighted.repartition(
        count // _PROFILES_PER_TASK + 1, "profile"
    ).sortWithinPartitions("profile")
    model = KMeans(
        k=clusters, seed=_SEED, weightCol="weight", maxIter=100, tol=0.0, initSteps=4
    ).fit(ordered.withColumn("features", array_to_vector(col("profile"))))
    centres = _round_centres(model.clusterCenters())
    while (new_centres := _update_centres(weighted, centres, clusters)) != centres:
        centres = new_centres
    return centres


def assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the Euclidean ``distance`` to it."""

    def distance_to(centre: Column) -> Column:
        squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    min_distance = array_min("distances")
    return profiles.withColumn(
        "distances", transform(_centres_literal(centres), distance_to)
    ).select(
        *profiles.columns,
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster_id"),
        min_distance.alias("distance"),
    )


def build_centre_table(spark: SparkSession, centres: Centres) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        posexplode(_centres_literal(centres)).alias("cluster_id", "centre")
    )


def _centres_literal(centres: Centres) -> Column:
    return lit([list(centre) for centre in centres]).cast("array<array<double>>")


def _update_centres(weighted: DataFrame, centres: Centres, clusters: int) -> Centres:
    weight = col("weight")
    mean = array(
        *(
            F.sum(col("profile")[index] * weight) / F.sum(weight)
            for index in range(len(centres[0]))
        )
    )
    cluster_stats = (
        assign_clusters(weighted, centres)
        .groupBy("cluster_id")
        .agg(mean.alias("mean"), F.max(struct("distance", "profile")).alias("farthest"))
        .collect()
    )
    means = [row["mean"] for row in cluster_stats]
    if len(means) < clusters:
        means.append(max(row["farthest"] for row in cluster_stats)["profile"])
    return _round_centres(means)


def _round_centres(centres: list) -> Centres:
    """Round and sort the centres, so that floating-point noise from summation order does not prevent convergence."""
    return sorted(map(tuple, np.round(centres, _ROUNDING_DIGITS).tolist()))
