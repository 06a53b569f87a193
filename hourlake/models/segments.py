"""Cluster actors by their event type distribution using k-means."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.reports.actors import filter_non_null_logins
from hourlake.schema import TYPE_COUNTERS
from hourlake.session import checkpoint, run_concurrently

PROFILE_COLUMNS = tuple(name.replace("_events", "_share") for name in TYPE_COUNTERS)

_KMEANS_RUNS = 3
_PROFILES_PER_TASK = 200_000


@dataclass(frozen=True)
class Segmentation:
    """Segment assignments per actor, and a summary of each segment's `actors` count and mean profile."""

    rows: DataFrame
    summary: DataFrame


def actor_profiles(events: DataFrame, min_events: int) -> DataFrame:
    """Compute each tracked event type's share of a login's events, for logins with at least `min_events`."""
    shares = (
        F.count_if(F.col("event_type") == event_type) / F.count("*")
        for event_type in TYPE_COUNTERS.values()
    )
    actors = (
        filter_non_null_logins(events)
        .groupBy("actor_login")
        .agg(
            F.count("*").alias("events"),
            *(
                share.alias(name)
                for name, share in zip(PROFILE_COLUMNS, shares, strict=True)
            ),
        )
    )
    return actors.filter(F.col("events") >= min_events)


def fit_centroids(
    profiles: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Run k-means several times and return the centroids with the lowest training cost.

    Identical profiles are aggregated into one weighted point. Points are partitioned and sorted by
    value, because seeded initialisation depends on partitioning and row order.
    """
    weighted_profiles = checkpoint(
        profiles.groupBy(*PROFILE_COLUMNS).agg(
            F.count("*").cast("double").alias("weight")
        )
    )
    profile_count = weighted_profiles.count()
    if profile_count <= num_segments:
        return sorted(
            list(row) for row in weighted_profiles.select(*PROFILE_COLUMNS).collect()
        ) or [[0.0] * len(PROFILE_COLUMNS)]
    partitioned = weighted_profiles.repartition(
        1 + profile_count // _PROFILES_PER_TASK, *PROFILE_COLUMNS
    ).sortWithinPartitions(*PROFILE_COLUMNS)
    points = checkpoint(partitioned).select(
        array_to_vector(F.array(*PROFILE_COLUMNS)).alias("features"), "weight"
    )
    runs = [
        partial(
            KMeans(
                k=num_segments,
                seed=seed + run_index,
                weightCol="weight",
                maxIter=20,
                tol=1e-3,
            ).fit,
            points,
        )
        for run_index in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(profiles.sparkSession, runs, _KMEANS_RUNS)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return sorted(
        centroid.round(9).tolist() for centroid in best_model.clusterCenters()
    )


def _squared_distance(centroid: Sequence[float | Column]) -> Column:
    diffs = [
        F.col(name) - value
        for name, value in zip(PROFILE_COLUMNS, centroid, strict=True)
    ]
    return sum((diff * diff for diff in diffs), F.lit(0.0))


def segment_actors(
    events: DataFrame, num_segments: int = 5, min_events: int = 5, seed: int = 0
) -> Segmentation:
    """Assign each login with at least `min_events` to a segment and compute its distance to the segment mean."""
    profiles = checkpoint(actor_profiles(events, min_events))
    distances = F.array(
        *(
            _squared_distance(centroid)
            for centroid in fit_centroids(profiles, num_segments, seed)
        )
    )
    nearest_segment = (F.array_position(distances, F.array_min(distances)) - 1).cast(
        "int"
    )
    assigned = profiles.withColumn("segment", nearest_segment)
    summary = checkpoint(
        assigned.groupBy("segment").agg(
            F.count("*").alias("actors"),
            *(F.avg(name).alias(name) for name in PROFILE_COLUMNS),
        )
    )
    # Safe to broadcast: the summary has only one row per segment.
    means = F.broadcast(
        summary.select("segment", F.struct(*PROFILE_COLUMNS).alias("mean"))
    )
    distance = F.sqrt(
        _squared_distance([F.col("mean")[name] for name in PROFILE_COLUMNS])
    ).alias("distance")
    return Segmentation(
        assigned.join(means, "segment").select(
            "actor_login", "events", "segment", distance
        ),
        summary,
    )
