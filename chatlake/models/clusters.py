"""K-means clustering of rooms by hourly activity."""

import json
import logging
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.sources.results import save
from chatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

HOURS_PER_DAY = 24

# A squared distance below this is floating-point error from averaging identical profiles.
_EPSILON = 1e-20


def build_hourly_profiles(messages: DataFrame, min_rows: int) -> DataFrame:
    """Compute ``profile``, the fraction of rows in each hour, for rooms with at least ``min_rows`` timestamped rows."""
    hourly_counts = (
        messages.filter(F.col("sent_at").isNotNull())
        .select("room_id", F.hour("sent_at").alias("hour"))
        .groupBy("room_id")
        .agg(
            F.count("*").alias("message_rows"),
            F.array(
                *(F.count_if(F.col("hour") == hour) for hour in range(HOURS_PER_DAY))
            ).alias("profile"),
        )
        .filter(F.col("message_rows") >= min_rows)
    )
    return hourly_counts.withColumn(
        "profile", F.transform("profile", lambda count: count / F.col("message_rows"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distance(centre: Column) -> Column:
    return _array_sum(F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y)))


def _busiest_part_of_day(parts: int) -> Column:
    """Return the 1-based busiest part of the day. Counts are rounded so ties are exact and go to the earliest part."""
    boundaries = [HOURS_PER_DAY * part // parts for part in range(parts + 1)]
    fractions = (
        _array_sum(F.slice("profile", start + 1, end - start))
        for start, end in pairwise(boundaries)
    )
    row_counts = F.array(
        *(F.round(fraction * F.col("message_rows")) for fraction in fractions)
    )
    return F.array_position(row_counts, F.array_max(row_counts))


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    """Add the 1-based index of each room's nearest centroid as ``cluster``, along with its ``sq_distance``."""
    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return (
        profiles.withColumn("distances", F.transform(centroids_col, _squared_distance))
        .withColumn("sq_distance", F.array_min("distances"))
        .withColumn("cluster", F.array_position("distances", F.col("sq_distance")))
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's id (its smallest ``room_id``), size, centroid and number of reassigned rooms."""
    avg_exprs = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    return assignments.groupBy("cluster").agg(
        F.min("room_id").alias("cluster_id"),
        F.count("*").alias("rooms"),
        F.expr(f"array({avg_exprs})").alias("centre"),
        F.count_if(F.col("cluster") != F.col("previous")).alias("moved"),
    )


def k_means(
    profiles: DataFrame, num_clusters: int, tolerance: float, max_iterations: int
) -> DataFrame:
    """Add ``cluster`` using Lloyd's algorithm, stopping when at most a ``tolerance`` fraction of rooms would move.

    Clusters are initialized from each room's busiest part of the day, so the result is never worse than that
    grouping, which MLlib's random initialization does not guarantee. An empty cluster is reseeded with the room
    farthest from its centroid. Each iteration is one aggregation; only centroids are collected to the driver.
    """
    assignments = profiles.withColumn("cluster", _busiest_part_of_day(num_clusters))
    stats = sorted(
        _compute_centroids(
            assignments.withColumn("previous", F.col("cluster"))
        ).collect()
    )
    for _ in range(max_iterations if stats else 0):
        centroids = [row.centre for row in stats]
        if len(centroids) < num_clusters:
            farthest = (
                _assign_nearest_centroid(profiles, centroids)
                .orderBy(F.desc("sq_distance"), "room_id")
                .first()
            )
            centroids += [farthest.profile] if farthest.sq_distance > _EPSILON else []
        # Empty clusters leave gaps in the numbering, so renumber by position in the centroid list.
        renumbered = F.array_position(
            F.lit([row.cluster for row in stats]), F.col("cluster")
        )
        new_assignments = _assign_nearest_centroid(
            assignments.withColumn("previous", renumbered), centroids
        )
        previous_stats, stats = stats, sorted(
            _compute_centroids(new_assignments).collect()
        )
        converged = sum(row.moved for row in stats) <= tolerance * sum(
            row.rooms for row in stats
        )
        if converged and len(centroids) == len(previous_stats) == len(stats):
            return assignments
        assignments = _assign_nearest_centroid(profiles, centroids)
    if stats:
        log.warning("clusters were still moving after %d iterations", max_iterations)
    return assignments


def cluster_rooms(
    messages: DataFrame,
    centroids_path: str,
    num_clusters: int = 4,
    min_rows: int = 20,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each room's cluster and squared distance to its centroid, and save the centroids."""
    profiles = materialize(build_hourly_profiles(messages, min_rows))
    assignments = k_means(profiles, num_clusters, tolerance, max_iterations)
    centroids = _compute_centroids(
        assignments.withColumn("previous", F.col("cluster"))
    ).drop("moved")
    return assignments.join(
        F.broadcast(save(centroids, centroids_path)), "cluster"
    ).select(
        "room_id",
        "message_rows",
        "cluster_id",
        _squared_distance(F.col("centre")).alias("sq_distance"),
    )
