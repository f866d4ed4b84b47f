"""K-means clustering of plugs by daily load shape.

Clusters are initialized by grouping plugs by their peak time of day. A k-means iteration never
worsens the fit, so the result is at least as good as that grouping, and no random seed is needed.
Spark ML's k-means does not support custom initialization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.binding import array_literal, bind
from wattline.functions.clock import HOURS_PER_DAY
from wattline.functions.numbers import floor_div
from wattline.functions.samples import array_sum
from wattline.operators.load_curves import daily_shapes
from wattline.operators.series import load_series
from wattline.schema import PLUG_KEY
from wattline.session import checkpoint
from wattline.sources.reports import save_json, save_table

# The mean shape of each cluster, or None for an empty cluster.
Centroids = list[list[float] | None]


def cluster_load_shapes(
    readings: DataFrame, folder: str, num_clusters: int = 6
) -> DataFrame:
    """Assign ``cluster_id`` and ``distance`` to plugs with a complete, non-negative daily shape.

    Writes ``assignments`` and a ``clusters`` summary (size and mean shape) to ``folder``.
    """
    shapes = daily_shapes(load_series(readings), PLUG_KEY, "timestamp", "value")
    assignments = assign_clusters(
        checkpoint(shapes.filter(F.array_min("shape") >= 0)), num_clusters
    )
    assignments = save_table(assignments, f"{folder}/assignments")
    summary = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("plugs"), _mean_shape()
    )
    save_json(summary, f"{folder}/clusters")
    return assignments.drop("shape")


def assign_clusters(
    shapes: DataFrame, num_clusters: int, tolerance: float = 0.005
) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` from each ``shape`` to its cluster's centroid.

    Iterates until the fraction of shapes closer to another centroid is at most ``tolerance``.
    This converges because every iteration improves the fit. Each iteration is one aggregation,
    and only the centroids are collected to the driver.
    """
    peak_hour = F.array_position("shape", F.array_max("shape")) - 1
    assignment = floor_div(peak_hour * num_clusters, HOURS_PER_DAY).cast("int")
    centroids, _ = _update_centroids(shapes, num_clusters, assignment, assignment)
    while True:
        seeded_centroids = _seed_empty_clusters(shapes, centroids)
        new_assignment = _nearest_cluster(seeded_centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            shapes, num_clusters, new_assignment, assignment
        )
        if reassigned_fraction == 0 or (
            reassigned_fraction <= tolerance and seeded_centroids == centroids
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    centroid = array_literal(centroids, "array<double>")[F.col("cluster_id")]
    return shapes.withColumn("cluster_id", assignment).withColumn(
        "distance", _distance(centroid)
    )


def _update_centroids(
    shapes: DataFrame,
    num_clusters: int,
    assignment: Column,
    previous_assignment: Column,
) -> tuple[Centroids, float]:
    """Return the centroids for ``assignment`` and the fraction of shapes that changed cluster."""
    stats = (
        shapes.withColumn("cluster_id", assignment)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("plugs"),
            F.count_if(F.col("cluster_id") != previous_assignment).alias("moved"),
            _mean_shape(),
        )
        .collect()
    )
    centroids = {row.cluster_id: row.mean_shape for row in stats}
    reassigned_fraction = sum(row.moved for row in stats) / max(
        sum(row.plugs for row in stats), 1
    )
    return [
        centroids.get(cluster_id) for cluster_id in range(num_clusters)
    ], reassigned_fraction


def _seed_empty_clusters(shapes: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the shape farthest from its nearest centroid.

    Stops early if every shape already coincides with a centroid.
    """
    centroids = list(centroids)
    while None in centroids:
        min_distance = F.array_min(_centroid_distances(centroids))
        farthest = (
            shapes.filter(min_distance > 1e-9)
            .agg(F.max(F.struct(min_distance, "shape"))["shape"])
            .first()[0]
        )
        if farthest is None:
            break
        centroids[centroids.index(None)] = farthest
    return centroids


def _nearest_cluster(centroids: Centroids) -> Column:
    position = bind(
        _centroid_distances(centroids),
        lambda distances: F.array_position(distances, F.array_min(distances)),
    )
    return (position - 1).cast("int")


def _centroid_distances(centroids: Centroids) -> Column:
    return F.transform(array_literal(centroids, "array<double>"), _distance)


def _distance(centre: Column) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("shape", centre, lambda a, b: (a - b) * (a - b)))
    )


def _mean_shape() -> Column:
    hourly_means = (F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))
    return F.array(*hourly_means).alias("mean_shape")
