"""Cluster states into zones of similar growing-season climate."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.columns import RAIN_COL, TEMP_COL
from furrow.session import checkpoint
from furrow.settings import SEED, TRAIN_YEARS, YearRange

Point = tuple[float, float]

_MAX_ITERATIONS = 100
_MISASSIGNED_FRACTION = 0.002


def assign_climate_zones(
    seasons: DataFrame,
    num_zones: int = 6,
    years: YearRange = TRAIN_YEARS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each state to a zone using k-means on its standardized mean temperature and rainfall.

    Zones are numbered from coolest to warmest and are never empty. With fewer distinct climates than ``num_zones``,
    each gets its own zone. ``distance`` is the state's distance from its zone's centroid, in standard deviations.
    """
    mean_aggs = [F.avg(TEMP_COL).alias("mean_temp"), F.avg(RAIN_COL).alias("mean_rain")]
    states = checkpoint(seasons.filter(years.holds()).groupBy("state").agg(*mean_aggs))
    axes = {"x": "mean_temp", "y": "mean_rain"}
    num_states, *axis_stats = states.agg(
        F.count("*"), *(F.array(F.avg(c), F.stddev_pop(c)) for c in axes.values())
    ).first()
    if not num_states:
        return states.withColumns(
            {"zone_no": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}
        )

    points = states
    for (axis, name), (mean, stddev) in zip(axes.items(), axis_stats):
        points = points.withColumn(
            axis, (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    centers, centroids = _settle(
        points, _fit_centers(points, num_zones, seed), num_zones, num_states
    )

    sorted_zones = sorted(centroids, key=centroids.get)
    zone_numbers = F.create_map(
        *(
            F.lit(entry)
            for rank, zone in enumerate(sorted_zones)
            for entry in (zone, rank + 1)
        )
    )
    distances = F.array(
        *(F.sqrt(_squared_distance(centroids[zone])) for zone in sorted_zones)
    )
    assigned = points.withColumn(
        "zone_no", zone_numbers[_nearest_center_index(centers)]
    )
    return assigned.select(
        *states.columns,
        "zone_no",
        F.element_at(distances, F.col("zone_no")).alias("distance"),
    )


def _fit_centers(points: DataFrame, num_zones: int, seed: int) -> list[Point]:
    if num_zones == 1:
        return [(0.0, 0.0)]
    vectors = points.select(array_to_vector(F.array("x", "y")).alias("features"))
    model = KMeans(k=num_zones, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.003).fit(
        vectors
    )
    return [tuple(center.tolist()) for center in model.clusterCenters()]


def _settle(
    points: DataFrame, centers: list[Point], num_zones: int, num_points: int
) -> tuple[list[Point], dict[int, Point]]:
    """Refine the centers until no zone is empty and nearly all points are closest to their own zone's centroid.

    MLlib guarantees neither, so extra iterations are run if needed. Returns the centers and each zone's centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        point = F.struct("x", "y")
        clusters = (
            points.groupBy(_nearest_center_index(centers).alias("zone"))
            .agg(
                F.struct(F.avg("x"), F.avg("y")).alias("mean"),
                ((F.var_pop("x") + F.var_pop("y")) * F.count("*")).alias("scatter"),
                F.max(point).alias("edge"),
            )
            .collect()
        )
        centroids = {cluster.zone: tuple(cluster.mean) for cluster in clusters}
        max_sse_cluster = max(clusters, key=lambda cluster: cluster.scatter)
        if len(clusters) < num_zones and max_sse_cluster.scatter > 0:
            centers = [*centroids.values(), tuple(max_sse_cluster.edge)]
            continue
        nearest_zone = F.lit(list(centroids))[
            _nearest_center_index(list(centroids.values()))
        ]
        if (
            points.filter(nearest_zone != _nearest_center_index(centers)).count()
            <= _MISASSIGNED_FRACTION * num_points
        ):
            return centers, centroids
        centers = list(centroids.values())
    raise RuntimeError(f"The climate zones did not settle in {_MAX_ITERATIONS} passes.")


def _squared_distance(center: Point) -> Column:
    return (F.col("x") - center[0]) ** 2 + (F.col("y") - center[1]) ** 2


def _nearest_center_index(centers: Sequence[Point]) -> Column:
    """Return the zero-based index of the nearest center."""
    distances = F.array(*map(_squared_distance, centers))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
