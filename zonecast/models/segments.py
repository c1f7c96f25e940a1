"""Cluster zones by their score components using k-means.

Centroids are initialised from quantile buckets of municipal lead, so the result is deterministic
and never worse than that baseline. MLlib's estimator does not accept initial centroids, so each
iteration is implemented here as one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, count_if, expr

from zonecast.functions.formula import COMPONENTS
from zonecast.functions.numbers import steady_mean
from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.ordered import with_global_row_number
from zonecast.plans.staging import stage

Centroids = Sequence[Sequence[float]]


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of the squared distances to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(COMPONENTS, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(distances_col: str) -> Column:
    return expr(f"int(array_position({distances_col}, array_min({distances_col})))")


def _centroid_agg() -> Column:
    return array(*map(steady_mean, COMPONENTS)).alias("centre")


def _init_centroids(zones: DataFrame, count: int) -> Centroids:
    """Return the centroids of `count` quantile buckets of municipal lead, matching `ntile`."""
    bucket_size = f"(total DIV {count})"
    remainder = f"(total % {count})"
    bucket = expr(
        f"if(place <= {remainder} * ({bucket_size} + 1), (place - 1) DIV ({bucket_size} + 1),"
        f" (place - 1 - {remainder}) DIV {bucket_size})"
    )
    buckets = (
        with_global_row_number(zones, [COMPONENTS[0], *ZONE_KEYS])
        .groupBy(bucket)
        .agg(_centroid_agg())
    )
    return sorted(row.centre for row in buckets.collect())


def _update_centroids(
    zones: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> tuple[Centroids, float]:
    """Run one k-means iteration and return the new centroids of the non-empty clusters.

    Also returns the fraction of zones whose assignment is unchanged from `prev_centroids`.
    """
    distances = zones.withColumns(
        {
            "distances": _squared_distances(centroids),
            "earlier": _squared_distances(prev_centroids),
        }
    )
    segment_stats = distances.groupBy(_nearest_centroid("distances")).agg(
        _centroid_agg(),
        F.count("*").alias("zones"),
        count_if(_nearest_centroid("distances") == _nearest_centroid("earlier")).alias(
            "stayed"
        ),
    )
    segments = sorted(segment_stats.collect())
    unchanged_fraction = (
        sum(s.stayed for s in segments) / sum(s.zones for s in segments)
        if segments
        else 1.0
    )
    return [segment.centre for segment in segments], unchanged_fraction


def _find_furthest_point(
    zones: DataFrame, centroids: Centroids
) -> Sequence[float] | None:
    """Return the furthest point to reseed an empty cluster, or None if all lie on a centroid."""
    min_distance = array_min(_squared_distances(centroids))
    return (
        zones.filter(min_distance > 0)
        .orderBy(min_distance.desc(), *COMPONENTS)
        .select(*COMPONENTS)
        .first()
    )


def segment_zones(
    zone_components: DataFrame, count: int = 6, settled_share: float = 0.99
) -> DataFrame:
    """Assign each zone a `segment` from 1 to `count`.

    Converges when the fraction of unchanged assignments reaches `settled_share`. Each iteration
    reduces the total squared distance, so the loop terminates. Raises `ArithmeticError` if rounding
    error causes a cycle.
    """
    zones = stage(zone_components)
    centroids = _init_centroids(zones, count)
    prev_centroids = []
    seen_states = []
    while True:
        if (centroids, prev_centroids) in seen_states:
            raise ArithmeticError(
                f"The segments never settle for {settled_share:.0%} of the zones"
            )
        seen_states.append((centroids, prev_centroids))
        new_centroids, unchanged_fraction = _update_centroids(
            zones, centroids, prev_centroids
        )
        if len(new_centroids) < count and (
            furthest_point := _find_furthest_point(zones, centroids)
        ):
            centroids = [*new_centroids, furthest_point]
            prev_centroids = []
        elif unchanged_fraction >= settled_share:
            # Convergence was measured for the previous centroids' assignments, so keep those.
            centroids = prev_centroids
            break
        else:
            centroids, prev_centroids = new_centroids, (
                centroids if len(new_centroids) == len(centroids) else []
            )
    distances = zones.withColumn("distances", _squared_distances(centroids))
    return distances.select(
        *zones.columns, _nearest_centroid("distances").alias("segment")
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return the zone count and centroid of each segment."""
    means = (avg(name).alias(name) for name in COMPONENTS)
    return segmented.groupBy("segment").agg(F.count("*").alias("zones"), *means)
