"""Find the weights that maximise correlation without restricting them to the search grid.

The feasible weights form a 2-simplex. The optimum lies at a vertex, on an edge or in the interior,
and each of these seven cases has a closed form in the city's covariances. No search is needed: the
seven candidates are computed as column expressions, and the best feasible one is selected.
"""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr, isnotnull

from zonecast.functions.formula import WEIGHTS
from zonecast.operators import tuning
from zonecast.operators.tuning import (
    MIN_WEIGHT,
    MIN_HISTORY_ROWS,
    RETURN_INDEX,
    SERIES,
    weighted_covariance_sql,
    weighted_sum_sql,
)
from zonecast.plans.ordered import top_n_per_key
from zonecast.plans.staging import stage

_FREE_WEIGHT = 1 - len(WEIGHTS) * MIN_WEIGHT
# At each vertex of the simplex, one component has all the free weight.
_CORNERS = range(len(WEIGHTS))


def _with_corner_moments(moments: DataFrame) -> DataFrame:
    """Add the vertex scores' covariances with each other (`s<i><j>`) and with returns (`c<i>`)."""
    vertices = [
        [MIN_WEIGHT + _FREE_WEIGHT * (i == k) for i in _CORNERS] for k in _CORNERS
    ]
    series_covariances = [
        [weighted_covariance_sql(vertex, i) for i in range(len(SERIES))]
        for vertex in vertices
    ]
    return_covariances = (
        f"{series_covariances[i][RETURN_INDEX]} AS c{i}" for i in _CORNERS
    )
    vertex_covariances = (
        f"{weighted_sum_sql(vertices[j], series_covariances[i][:RETURN_INDEX])} AS s{i}{j}"
        for i, j in itertools.product(_CORNERS, _CORNERS)
    )
    return moments.selectExpr("*", *return_covariances, *vertex_covariances)


def _stationary_point_exprs() -> Iterator[Sequence[str]]:
    """Yield SQL for the unnormalised barycentric coordinates of each candidate optimum.

    On a face of the simplex, the optimum is the least-squares fit of returns on its vertices.
    Cramer's rule gives it up to a positive factor, so singular covariances need no special case.
    """
    for i in _CORNERS:
        j, k = (i + 1) % 3, (i + 2) % 3
        yield ["1D" if vertex == i else "0D" for vertex in _CORNERS]
        opposite_edge = {
            i: "0D",
            j: f"c{j} * s{k}{k} - c{k} * s{j}{k}",
            k: f"c{k} * s{j}{j} - c{j} * s{j}{k}",
        }
        yield [opposite_edge[vertex] for vertex in _CORNERS]

    def cofactor(i: int, j: int) -> str:
        a = (i + 1) % 3
        b = (i + 2) % 3
        c = (j + 1) % 3
        d = (j + 2) % 3
        return f"(s{a}{c} * s{b}{d} - s{a}{d} * s{b}{c})"

    yield [" + ".join(f"{cofactor(i, j)} * c{j}" for j in _CORNERS) for i in _CORNERS]


def tune_continuous_weights(
    history: DataFrame, min_rows: int = MIN_HISTORY_ROWS
) -> DataFrame:
    """Return each city's optimal continuous weights, each at least `MIN_WEIGHT` and summing to 1.

    The grid optimum is also a candidate, so `correlation` is never below `grid_correlation`.
    """
    moments = stage(
        tuning.compute_city_moments(tuning.scale_history(history), ["city"], min_rows)
    )
    grid_optima = tuning.select_best_weights(moments, ["city"]).select(
        "city",
        col("correlation").alias("grid_correlation"),
        array(*(col(weight) - MIN_WEIGHT for weight in WEIGHTS)).alias("grid_mix"),
    )
    candidates_sql = ", ".join(
        f"array({', '.join(point)})" for point in _stationary_point_exprs()
    )
    coords = [
        expr(f"mix[{vertex}] / (mix[0] + mix[1] + mix[2])") for vertex in _CORNERS
    ]
    candidates = (
        _with_corner_moments(moments)
        .join(grid_optima.filter(isnotnull("grid_correlation")), "city")
        .withColumn("mix", expr(f"explode(array(grid_mix, {candidates_sql}))"))
        .filter("array_min(mix) >= 0 AND array_max(mix) > 0")
        .withColumns(
            {w: MIN_WEIGHT + _FREE_WEIGHT * coord for w, coord in zip(WEIGHTS, coords)}
        )
        .withColumn("correlation", tuning.correlation())
        .select("city", "history_rows", "grid_correlation", *WEIGHTS, "correlation")
    )
    return top_n_per_key(candidates, ["city"], [desc("correlation"), *WEIGHTS]).drop(
        "place"
    )
