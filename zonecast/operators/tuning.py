"""Tune each city's weights by grid search, maximising the score's correlation with returns.

The correlation of a weighted sum can be derived from the covariances of its terms. History is
therefore aggregated once into ten covariances per city, and every candidate weight triple is
evaluated from those instead of from the rows.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, lit, min_by, when

from zonecast.functions.formula import (
    BUILT_IN_WEIGHTS,
    COMPONENTS,
    DEFAULT_CITY,
    ROI,
    WEIGHTS,
)
from zonecast.functions.numbers import clamp
from zonecast.operators.scoring import compute_row_bounds, with_components
from zonecast.plans.ordered import latest_per_key

MIN_WEIGHT = 0.10
GRID_STEP = 0.05
MIN_HISTORY_ROWS = 4

# `cov_<i>_<j>` is the covariance of `SERIES[i]` and `SERIES[j]`.
SERIES = (*COMPONENTS, ROI)
SERIES_PAIRS = tuple(itertools.combinations_with_replacement(range(len(SERIES)), 2))
RETURN_INDEX = SERIES.index(ROI)

# Correlations within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-9
# A sum with variance below this fraction of its terms' variances is constant up to rounding error.
_CANCELLATION_TOLERANCE = 1e-12
# The grid uses integer multiples of 1 / _UNITS, so that steps sum exactly.
_UNITS = 10_000

# One weight per component, each a literal or a column name.
Weights = Sequence[str | float]


def covariance_column_name(i: int, j: int) -> str:
    """Return the name of the `compute_city_moments` column for `SERIES[i]` and `SERIES[j]`."""
    return f"cov_{min(i, j)}_{max(i, j)}"


def weighted_sum_sql(weights: Weights, terms: Sequence[str]) -> str:
    """Build SQL for the weighted sum of `terms`."""
    factors = (
        weight if isinstance(weight, str) else f"{weight!r}D" for weight in weights
    )
    return f"({' + '.join(f'{a} * {b}' for a, b in zip(factors, terms, strict=True))})"


def weighted_covariance_sql(weights: Weights, series_index: int) -> str:
    """Build SQL for the covariance of the weighted component sum with `SERIES[series_index]`."""
    return weighted_sum_sql(
        weights, [covariance_column_name(i, series_index) for i in range(len(weights))]
    )


def correlation(weights: Weights = WEIGHTS) -> Column:
    """Compute the weighted sum's Pearson correlation with returns; null if either is constant."""
    weighted_variances = [
        weighted_sum_sql([weight], [covariance_column_name(i, i)])
        for i, weight in enumerate(weights)
    ]
    term_variance_sum = weighted_sum_sql(weights, weighted_variances)
    score_variance = weighted_sum_sql(
        weights, [weighted_covariance_sql(weights, i) for i in range(len(weights))]
    )
    roi_variance = covariance_column_name(RETURN_INDEX, RETURN_INDEX)
    both_vary = expr(
        f"{score_variance} > {_CANCELLATION_TOLERANCE!r}D * {term_variance_sum} AND {roi_variance} > 0"
    )
    pearson_r = expr(
        f"{weighted_covariance_sql(weights, RETURN_INDEX)} / sqrt({score_variance}) / sqrt({roi_variance})"
    )
    return when(both_vary, clamp(pearson_r, -1.0, 1.0))


def scale_history(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add components to the history, scaled over all rows in the scope rather than per city."""
    return with_components(history, compute_row_bounds(history, scope))


def compute_city_moments(
    scaled_history: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Compute `history_rows` and the `SERIES` covariances per key with at least `min_rows` rows."""

    def build_covariance_agg(i: int, j: int) -> Column:
        # Merging partial aggregates can give a constant series a tiny non-zero variance.
        a, b = SERIES[i], SERIES[j]
        both_vary = f"max({a}) > min({a}) AND max({b}) > min({b})"
        return expr(f"if({both_vary}, covar_pop({a}, {b}), 0D) AS cov_{i}_{j}")

    moments = scaled_history.groupBy(*keys).agg(
        count("*").alias("history_rows"),
        *itertools.starmap(build_covariance_agg, SERIES_PAIRS),
    )
    return moments.filter(col("history_rows") >= min_rows)


def with_weight_grid(df: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Explode each row over all grid weight triples that sum to 1 (120 at the default step)."""
    step_units = round(step * _UNITS)
    min_units = round(MIN_WEIGHT * _UNITS)
    if step_units < 1:
        raise ValueError(f"The grid step must be at least {1 / _UNITS}, not {step}")
    first_sql = f"explode(sequence({min_units}, {_UNITS - 2 * min_units}, {step_units})) AS _first"
    second_sql = f"explode(sequence({min_units}, {_UNITS - min_units} - _first, {step_units})) AS _second"
    unit_exprs = ("_first", "_second", f"({_UNITS} - _first - _second)")
    weight_exprs = (
        f"{units} / {_UNITS} AS {name}" for name, units in zip(WEIGHTS, unit_exprs)
    )
    return (
        df.selectExpr("*", first_sql)
        .selectExpr("*", second_sql)
        .selectExpr(*df.columns, *weight_exprs)
    )


def compute_grid_correlations(moments: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Compute `correlation` for every grid triple and row of `moments`, or -1 where undefined."""
    grid = with_weight_grid(moments, step)
    return grid.withColumn("correlation", coalesce(correlation(), lit(-1.0)))


def select_best_weights(
    moments: DataFrame, keys: Sequence[str], step: float = GRID_STEP
) -> DataFrame:
    """Select each key's best grid triple, breaking ties by lowest municipal, then demand, weight.

    If no triple has a correlation above -1, the built-in weights are used and `correlation` is
    null. The grid is scanned twice, for the maximum and then for the first triple that ties with
    it, which is cheaper than sorting it once.
    """
    passthrough_aggs = (
        first(name).alias(name) for name in moments.columns if name not in keys
    )
    max_correlation = F.max("correlation").alias("peak")
    moments_with_max = (
        compute_grid_correlations(moments, step)
        .groupBy(*keys)
        .agg(max_correlation, *passthrough_aggs)
    )

    is_optimal = expr(
        f"peak > {-1 + _TIE_TOLERANCE!r}D AND correlation >= peak - {_TIE_TOLERANCE!r}D"
    )
    tie_breaker = when(is_optimal, col("w_municipal") * _UNITS + col("w_demand"))
    best_weights = (
        compute_grid_correlations(moments_with_max, step)
        .withColumn("turn", tie_breaker)
        .groupBy(*keys)
        .agg(
            *(min_by(name, "turn").alias(name) for name in (*WEIGHTS, "correlation")),
            first("history_rows").alias("history_rows"),
        )
    )
    return best_weights.fillna(BUILT_IN_WEIGHTS)


def tune_weights(
    history: DataFrame,
    step: float = GRID_STEP,
    min_rows: int = MIN_HISTORY_ROWS,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Tune weights for every city with enough history, and add a 'default' entry for the rest.

    The 'default' entry uses the built-in weights unless there are enough rows without a city to
    tune it. `scopes` lists groups, such as workspaces, that are scaled and tuned independently.
    """
    if scopes is None:
        scopes = history.sparkSession.range(0, 1, 1, 1).select()
    keys = [*scopes.columns, "city"]
    moments = compute_city_moments(
        scale_history(history, scopes.columns), keys, min_rows
    )
    fallback_values = {"city": DEFAULT_CITY, **BUILT_IN_WEIGHTS, "history_rows": 0}
    fallback_rows = scopes.withColumns(
        {name: lit(value) for name, value in fallback_values.items()}
    )
    candidates = select_best_weights(moments, keys, step).unionByName(
        fallback_rows, allowMissingColumns=True
    )
    return latest_per_key(candidates, keys, ["history_rows"])
