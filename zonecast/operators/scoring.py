"""Scale the signals, apply per-city weights and score each market row.

Scoring reads the market rows twice. The first pass aggregates them by zone and resolves the
municipal lead, weights and scaling bounds. The second joins that table back to the rows, so they
need only one join, and no shuffle if the table can be broadcast.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from zonecast.functions import formula
from zonecast.functions.formula import (
    BUILT_IN_WEIGHTS,
    COMPONENTS,
    DEFAULT_CITY,
    HORIZON_MONTHS,
    LEAD,
    MARKET_SIGNALS,
    POINTS,
    SCORE,
    SIGNALS,
    WEIGHTS,
)
from zonecast.functions.numbers import clamp, two_decimals
from zonecast.operators.features import (
    MARKET_SUMMARY_COLUMNS,
    ZONE_KEYS,
    MunicipalLead,
    signal_range_aggs,
    with_market_signals,
    build_zone_profiles,
)
from zonecast.plans.lookup import Lookup, SingleRow, build_scope_lookup
from zonecast.plans.staging import stage

# Each signal's minimum and maximum, per scope or overall, stored in `_BOUND_COLUMNS`.
Bounds = Lookup | SingleRow
_BOUND_COLUMNS = tuple(
    f"{signal}_{suffix}" for signal in SIGNALS for suffix in ("min", "max")
)


def with_weights(
    cities: DataFrame, weights: DataFrame | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each city's weights, falling back to the 'default' entry, then the built-in weights.

    `weights_from` records which source was used. The `scope` columns are additional join keys.
    """
    if weights is None:
        built_in = BUILT_IN_WEIGHTS | {"weights_from": "built_in"}
        return cities.withColumns(
            {name: lit(value) for name, value in built_in.items()}
        )

    city_weights = weights.select(*scope, "city", struct(*WEIGHTS).alias("_own"))
    default_weights = city_weights.filter(col("city") == DEFAULT_CITY).selectExpr(
        *scope, "_own AS _default"
    )
    joined = cities.join(city_weights, [*scope, "city"], "left")
    if scope:
        joined = joined.join(default_weights, list(scope), "left")
    else:
        joined = joined.withColumn("_default", default_weights.scalar())
    weight_columns = {
        name: coalesce(f"_own.{name}", f"_default.{name}", lit(built_in))
        for name, built_in in BUILT_IN_WEIGHTS.items()
    }
    source = when(isnotnull("_own"), "city").when(isnotnull("_default"), "default")
    weight_columns["weights_from"] = source.otherwise("built_in")
    return joined.withColumns(weight_columns).drop("_own", "_default")


def build_lead_with_weights(
    municipal: DataFrame, weights: DataFrame | None, scope: Sequence[str] = ()
) -> MunicipalLead:
    """Build the municipal lead with each city's weights, so that one join on city adds both.

    Weights that have scope columns apply only to the matching scope.
    """
    lead = MunicipalLead.of(municipal, scope)
    weight_scope = [
        name for name in scope if weights is not None and name in weights.columns
    ]
    return replace(lead, cities=with_weights(lead.cities, weights, weight_scope))


def compute_row_bounds(df: DataFrame, scope: Sequence[str] = ()) -> Bounds:
    """Compute each signal's minimum and maximum. `df` must have all six signal columns."""
    return build_scope_lookup(
        df.groupBy(*scope).agg(*signal_range_aggs(SIGNALS)), scope
    )


def compute_zone_bounds(
    zone_profiles: DataFrame, scope: Sequence[str] = (), min_span: float = 0.0
) -> Bounds:
    """Compute the same bounds as `compute_row_bounds` from the output of `build_zone_profiles`.

    A signal is treated as constant if its range is at most `min_span * abs(max)`.
    """
    bounds = zone_profiles.groupBy(*scope).agg(
        *signal_range_aggs([LEAD]),
        *(F.min(f"{signal}_min").alias(f"{signal}_min") for signal in MARKET_SIGNALS),
        *(F.max(f"{signal}_max").alias(f"{signal}_max") for signal in MARKET_SIGNALS),
    )
    if min_span:
        max_template = (
            "if({0}_max - {0}_min <= {1!r}D * abs({0}_max), {0}_min, {0}_max)"
        )
        upper_bounds = {
            f"{signal}_max": expr(max_template.format(signal, min_span))
            for signal in SIGNALS
        }
        bounds = bounds.withColumns(upper_bounds)
    return build_scope_lookup(bounds, scope)


def with_components(df: DataFrame, bounds: Bounds, clip: bool = False) -> DataFrame:
    """Add the three components from min-max scaled signals. `clip` clamps outliers to `bounds`."""
    scaled = {
        signal: formula.min_max_scale(
            col(signal), col(f"{signal}_min"), col(f"{signal}_max")
        )
        for signal in SIGNALS
    }
    if clip:
        scaled = {signal: clamp(value, 0.0, 1.0) for signal, value in scaled.items()}
    return (
        bounds.attach(df, "left")
        .withColumns(formula.compute_components(scaled))
        .drop(*_BOUND_COLUMNS)
    )


def with_score(df: DataFrame) -> DataFrame:
    """Add the score and its tier to a DataFrame with component and weight columns."""
    scored = df.withColumn(SCORE, two_decimals(formula.compute_raw_score()))
    return scored.withColumn("hotspot_tier", formula.tier(col(SCORE)))


def with_projections(
    scores: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Add `projection_<months>m` for each horizon."""
    score = col(SCORE)
    return scores.withColumns(
        {f"projection_{m}m": formula.project_score(score, m) for m in horizons}
    )


def compute_row_components(
    market: DataFrame,
    zone_profiles: DataFrame,
    scope: Sequence[str] = (),
    min_span: float = 0.0,
) -> DataFrame:
    """Join market rows to their zone profiles and add signals and components.

    Rows also get the zone-level columns, such as position and weights.
    """
    join_keys = [*scope, *ZONE_KEYS]
    lookup = Lookup(
        zone_profiles.drop(*MARKET_SIGNALS), join_keys, frequency="row_count"
    )
    zone_columns = [
        name
        for name in zone_profiles.columns
        if name not in (*join_keys, *MARKET_SUMMARY_COLUMNS)
    ]
    features = lookup.attach(
        with_market_signals(market.drop(*zone_columns)), columns=zone_columns
    )
    return with_components(features, compute_zone_bounds(lookup.table, scope, min_span))


def score_market(
    market: DataFrame,
    municipal: DataFrame,
    weights: DataFrame | None = None,
    scope: Sequence[str] = (),
    min_span: float = 0.0,
) -> DataFrame:
    """Score every market row whose city has a declaration, preserving the input columns.

    Args:
        market: Valid market rows, as returned by `load_market`.
        municipal: Valid declarations, as returned by `load_municipal`.
        weights: Weights per `city`, as returned by `read_weights` or `tune_weights`.
        scope: Columns in both inputs that define independently scored groups, such as a workspace.
        min_span: The relative range up to which a signal is treated as constant. One portal's
            listings all have the same price change up to rounding error, which min-max scaling
            amplifies to the full 0 to 1 range. A value such as 1e-12 prevents that.
    """
    zone_profiles = build_zone_profiles(
        market, build_lead_with_weights(municipal, weights, scope)
    )
    return with_score(compute_row_components(market, zone_profiles, scope, min_span))


def score_features(features: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Score rows that already have the six signals, such as history, using global scaling bounds.

    A `city` column is required only when `weights` is provided.
    """
    if weights is None:
        weighted = with_weights(features, None)
    else:
        cities = with_weights(features.groupBy("city").count(), weights)
        weight_lookup = Lookup(cities, ["city"], frequency="count")
        weighted = weight_lookup.attach(features.drop(*WEIGHTS), columns=WEIGHTS)
    return with_score(with_components(weighted, compute_row_bounds(features)))


def explain_scores(scores: DataFrame) -> DataFrame:
    """Add the points that each component contributes. They sum to the unrounded score."""
    return scores.withColumns(
        {
            points: 100.0 * col(component) * col(weight)
            for points, component, weight in zip(POINTS, COMPONENTS, WEIGHTS)
        }
    )


def compute_zone_components(market: DataFrame, municipal: DataFrame) -> DataFrame:
    """Compute the mean of each component per zone.

    Components are linear in the signals, so scaling a zone's mean signals gives its mean
    components, and one pass over the market rows is enough.
    """
    zone_profiles = stage(build_zone_profiles(market, MunicipalLead.of(municipal)))
    return with_components(zone_profiles, compute_zone_bounds(zone_profiles)).select(
        *ZONE_KEYS, *COMPONENTS
    )
