"""The growth velocity score: its signals, components, weights, tiers and projections."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from zonecast.functions.numbers import two_decimals

# Placeholder for a missing city, and the key of the fallback weights entry for other cities.
DEFAULT_CITY = "default"

LEAD = "municipal_lead_raw"
# Weight of each signal in the demand component.
DEMAND_WEIGHTS = {
    "listing_density": 0.30,
    "rental_absorption": 0.30,
    "search_volume": 0.25,
    "pricing_velocity": 0.15,
}
MARKET_SIGNALS = (*DEMAND_WEIGHTS, "undervaluation_raw")
SIGNALS = (LEAD, *MARKET_SIGNALS)
COMPONENTS = ("municipal_lead_norm", "demand_norm", "undervaluation_norm")

# Default component weights, used when no saved or tuned weights exist.
BUILT_IN_WEIGHTS = {"w_municipal": 0.45, "w_demand": 0.35, "w_undervaluation": 0.20}
WEIGHTS = tuple(BUILT_IN_WEIGHTS)
# Columns holding each weighted component's contribution to the score.
POINTS = ("municipal_points", "demand_points", "undervaluation_points")

SCORE = "growth_velocity_score"
ROI = "observed_roi_24m"

# Tier upper bounds are inclusive.
TIER_FLOOR = -1
MONITOR_CEILING = 33
EMERGING_CEILING = 66
HIGH_GROWTH_CEILING = 100
HIGH_GROWTH = "High-Growth"

HORIZON_MONTHS = (24, 36, 48, 60)
FIVE_YEAR_UPLIFT = 0.40


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale the value, returning 0 if the bounds are equal or null."""
    return when(high > low, (value - low) / (high - low)).otherwise(0.0)


def compute_components(scaled: Mapping[str, Column]) -> dict[str, Column]:
    """Compute municipal lead, demand and undervaluation from the six scaled signals."""
    demand = reduce(
        operator.add, (weight * scaled[name] for name, weight in DEMAND_WEIGHTS.items())
    )
    return dict(zip(COMPONENTS, (scaled[LEAD], demand, scaled["undervaluation_raw"])))


def compute_raw_score(weights: Sequence[str] = WEIGHTS) -> Column:
    """Compute the unrounded score from the component columns and the given weight columns."""
    terms = (
        col(weight) * col(component) for weight, component in zip(weights, COMPONENTS)
    )
    return 100.0 * reduce(operator.add, terms)


def tier(score: Column) -> Column:
    """Map a score to its tier, or null if it is out of range (possible with negative weights)."""
    return (
        when(score <= TIER_FLOOR, lit(None).cast("string"))
        .when(score <= MONITOR_CEILING, "Monitor")
        .when(score <= EMERGING_CEILING, "Emerging")
        .when(score <= HIGH_GROWTH_CEILING, HIGH_GROWTH)
    )


def tier_label(tier_column: str) -> Column:
    """Return the tier's report label, using 'Unrated' for out-of-range scores."""
    return coalesce(tier_column, lit("Unrated"))


def project_score(score: Column, months: int) -> Column:
    """Project the score linearly over the horizon. The result is not capped at 100."""
    return two_decimals(score * (1 + months / 60 * FIVE_YEAR_UPLIFT))
