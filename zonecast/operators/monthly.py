"""Compute point-in-time zone scores as of each month end. All months are scored in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from zonecast.functions.formula import MARKET_SIGNALS, POINTS, tier_label
from zonecast.functions.numbers import month_start, two_decimals
from zonecast.operators import features, reports, scoring
from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources.weights import VERSION_ORDER, parse_weights

MONTH_COLUMN = "month_start"


def _compute_cumulative_lead(
    zones: DataFrame, totals: DataFrame, location_keys: Sequence[str]
) -> DataFrame:
    """Compute cumulative declaration means for each month in which a zone or city has market rows.

    Each location has one row per month here, so window partitions stay small even for hot keys.
    """
    keys = [MONTH_COLUMN, *location_keys]
    monthly_totals = (
        totals.unionByName(zones.select(*keys, "row_count"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("row_count").alias("market_zones"),
            *(
                agg_func(name).alias(name)
                for name, agg_func in features.LEAD_AGGREGATES.items()
            ),
        )
    )
    window = Window.partitionBy(*location_keys).orderBy(MONTH_COLUMN)
    running_totals = monthly_totals.withColumns(
        {
            name: agg_func(name).over(window)
            for name, agg_func in features.LEAD_AGGREGATES.items()
        }
    )
    means = features.means_from_totals().alias(f"{location_keys[-1]}_means")
    return running_totals.filter("market_zones > 0 AND declarations > 0").select(
        *keys, means
    )


def _get_weights_as_of_month(zones: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest saved weights as of the end of each month with market rows."""
    saved_versions = versions.select(
        month_start("saved_at").alias(MONTH_COLUMN),
        struct(*VERSION_ORDER, "weights_json").alias("version"),
    )
    # The unpartitioned window is small: one row per calendar month.
    monthly_versions = (
        saved_versions.unionByName(
            zones.select(MONTH_COLUMN, "row_count"), allowMissingColumns=True
        )
        .groupBy(MONTH_COLUMN)
        .agg(
            F.max("version").alias("version"), count("row_count").alias("market_zones")
        )
        .withColumn("version", F.max("version").over(Window.orderBy(MONTH_COLUMN)))
    )
    effective_weights = monthly_versions.filter("market_zones > 0").select(
        MONTH_COLUMN, "version.weights_json"
    )
    return parse_weights(effective_weights, [MONTH_COLUMN])


def monthly_scores(
    market: DataFrame, municipal: DataFrame, versions: DataFrame
) -> DataFrame:
    """Score each month's market rows using the declarations and weights known at month end."""
    market = market.withColumn(MONTH_COLUMN, month_start("scraped_at"))
    municipal = municipal.withColumn(MONTH_COLUMN, month_start("scraped_at"))
    zones, totals = run_concurrently(
        market.sparkSession,
        lambda: stage(
            features.aggregate_market_zones(market, [MONTH_COLUMN]).drop(
                *MARKET_SIGNALS
            )
        ),
        lambda: stage(
            features.aggregate_lead_totals(municipal, [MONTH_COLUMN, *ZONE_KEYS])
        ),
    )
    cities = _compute_cumulative_lead(zones, totals, ["city"])
    cities = scoring.with_weights(
        cities, stage(_get_weights_as_of_month(zones, versions)), [MONTH_COLUMN]
    )
    lead = features.MunicipalLead(
        _compute_cumulative_lead(zones, totals, ZONE_KEYS), cities, [MONTH_COLUMN]
    )
    return scoring.with_score(
        scoring.compute_row_components(market, lead.join(zones), [MONTH_COLUMN])
    )


def aggregate_monthly_zone_scores(scores: DataFrame) -> DataFrame:
    """Aggregate `monthly_scores` to one score and tier per month and zone."""
    zones = reports.zone_scores(scores, [MONTH_COLUMN])
    return zones.select(
        MONTH_COLUMN, *ZONE_KEYS, "row_count", "zone_score", "zone_tier"
    )


def _previous_month_value(value: Column) -> Column:
    """Return the zone's value for the previous calendar month, or null if it had no rows then."""
    window = Window.partitionBy(*ZONE_KEYS).orderBy(MONTH_COLUMN)
    is_consecutive = lag(MONTH_COLUMN).over(window) == add_months(MONTH_COLUMN, -1)
    return when(is_consecutive, lag(value).over(window))


def tier_transitions(monthly_zone_scores: DataFrame) -> DataFrame:
    """Count month-over-month tier transitions in the output of `aggregate_monthly_zone_scores`."""
    tier = tier_label("zone_tier")
    score = col("zone_score")
    transitions = monthly_zone_scores.select(
        MONTH_COLUMN,
        coalesce(_previous_month_value(tier), lit("Absent")).alias("from_tier"),
        tier.alias("to_tier"),
        (score - _previous_month_value(score)).alias("rise"),
    )
    return transitions.groupBy(MONTH_COLUMN, "from_tier", "to_tier").agg(
        count("*").alias("zone_count"),
        two_decimals(F.max("rise")).alias("largest_rise"),
    )


def compute_score_changes(scores: DataFrame) -> DataFrame:
    """Compute the month-over-month change in each zone's mean `monthly_scores`, by component.

    The changes in the three components' points sum to `score_change`. Values are not rounded.
    """
    zones = (
        scoring.explain_scores(scores)
        .groupBy(MONTH_COLUMN, *ZONE_KEYS)
        .agg(*(avg(name).alias(name) for name in POINTS))
    )
    changes = {
        f"{name}_change": col(name) - _previous_month_value(col(name))
        for name in POINTS
    }
    with_changes = zones.withColumns(changes).withColumn(
        "score_change", expr(" + ".join(changes))
    )
    return with_changes.filter(isnotnull("score_change")).select(
        MONTH_COLUMN, *ZONE_KEYS, "score_change", *changes
    )
