"""Build the six signals for each market row: five market signals and its zone's municipal lead.

`scope` lists extra grouping columns, such as workspace or month. Groups are computed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from zonecast.functions.formula import LEAD, MARKET_SIGNALS
from zonecast.functions.numbers import clamp, ratio_or_zero, steady_mean
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import run_concurrently, stage

ZONE_KEYS = ("city", "zone")

# Partial aggregates used to compute declaration means, each mapped to its merge function.
LEAD_AGGREGATES = {
    "declarations": F.sum,
    "impact_sum": F.sum,
    "impact_min": F.min,
    "impact_max": F.max,
    "lat_sum": F.sum,
    "lon_sum": F.sum,
}
# Aggregate columns produced by `aggregate_market_zones`.
MARKET_SUMMARY_COLUMNS = (
    "row_count",
    *(
        f"{signal}{suffix}"
        for signal in MARKET_SIGNALS
        for suffix in ("", "_min", "_max")
    ),
)


def aggregate_lead_totals(municipal: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `LEAD_AGGREGATES` columns per key."""
    return municipal.groupBy(*keys).agg(
        count("*").alias("declarations"),
        F.sum("infra_impact_score").alias("impact_sum"),
        F.min("infra_impact_score").alias("impact_min"),
        F.max("infra_impact_score").alias("impact_max"),
        F.sum("lat").alias("lat_sum"),
        F.sum("lon").alias("lon_sum"),
    )


def _roll_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in LEAD_AGGREGATES.items())
    )


def means_from_totals() -> Column:
    """Build a struct of mean impact, `lat` and `lon` from the `LEAD_AGGREGATES` columns."""
    lead = clamp(
        expr("impact_sum / declarations"), col("impact_min"), col("impact_max")
    )
    coordinates = (
        expr(f"{axis}_sum / declarations AS {axis}") for axis in ("lat", "lon")
    )
    return struct(lead.alias(LEAD), *coordinates)


def compute_lead_means(municipal: DataFrame) -> DataFrame:
    """Compute mean impact and coordinates per zone and per city. City rows have an empty zone."""
    zone_totals = aggregate_lead_totals(municipal, ZONE_KEYS)
    city_totals = _roll_up(zone_totals, ["city"]).selectExpr(
        "*", "'city' AS grain", "'' AS zone"
    )
    totals = zone_totals.withColumn("grain", lit("zone")).unionByName(city_totals)
    averaged = totals.withColumn("means", means_from_totals())
    return averaged.select("grain", *ZONE_KEYS, "declarations", "means.*")


def _coalesce_zone_and_city_means(df: DataFrame) -> DataFrame:
    """Coalesce `zone_means` and `city_means` into the lead, `lat`, `lon` and `match_level`."""
    means = coalesce("zone_means", "city_means")
    match_level = when(isnotnull("zone_means"), "zone").when(
        isnotnull("city_means"), "city"
    )
    resolved_cols = {name: means[name] for name in (LEAD, "lat", "lon")} | {
        "match_level": match_level
    }
    return df.withColumns(resolved_cols).drop("zone_means", "city_means")


@dataclass(frozen=True)
class MunicipalLead:
    """Declaration means per zone (`zone_means`), with a city-level fallback (`city_means`).

    Extra columns in `cities`, such as weights, are passed through with the means.
    """

    zones: DataFrame
    cities: DataFrame
    scope: Sequence[str] = ()

    @classmethod
    def of(cls, municipal: DataFrame, scope: Sequence[str] = ()) -> "MunicipalLead":
        """Compute zone and city means from one aggregation of the declarations."""
        zone_keys = [*scope, *ZONE_KEYS]
        city_keys = [*scope, "city"]
        means = means_from_totals()
        totals = aggregate_lead_totals(municipal, zone_keys)
        zones = totals.select(*zone_keys, means.alias("zone_means"))
        cities = _roll_up(totals, city_keys).select(
            *city_keys, means.alias("city_means")
        )
        return cls(zones, cities, scope)

    def join(self, zones: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join the lead and coordinates to one row per zone, where only the city key can be skewed.

        Zones in cities without declarations are dropped, or get nulls if `keep_unmatched` is set.
        """
        with_zone_means, city_lookup = run_concurrently(
            zones.sparkSession,
            lambda: stage(zones.join(self.zones, [*self.scope, *ZONE_KEYS], "left")),
            lambda: Lookup(self.cities, [*self.scope, "city"]),
        )
        joined = city_lookup.attach(
            with_zone_means, "left" if keep_unmatched else "inner"
        )
        return _coalesce_zone_and_city_means(joined)


class LeadLookup:
    """A materialised `MunicipalLead` for joining to market rows, which may be skewed by zone."""

    def __init__(self, lead: MunicipalLead):
        self._zones, self._cities = run_concurrently(
            lead.zones.sparkSession,
            lambda: Lookup(lead.zones, [*lead.scope, *ZONE_KEYS]),
            lambda: Lookup(lead.cities, [*lead.scope, "city"]),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the lead and coordinates. Rows in cities without declarations are dropped."""
        return _coalesce_zone_and_city_means(
            self._cities.attach(self._zones.attach(df, "left"))
        )


def with_market_signals(market: DataFrame) -> DataFrame:
    """Add the year-over-year price change and the yield-to-price ratio."""
    price = col("price_psf_current")
    prior_year_price = col("price_psf_12m_ago")
    return market.withColumns(
        {
            "pricing_velocity": ratio_or_zero(
                price - prior_year_price, prior_year_price
            ),
            "undervaluation_raw": ratio_or_zero(col("rental_yield"), price),
        }
    )


def build_zone_features(market: DataFrame, municipal: DataFrame) -> DataFrame:
    """Return market rows with all six signals and coordinates, for cities with declarations."""
    return LeadLookup(MunicipalLead.of(municipal)).attach(with_market_signals(market))


def signal_range_aggs(signals: Sequence[str]) -> list[Column]:
    """Return the `<signal>_min` and `<signal>_max` aggregate expressions."""
    return [expr(f"{agg}({s}) AS {s}_{agg}") for s in signals for agg in ("min", "max")]


def aggregate_market_zones(market: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count` and each market signal's min, max and mean per zone.

    Means keep the signal's column name. Partial aggregation reduces a hot zone to one row per task
    before the shuffle.
    """
    aggs = (
        count("*").alias("row_count"),
        *signal_range_aggs(MARKET_SIGNALS),
        *(steady_mean(signal).alias(signal) for signal in MARKET_SIGNALS),
    )
    return with_market_signals(market).groupBy(*scope, *ZONE_KEYS).agg(*aggs)


def build_zone_profiles(market: DataFrame, lead: MunicipalLead) -> DataFrame:
    """Join market aggregates to the municipal lead: `build_zone_features` at zone grain."""
    return lead.join(aggregate_market_zones(market, lead.scope))
