"""Estimate a fair price per square foot from comparable listings.

Log price is modelled as a zone fixed effect plus linear terms for property type, construction
status, area and date. The coefficients are fitted on zone-demeaned data, so the regression does not
grow with the number of zones. A listing's own earlier prices get no special weight, so a
consistently underpriced listing can still be detected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    least,
    log,
    log1p,
    lower,
    percentile_approx,
    unix_date,
    when,
)

from zonecast.functions.numbers import clamp, month_index
from zonecast.operators.listings import sightings
from zonecast.operators.prices import PRICE_COLUMN, filter_priced
from zonecast.operators.spelling import normalise_name
from zonecast.plans.lookup import Lookup, SingleRow
from zonecast.plans.running import compute_medians
from zonecast.plans.staging import run_concurrently, stage

# Title keywords that identify the property type.
_PROPERTY_TYPES = (
    "apartment",
    "builder floor",
    "flat",
    "independent house",
    "penthouse",
    "shop",
    "showroom",
    "villa",
)
_PROPERTY_TYPE_FEATURES = tuple(
    f"is_{keyword.replace(' ', '_')}" for keyword in _PROPERTY_TYPES
)
_FEATURES = (*_PROPERTY_TYPE_FEATURES, "is_unfinished", "log_area", "years")
_LOCATION_KEYS = ("city_key", "zone_key")
# Prices that differ from the zone's geometric mean by more than this factor are treated as unit
# errors and excluded from the regression.
_OUTLIER_FACTOR = 3.0
# Keeps `exp` finite and above 0.
_LOG_LIMIT = 700.0


def hold_out_latest(market: DataFrame, months: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split priced observations into a training set and a holdout set of the latest months."""
    input_cols = (
        "city",
        "zone",
        "property_title",
        "property_status",
        "area_sqft",
        "scraped_at",
    )
    observations = stage(
        filter_priced(sightings(market)).select("row_id", *input_cols, PRICE_COLUMN)
    )
    month = month_index("scraped_at")
    latest_months = (
        observations.select(month.alias("month"))
        .distinct()
        .orderBy(desc("month"))
        .limit(months)
    )
    is_holdout = month.isin([row.month for row in latest_months.collect()])
    return observations.filter(~is_holdout), observations.filter(is_holdout)


def _with_features(df: DataFrame) -> DataFrame:
    title = lower("property_title")
    flags = {
        name: title.contains(keyword)
        for name, keyword in zip(_PROPERTY_TYPE_FEATURES, _PROPERTY_TYPES)
    }
    flags["is_unfinished"] = lower("property_status").eqNullSafe("under construction")
    return df.withColumns(
        {name: flag.cast("double") for name, flag in flags.items()}
        | {
            "log_area": log1p(F.abs("area_sqft")),
            "years": unix_date(col("scraped_at").cast("date")) / 365.25,
            "city_key": normalise_name("city"),
            "zone_key": normalise_name("zone"),
        }
    )


def _linear_predictor(coefficients: Sequence[float]) -> Column:
    return expr(
        " + ".join(f"{c!r}D * {name}" for c, name in zip(coefficients, _FEATURES))
    )


@dataclass(frozen=True)
class FairPriceModel:
    """Fitted coefficients and zone intercepts, with city-level and global fallbacks."""

    coefficients: tuple[float, ...]
    zones: Lookup
    cities: Lookup
    overall: SingleRow

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `fair_psf`, which is null only if the training set was empty."""
        enriched = self.zones.attach(_with_features(df), "left", ["zone_level"])
        enriched = self.overall.attach(self.cities.attach(enriched, "left"))
        # A trend fitted over a short period is mostly noise, so don't extrapolate it.
        enriched = enriched.withColumn("years", least("years", "last_years"))
        intercept = coalesce("zone_level", "city_level", "overall_level")
        fair_price = exp(
            clamp(
                intercept + _linear_predictor(self.coefficients),
                -_LOG_LIMIT,
                _LOG_LIMIT,
            )
        )
        return enriched.select(
            *df.columns, when(intercept.isNotNull(), fair_price).alias("fair_psf")
        )


def _center_by_zone(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_offset`, the difference from the zone's mean, for each column."""
    means = df.groupBy(*_LOCATION_KEYS).agg(
        count("*").alias("rows"), array(*map(avg, columns)).alias("means")
    )
    offsets = (
        f"{name} - means[{i}] AS {name}_offset" for i, name in enumerate(columns)
    )
    return (
        Lookup(means, _LOCATION_KEYS, frequency="rows")
        .attach(df)
        .selectExpr(*df.columns, *offsets)
    )


def _fit_effects(df: DataFrame) -> tuple[float, ...]:
    """Fit the feature coefficients, returning zeros unless they beat the null model on BIC."""
    zero_coefficients = (0.0,) * len(_FEATURES)
    centred = _center_by_zone(df, ["log_price"])
    inliers = centred.filter(F.abs("log_price_offset") <= math.log(_OUTLIER_FACTOR))
    # Duplicate rows are not independent observations.
    deduplicated = stage(inliers.select(df.columns).distinct())
    if deduplicated.isEmpty():
        return zero_coefficients
    training = _center_by_zone(deduplicated, [*_FEATURES, "log_price"]).select(
        array_to_vector(array(*(f"{name}_offset" for name in _FEATURES))).alias(
            "features"
        ),
        col("log_price_offset").alias("label"),
    )
    regression = LinearRegression(solver="normal", regParam=1e-4).fit(training)
    # The Bayesian information criterion (BIC), rearranged as a threshold on R-squared.
    num_rows = regression.summary.numInstances
    if regression.summary.r2 > 1 - num_rows ** (-len(_FEATURES) / num_rows):
        return tuple(regression.coefficients.toArray().tolist())
    return zero_coefficients


def fit(training: DataFrame) -> FairPriceModel:
    """Fit the model on priced observations. A zone's intercept is its median log-price residual."""
    log_price = log(PRICE_COLUMN).alias("log_price")
    features = stage(
        _with_features(training).select(*_LOCATION_KEYS, *_FEATURES, log_price)
    )
    coefficients = _fit_effects(features)

    residual = (col("log_price") - _linear_predictor(coefficients)).alias("net_price")
    zone_medians = compute_medians(
        features.select(*_LOCATION_KEYS, residual), _LOCATION_KEYS, "net_price"
    )
    zones = Lookup(
        zone_medians.withColumnRenamed("median", "zone_level"), _LOCATION_KEYS
    )
    weighted_mean = expr("sum(zone_level * row_count) / sum(row_count)")
    max_years = features.agg(F.max("years")).scalar()
    city_intercepts = zones.table.groupBy("city_key").agg(
        weighted_mean.alias("city_level")
    )
    global_stats = zones.table.agg(weighted_mean.alias("overall_level")).withColumn(
        "last_years", max_years
    )
    cities, overall = run_concurrently(
        training.sparkSession,
        lambda: Lookup(city_intercepts, ["city_key"]),
        lambda: SingleRow(global_stats),
    )
    return FairPriceModel(coefficients, zones, cities, overall)


def median_relative_error(predictions: DataFrame) -> float | None:
    """Return the approximate median absolute error of `fair_psf` relative to the asking price."""
    error = F.abs(col("fair_psf") / col(PRICE_COLUMN) - 1)
    return predictions.agg(percentile_approx(error, 0.5)).first()[0]
