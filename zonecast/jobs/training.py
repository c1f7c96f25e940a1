"""Train the models, save their parameters and predictions, and report evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonecast.jobs.locations import Locations
from zonecast.models import fair_prices, roi_forecast, segments
from zonecast.operators.scoring import compute_zone_components
from zonecast.sources.datasets import (
    MARKET,
    MUNICIPAL,
    load_history,
    load_market,
    load_valid_rows,
)
from zonecast.sources.tables import read_rows, replace_table

logger = logging.getLogger(__name__)


def _write_error_report(
    spark: SparkSession, locations: Locations, metric_name: str, error: float | None
) -> None:
    logger.info("%s on the held-out rows: %s", metric_name, error)
    report = spark.range(0, 1, 1, 1).select(lit(error).cast("double").alias("error"))
    replace_table(report, f"{locations.reports}/{metric_name}")


def run_roi_forecast(spark: SparkSession, locations: Locations) -> DataFrame:
    """Fit and save the ROI model, then reload it to predict on the holdout dates."""
    training, test = roi_forecast.hold_out_latest(
        load_history(read_rows(spark, locations.history))
    )
    model_path = f"{locations.models}/roi_forecast"
    replace_table(roi_forecast.fit(training), model_path)
    predictions = roi_forecast.predict(test, roi_forecast.read_model(spark, model_path))
    predictions = replace_table(predictions, f"{locations.predictions}/roi_forecast")
    error = roi_forecast.root_mean_squared_error(predictions)
    _write_error_report(spark, locations, "roi_forecast_rmse", error)
    return predictions


def run_fair_prices(spark: SparkSession, locations: Locations) -> DataFrame:
    """Train on earlier months and predict fair prices for the latest months' observations."""
    market = load_market(read_rows(spark, locations.sample_market))
    training, test = fair_prices.hold_out_latest(market)
    predictions = fair_prices.fit(training).predict(test)
    predictions = replace_table(predictions, f"{locations.predictions}/fair_prices")
    error = fair_prices.median_relative_error(predictions)
    _write_error_report(spark, locations, "fair_price_median_error", error)
    return predictions


def run_segmentation(spark: SparkSession, locations: Locations) -> DataFrame:
    """Write the segment assignments and segment profiles, and return the segmented zones."""
    market = load_valid_rows(read_rows(spark, locations.sample_market), MARKET)
    municipal = load_valid_rows(read_rows(spark, locations.sample_municipal), MUNICIPAL)
    segmented = segments.segment_zones(compute_zone_components(market, municipal))
    segmented = replace_table(segmented, f"{locations.predictions}/zone_segments")
    replace_table(
        segments.summarise_segments(segmented), f"{locations.models}/zone_segments"
    )
    return segmented
