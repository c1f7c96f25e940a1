"""Predictions from the fitted models."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import training
from zonecast.queries.data_folder import DataFolder


def roi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and observed ROI for the four latest dates, held out from training.

    The score only ranks zones, whereas this model predicts the return from the city and the six
    signals. The model is saved and its error is reported.
    """
    predictions_df = training.run_roi_forecast(
        spark, DataFolder(spark, data_dir).trial_locations()
    )
    return predictions_df.select(
        "history_id", "city", "observed_roi_24m", "predicted_roi"
    )


def listing_fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fair and asking prices for the three latest months, held out from training.

    The fair price per square foot is based on the asking prices of comparable listings in the zone,
    so a listing priced well below it may be undervalued.
    """
    predictions_df = training.run_fair_prices(
        spark, DataFolder(spark, data_dir).trial_locations()
    )
    return predictions_df.select(
        "row_id", "city", "zone", "price_psf_current", "fair_psf"
    )


def zone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone to one of six segments by municipal lead, demand and undervaluation.

    Zones with the same score can have very different investment profiles. Each segment's mean and
    size are also stored.
    """
    return training.run_segmentation(
        spark, DataFolder(spark, data_dir).trial_locations()
    )
