"""Queries that validate the tuned weights and measure score sensitivity to weights and scaling."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.formula import SCORE, WEIGHTS
from zonecast.operators import (
    bootstrap,
    continuous_tuning,
    features,
    scoring,
    tuning,
    validation,
)
from zonecast.queries.data_folder import DataFolder


def weight_grid_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation with ROI per city and candidate weight triple (in whole percent).

    Tuning keeps only the best candidate. The full grid shows whether that optimum is a sharp peak
    or one of many candidates that perform similarly.
    """
    scaled_df = tuning.scale_history(DataFolder(spark, data_dir).history())
    grid_df = tuning.compute_grid_correlations(
        tuning.compute_city_moments(scaled_df, ["city"], tuning.MIN_HISTORY_ROWS)
    )
    pct_exprs = (f"int(rint({w} * 100)) AS {w.removeprefix('w_')}_pct" for w in WEIGHTS)
    return grid_df.selectExpr("city", *pct_exprs, "correlation")


def continuous_weight_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's optimal weights without restricting them to the grid.

    Comparing the result with `grid_correlation` shows the loss due to the grid's coarse step size.
    """
    return continuous_tuning.tune_continuous_weights(
        DataFolder(spark, data_dir).history()
    )


def weight_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's tuned weights with 90% confidence intervals from 200 bootstrap resamples.

    A wide interval or low `agreement` indicates that the city has too little history for tuning.
    """
    return bootstrap.bootstrap_weight_intervals(DataFolder(spark, data_dir).history())


def tuning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a yearly walk-forward backtest of the tuned weights against the default weights.

    In-sample results are always optimistic, so each year and city is evaluated with weights tuned
    on returns known at the time: those of signals at least two years old on January 1.
    """
    return validation.tuning_backtest(DataFolder(spark, data_dir).history())


def roi_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observed historical returns by score decile.

    If the score is predictive, mean returns rise and losses become less frequent from the first
    decile to the last.
    """
    return validation.compute_roi_by_score_decile(DataFolder(spark, data_dir).history())


def tuning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-city impact of replacing the saved weights with newly tuned ones.

    This is a dry run to review before publishing: it counts affected rows and tier changes, and
    writes nothing.
    """
    data = DataFolder(spark, data_dir)
    return validation.compute_tuning_impact(
        data.market(), data.municipal(), data.weights(), data.history()
    )


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's minimum and maximum score across all candidate weight triples.

    A zone that is High-Growth under nearly all candidates is robust to the choice of weights.
    """
    data = DataFolder(spark, data_dir)
    return validation.compute_weight_sensitivity(
        scoring.compute_zone_components(data.market(), data.municipal())
    )


def clipped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores with every signal clipped to its 1st and 99th percentiles.

    Without clipping, a single outlier, such as a price that is 100 times too high, compresses all
    other rows into one end of the scale.
    """
    data = DataFolder(spark, data_dir)
    return validation.clipped_scores(
        data.market(), data.municipal(), data.weights()
    ).selectExpr(
        "row_id",
        *features.ZONE_KEYS,
        f"{SCORE} AS clipped_score",
        "hotspot_tier AS clipped_tier",
        "clipped_signals",
    )


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each signal's drift from the historical data that the weights were tuned on.

    A large distance between the two distributions means that the weights may no longer fit.
    """
    data = DataFolder(spark, data_dir)
    current_df = features.build_zone_features(data.market(), data.municipal())
    return validation.signal_drift(current_df, data.history())
