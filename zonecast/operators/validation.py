"""Validate the scoring model with backtests, sensitivity analysis and drift metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from zonecast.functions import formula
from zonecast.functions.formula import BUILT_IN_WEIGHTS, ROI, SCORE, SIGNALS, WEIGHTS
from zonecast.functions.numbers import sum_where, two_decimals
from zonecast.operators import scoring, tuning
from zonecast.operators.features import (
    ZONE_KEYS,
    LeadLookup,
    with_market_signals,
    build_zone_profiles,
)
from zonecast.plans.lookup import SingleRow
from zonecast.plans.ordered import with_global_row_number
from zonecast.plans.running import Running, with_ranks, with_sliced_running_aggregates
from zonecast.plans.staging import stage

# Years between observing the signals and knowing the realised return.
_RETURN_YEARS = 2


def tuning_backtest(
    history: DataFrame, min_rows: int = tuning.MIN_HISTORY_ROWS
) -> DataFrame:
    """Run a walk-forward backtest of tuned against built-in weights, per year and city.

    Weights are tuned on the returns known by 1 January of the test year. Test rows are scaled with
    the training set's bounds.
    """
    history = stage(history.select("as_of", "city", *SIGNALS, ROI))
    as_of_year = F.year("as_of")
    # Safe to collect: one row per calendar year.
    years = sorted(year for (year,) in history.select(as_of_year).distinct().collect())
    first_available_year = F.year(date_sub("as_of", 1)) + 1 + _RETURN_YEARS
    folds = (
        history.withColumn("test_year", explode(lit(years).cast("array<int>")))
        .withColumn("is_test", col("test_year") == as_of_year)
        .filter(col("is_test") | (col("test_year") >= first_available_year))
    )
    keys = ["test_year", "city"]
    bounds = scoring.compute_row_bounds(folds.filter("NOT is_test"), ["test_year"])
    scaled = scoring.with_components(folds, bounds)
    moments = stage(tuning.compute_city_moments(scaled, [*keys, "is_test"], min_rows))
    tuned_weights = tuning.select_best_weights(moments.filter("NOT is_test"), keys)
    test_moments = moments.filter("is_test").withColumnRenamed(
        "history_rows", "test_rows"
    )
    return tuned_weights.join(test_moments, keys).select(
        *keys,
        col("history_rows").alias("training_rows"),
        "test_rows",
        *WEIGHTS,
        tuning.correlation().alias("tuned_correlation"),
        tuning.correlation(list(BUILT_IN_WEIGHTS.values())).alias(
            "builtin_correlation"
        ),
    )


def compute_roi_by_score_decile(history: DataFrame) -> DataFrame:
    """Aggregate historical returns by score decile, using the built-in weights."""
    scored = scoring.score_features(history)
    ranked = with_global_row_number(
        scored.select(SCORE, "history_id", ROI), [SCORE, "history_id"]
    )
    decile = expr("int((10 * place + total - 1) DIV total)").alias("decile")
    return ranked.groupBy(decile).agg(
        count("*").alias("row_count"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        avg(ROI).alias("mean_roi"),
        count_if(col(ROI) < 0).alias("loss_rows"),
    )


def compute_tuning_impact(
    market: DataFrame,
    municipal: DataFrame,
    saved_weights: DataFrame | None,
    history: DataFrame,
) -> DataFrame:
    """Summarise score and tier changes per city if newly tuned weights replaced the saved ones.

    Both scores are computed in one projection to avoid a self-join.
    """
    lead = scoring.build_lead_with_weights(municipal, saved_weights)
    saved_names = {weight: f"saved_{weight}" for weight in WEIGHTS}
    tuned_weights = stage(tuning.tune_weights(history))
    cities = scoring.with_weights(
        lead.cities.withColumnsRenamed(saved_names), tuned_weights
    )
    zones = build_zone_profiles(market, replace(lead, cities=cities))
    score_pairs = scoring.compute_row_components(market, zones).select(
        "city",
        two_decimals(formula.compute_raw_score(list(saved_names.values()))).alias(
            "saved"
        ),
        two_decimals(formula.compute_raw_score()).alias("tuned"),
    )
    before, after = col("saved"), col("tuned")
    return score_pairs.groupBy("city").agg(
        count("*").alias("row_count"),
        avg(before).alias("saved_mean"),
        avg(after).alias("tuned_mean"),
        count_if(after > before).alias("rows_up"),
        count_if(after < before).alias("rows_down"),
        count_if(~formula.tier(before).eqNullSafe(formula.tier(after))).alias(
            "tier_changes"
        ),
        two_decimals(F.max(F.abs(after - before))).alias("largest_change"),
    )


def compute_weight_sensitivity(zone_components: DataFrame) -> DataFrame:
    """Compute each zone's score range and top and bottom tier counts across the weight grid."""
    score = col("value")
    scores = tuning.with_weight_grid(zone_components).withColumn(
        "value", formula.compute_raw_score()
    )
    return scores.groupBy(*ZONE_KEYS).agg(
        F.min(score).alias("lowest_score"),
        F.max(score).alias("highest_score"),
        count_if(score > formula.EMERGING_CEILING)
        .cast("int")
        .alias("high_growth_triples"),
        count_if(score <= formula.MONITOR_CEILING).cast("int").alias("monitor_triples"),
    )


def _unpivot_signals(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(SIGNALS), "signal", "value")


def _compute_percentile_bounds(features: DataFrame, tail_percent: int) -> SingleRow:
    """Compute each signal's lower and upper percentiles using the nearest-rank method."""

    def rank_predicate(percent: int) -> str:
        return f"({percent} * total + 99) DIV 100 BETWEEN first_rank AND last_rank"

    predicates = {
        "min": rank_predicate(tail_percent),
        "max": rank_predicate(100 - tail_percent),
    }
    counts = _unpivot_signals(features).groupBy("signal", "value").count()
    percentiles = with_ranks(counts, ["signal"], "value").filter(
        " OR ".join(predicates.values())
    )
    bound_exprs = (
        f"max(value) FILTER (WHERE signal = '{signal}' AND {predicate}) AS {signal}_{bound}"
        for signal in SIGNALS
        for bound, predicate in predicates.items()
    )
    return SingleRow(percentiles.selectExpr(*bound_exprs))


def _is_out_of_bounds(signal: str) -> Column:
    """Check whether a signal is outside its bounds, allowing for floating-point error."""
    low, high = f"{signal}_min", f"{signal}_max"
    return expr(
        f"{low} - {signal} > 1e-9 * abs({low}) OR {signal} - {high} > 1e-9 * abs({high})"
    )


def clipped_scores(
    market: DataFrame,
    municipal: DataFrame,
    weights: DataFrame | None,
    tail_percent: int = 1,
    passthrough_cols: Sequence[str] = ("row_id", *ZONE_KEYS),
) -> DataFrame:
    """Score with signals clipped to exact percentile bounds, so outliers can't compress the scale.

    `clipped_signals` counts each row's out-of-bounds values. The market columns listed in
    `passthrough_cols` are retained.
    """
    lead = LeadLookup(scoring.build_lead_with_weights(municipal, weights))
    features = stage(
        lead.attach(with_market_signals(market)).select(
            *passthrough_cols, *SIGNALS, *WEIGHTS
        )
    )
    bounds = _compute_percentile_bounds(features, tail_percent)
    clipped_count = sum(_is_out_of_bounds(signal).cast("int") for signal in SIGNALS)
    annotated = bounds.attach(features).withColumn("clipped_signals", clipped_count)
    return scoring.with_score(scoring.with_components(annotated, bounds, clip=True))


def signal_drift(features: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each signal's current distribution with the history used for tuning.

    `largest_gap` is the exact Kolmogorov-Smirnov distance, and `outside_share` is the fraction of
    current values outside the historical range.
    """
    samples = history.select(*SIGNALS, lit(True).alias("is_past")).union(
        features.select(*SIGNALS, lit(False))
    )
    counts = (
        _unpivot_signals(samples, "is_past")
        .groupBy("signal", "value")
        .agg(count_if("is_past").alias("past"), count_if(~col("is_past")).alias("now"))
    )
    aggregates = {
        f"{period}_{span}": Running(F.sum, period, span)
        for period in ("past", "now")
        for span in ("up_to", "whole")
    }
    cdf_diff = expr(
        "try_divide(past_up_to, past_whole) - try_divide(now_up_to, now_whole)"
    )
    out_of_range_count = sum_where(
        expr("past_up_to = 0 OR past_up_to - past = past_whole"), "now"
    )
    drift = (
        with_sliced_running_aggregates(counts, ["signal"], ["value"], aggregates)
        .groupBy("signal")
        .agg(
            expr("try_divide(sum(value * past), sum(past)) AS history_mean"),
            expr("try_divide(sum(value * now), sum(now)) AS current_mean"),
            F.max(F.abs(cdf_diff)).alias("largest_gap"),
            when(F.sum("past") > 0, try_divide(out_of_range_count, F.sum("now"))).alias(
                "outside_share"
            ),
        )
    )
    signal_names = features.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(SIGNALS)))
    )
    return signal_names.toDF("signal").join(drift, "signal", "left")
