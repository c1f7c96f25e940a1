"""Estimate confidence intervals for tuned weights by retuning on resamples of each city's history.

Uses the Poisson bootstrap (Chamandy et al., 2012): each resample gives each row a random count.
The weighted rows are aggregated map-side, so only partial sums are shuffled.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from zonecast.functions.formula import ROI, WEIGHTS
from zonecast.operators import tuning
from zonecast.operators.tuning import MIN_HISTORY_ROWS, SERIES, SERIES_PAIRS
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import stage
from zonecast.session import get_shuffle_partitions

# Sufficient statistics for the covariances of `SERIES`: output column -> SQL expression to sum.
_SUM_EXPRESSIONS = {
    "rows": "1D",
    **{f"sum_{i}": name for i, name in enumerate(SERIES)},
    **{f"sum_{i}_{j}": f"{SERIES[i]} * {SERIES[j]}" for i, j in SERIES_PAIRS},
}
_DRAW_RESOLUTION = 1 << 30


def _poisson_draw(random_bits: Column) -> Column:
    """Draw a Poisson(1) count by inverse CDF, with precision limited by the hash bits used."""
    uniform = pmod(random_bits, lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(k) for k in itertools.count()
    )
    thresholds = itertools.takewhile(
        lambda threshold: threshold <= 1 - 1 / _DRAW_RESOLUTION, cdf
    )
    return sum((uniform >= threshold).cast("int") for threshold in thresholds)


def _covariance_from_sums(i: int, j: int) -> Column:
    def comoment_sql(a: int, b: int) -> str:
        return f"(sum_{a}_{b} - sum_{a} * sum_{b} / rows)"

    # For a constant series, the subtraction leaves only floating-point error.
    both_vary = " AND ".join(
        f"{comoment_sql(k, k)} > 1e-12 * sum_{k}_{k}" for k in (i, j)
    )
    return expr(f"if({both_vary}, {comoment_sql(i, j)} / rows, 0D)").alias(
        tuning.covariance_column_name(i, j)
    )


def _compute_resampled_moments(
    scaled: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute covariances per city and `resample`, dropping resamples too small to tune."""
    # Range partitioning keeps a small city in one task for map-side aggregation, while still
    # splitting a large one.
    resample_sums = (
        scaled.repartitionByRange(
            get_shuffle_partitions(scaled.sparkSession), "city", "history_id"
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn(
            "times", _poisson_draw(xxhash64("history_id", "resample", lit(seed)))
        )
        .groupBy("city", "resample")
        .agg(
            *(
                expr(f"sum(times * {term}) AS {name}")
                for name, term in _SUM_EXPRESSIONS.items()
            )
        )
        .filter(col("rows") >= MIN_HISTORY_ROWS)
    )
    covariances = itertools.starmap(_covariance_from_sums, SERIES_PAIRS)
    return resample_sums.select(
        "city", "resample", col("rows").alias("history_rows"), *covariances
    )


def bootstrap_weight_intervals(
    history: DataFrame,
    num_resamples: int = 200,
    confidence: float = 0.90,
    seed: int = 0,
) -> DataFrame:
    """Return each tuned city's weights with bootstrap confidence intervals (`_low`, `_high`).

    The `resamples` column counts resamples with enough rows and a defined correlation. `agreement`
    is the fraction of those that selected exactly the tuned weights. Sampling is hash-based, so
    results are reproducible.
    """
    scaled = stage(tuning.scale_history(history).select("history_id", "city", *SERIES))
    tuned = tuning.select_best_weights(
        tuning.compute_city_moments(scaled, ["city"], MIN_HISTORY_ROWS), ["city"]
    )
    tuned = Lookup(tuned, ["city"], frequency="history_rows")

    # Centre ROI: sums of products lose precision far from zero, and correlation is shift-invariant.
    centred = scaled.withColumn(ROI, col(ROI) - scaled.agg(avg(ROI)).scalar())
    moments = _compute_resampled_moments(
        tuned.attach(centred, "left_semi"), num_resamples, seed
    )
    retuned = tuning.select_best_weights(moments, ["city", "resample"]).filter(
        isnotnull("correlation")
    )
    quantiles = {"low": (1 - confidence) / 2, "high": (1 + confidence) / 2}
    # Each group is bounded: a city has at most `num_resamples` rows here.
    intervals = retuned.groupBy("city").agg(
        collect_list(struct(*WEIGHTS)).alias("triples"),
        *(
            expr(
                f"percentile_disc({quantile!r}D) WITHIN GROUP (ORDER BY {w}) AS {w}_{bound}"
            )
            for w in WEIGHTS
            for bound, quantile in quantiles.items()
        ),
    )
    matching_weights = F.filter("triples", lambda weights: weights == struct(*WEIGHTS))
    return tuned.table.join(intervals, "city", "left").select(
        "city",
        "history_rows",
        "correlation",
        *(
            f"{weight}{suffix}"
            for weight in WEIGHTS
            for suffix in ("", "_low", "_high")
        ),
        coalesce(array_size("triples"), lit(0)).alias("resamples"),
        (array_size(matching_weights) / array_size("triples")).alias("agreement"),
    )
