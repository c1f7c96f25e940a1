"""Predict the 24-month return from the six signals, with one linear model per city.

Signal effects vary by city, but many cities have little history. Each city's coefficients are
therefore shrunk towards a pooled model, which is also the fallback for unseen cities. All models
are solved from normal equations computed in a single aggregation.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    sqrt,
    stddev_pop,
)

from zonecast.functions.cells import finite_or_null
from zonecast.functions.formula import ROI, SIGNALS
from zonecast.plans.lookup import Lookup, SingleRow
from zonecast.plans.staging import stage

# The intercept comes first, then one slope per signal. The null-city row holds the pooled model.
MODEL_SCHEMA = "city string, coefficients array<double>"

_NUM_TERMS = 1 + len(SIGNALS)


def hold_out_latest(
    history: DataFrame, num_dates: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split the history into a training set and a holdout set of the latest `as_of` dates."""
    latest_dates = (
        history.select("as_of")
        .distinct()
        .orderBy(desc("as_of"))
        .limit(num_dates)
        .collect()
    )
    is_holdout = col("as_of").isin([row.as_of for row in latest_dates])
    return history.where(~is_holdout), history.where(is_holdout)


@dataclass(frozen=True)
class _Standardiser:
    """Scales signals to zero mean and unit variance, so all slopes are regularised equally."""

    means: list[float]
    scales: list[float]

    @classmethod
    def of(cls, df: DataFrame) -> "_Standardiser | None":
        """Fit a standardiser on `df`, or return None if it is empty."""
        stat_aggs = (array(*map(agg_func, SIGNALS)) for agg_func in (avg, stddev_pop))
        means, stddevs = df.agg(*stat_aggs).first()
        if None in means:
            return None
        # A signal that is constant up to floating-point error gets scale 0, and so a zero slope.
        return cls(
            means,
            [1 / s if s > 1e-12 * abs(m) else 0.0 for m, s in zip(means, stddevs)],
        )

    def signals(self) -> list[Column]:
        """Return the standardised signal columns."""
        return [
            (col(name) - m) * s for name, m, s in zip(SIGNALS, self.means, self.scales)
        ]

    def in_raw_units(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert each row of coefficients from the standardised scale to the original scale."""
        slopes = coefficients[:, 1:] * self.scales
        return np.column_stack(
            [coefficients[:, 0] - slopes @ np.array(self.means), slopes]
        )


def _build_normal_equations(
    training: DataFrame, standardiser: _Standardiser
) -> DataFrame:
    """Compute each city's augmented matrix [X'X | X'y], flattened into the `sums` column."""
    terms = (lit(1.0), *standardiser.signals(), col(ROI))
    terms_df = training.select(
        "city", *(term.alias(f"t{i}") for i, term in enumerate(terms))
    )
    index_pairs = itertools.product(range(_NUM_TERMS), range(_NUM_TERMS + 1))
    # Symmetric entries use identical expressions, so Spark aggregates them only once.
    sums_sql = ", ".join(f"sum(t{min(pair)} * t{max(pair)})" for pair in index_pairs)
    return terms_df.groupBy("city").agg(expr(f"array({sums_sql}) AS sums"))


def _fit_pooled_model(city_equations: DataFrame) -> np.ndarray:
    totals = city_equations.selectExpr(
        *(f"sum(sums[{i}])" for i in range(_NUM_TERMS * (_NUM_TERMS + 1)))
    ).first()
    equations = np.reshape(totals, (_NUM_TERMS, _NUM_TERMS + 1))
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]


def fit(training: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Fit the coefficient table, weighting the pooled prior as `prior_strength` rows per city."""
    spark = training.sparkSession
    standardiser = _Standardiser.of(training)
    if standardiser is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    city_equations = stage(_build_normal_equations(training, standardiser))
    pooled_coefficients = _fit_pooled_model(city_equations)

    @pandas_udf("array<double>")
    def fit_city_models(sums: pd.Series) -> pd.Series:
        equations = np.stack(sums).reshape(-1, _NUM_TERMS, _NUM_TERMS + 1)
        lhs = equations[:, :, :-1] + prior_strength * np.eye(_NUM_TERMS)
        rhs = equations[:, :, -1:] + prior_strength * pooled_coefficients[:, None]
        return pd.Series(
            list(standardiser.in_raw_units(np.linalg.solve(lhs, rhs)[:, :, 0]))
        )

    pooled_row = spark.range(0, 1, 1, 1).select(
        lit(None).cast("string"),
        lit(standardiser.in_raw_units(pooled_coefficients[None])[0].tolist()),
    )
    return city_equations.select(
        "city", fit_city_models("sums").alias("coefficients")
    ).union(pooled_row)


def read_model(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored model."""
    return spark.read.schema(MODEL_SCHEMA).parquet(location)


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_roi` to rows with a city and the six signals; null if the model is empty."""
    pooled_model = SingleRow(
        model.where(isnull("city")).selectExpr("coefficients AS overall")
    )
    city_models = Lookup(model.where(isnotnull("city")), ["city"])
    terms_sql = " + ".join(f"chosen[{i}] * {name}" for i, name in enumerate(SIGNALS, 1))
    prediction = coalesce(
        finite_or_null(expr(f"chosen[0] + {terms_sql}")), col("chosen")[0]
    )
    return (
        pooled_model.attach(city_models.attach(df, "left"))
        .withColumn("chosen", coalesce("coefficients", "overall"))
        .select(*df.columns, prediction.alias("predicted_roi"))
    )


def root_mean_squared_error(predictions: DataFrame) -> float | None:
    """Return the RMSE of `predicted_roi` against the observed returns."""
    return predictions.agg(sqrt(avg((col("predicted_roi") - col(ROI)) ** 2))).first()[0]
