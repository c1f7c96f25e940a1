"""Statistics on asking prices per square foot and zone activity. A price of 0 means missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    percentile_approx,
    try_divide,
    unix_date,
)

from zonecast.functions.numbers import month_index, month_start
from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.running import compute_medians, with_medians
from zonecast.plans.staging import stage

PRICE_COLUMN = "price_psf_current"


def filter_priced(market: DataFrame) -> DataFrame:
    """Return the market rows with a positive price."""
    return market.filter(col(PRICE_COLUMN) > 0)


def compute_observed_velocity(market: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each zone's monthly median price."""
    keys = [*ZONE_KEYS, "month_start"]
    prices = filter_priced(market).withColumn("month_start", month_start("scraped_at"))
    monthly_medians = compute_medians(
        stage(prices.select(*keys, PRICE_COLUMN)), keys, PRICE_COLUMN
    )
    prior_year_window = (
        Window.partitionBy(*ZONE_KEYS)
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    return monthly_medians.withColumn(
        "earlier", F.max("median").over(prior_year_window)
    ).selectExpr(
        *keys,
        "row_count",
        "median AS median_psf",
        "earlier AS median_psf_12m_ago",
        "(median - earlier) / earlier AS observed_velocity",
    )


def find_price_outliers(
    market: DataFrame, min_rows: int = 10, mad_threshold: float = 6
) -> DataFrame:
    """Find rows more than `mad_threshold` median absolute deviations from the zone median price."""
    prices = stage(filter_priced(market).select("row_id", *ZONE_KEYS, PRICE_COLUMN))
    deviation = F.abs(col(PRICE_COLUMN) - col("median_psf"))
    with_stats = with_medians(
        prices,
        ZONE_KEYS,
        {"median_psf": col(PRICE_COLUMN), "median_deviation": deviation},
    )
    is_outlier = (col("row_count") >= min_rows) & (
        deviation > mad_threshold * col("median_deviation")
    )
    return with_stats.filter(is_outlier).select(
        *prices.columns, "median_psf", "median_deviation"
    )


def compute_announcement_response(
    market: DataFrame, municipal: DataFrame, window_days: int = 180
) -> DataFrame:
    """Compute each zone's mean price over `window_days` before and after each announcement date.

    Prices and announcements are pre-aggregated to one row per zone and day, so the cost per zone
    is bounded by the number of days rather than by its rows times its announcements.
    """
    prices = filter_priced(market).select(
        *ZONE_KEYS, col("scraped_at").cast("date").alias("day"), PRICE_COLUMN
    )
    announcements = municipal.dropna(subset="announced_date").selectExpr(
        *ZONE_KEYS, "announced_date AS day", "infra_impact_score"
    )
    daily_totals = (
        prices.unionByName(announcements, allowMissingColumns=True)
        .groupBy(*ZONE_KEYS, "day")
        .agg(
            count(PRICE_COLUMN).alias("rows"),
            F.sum(PRICE_COLUMN).alias("price_sum"),
            F.max("infra_impact_score").alias("max_impact"),
        )
        .withColumn("day_no", unix_date("day"))
    )
    window = Window.partitionBy(*ZONE_KEYS).orderBy("day_no")
    frames = {
        "before": window.rangeBetween(-window_days, -1),
        "after": window.rangeBetween(1, window_days),
    }
    window_totals = {
        f"{name}_{period}": F.sum(name).over(frame)
        for period, frame in frames.items()
        for name in ("rows", "price_sum")
    }
    return (
        daily_totals.withColumns(window_totals)
        .filter(isnotnull("max_impact"))
        .selectExpr(
            *ZONE_KEYS,
            "day AS announced_date",
            "max_impact",
            *(f"coalesce(rows_{period}, 0) AS rows_{period}" for period in frames),
            *(
                f"try_divide(price_sum_{period}, rows_{period}) AS psf_{period}"
                for period in frames
            ),
        )
        .withColumn("price_ratio", try_divide("psf_after", "psf_before"))
    )


def estimate_price_quantiles(market: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each city's monthly p10, p50 and p90 prices using a mergeable sketch."""
    quantiles = percentile_approx(PRICE_COLUMN, [0.1, 0.5, 0.9], round(1 / rank_error))
    return (
        filter_priced(market)
        .groupBy("city", month_start("scraped_at").alias("month_start"))
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "city", "month_start", "row_count", "q[0] p10", "q[1] p50", "q[2] p90"
        )
    )


def find_heavy_hitter_zones(
    market: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find zones that account for at least `1 / share_denominator` of all market rows.

    Counts are partially aggregated before the shuffle, so an exact result needs only one pass and
    no sketch.
    """
    counts = market.groupBy(*ZONE_KEYS).agg(count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        col("estimated_rows") * share_denominator >= col("total_rows")
    )
