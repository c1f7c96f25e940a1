"""Track individual listings across crawls.

Portals provide no listing ids, so `LISTING_KEYS` is used as the natural key. Each market row with a
complete key and a price is one observation of a listing (see `sightings`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lag,
    least,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
)

from zonecast.functions.formula import HIGH_GROWTH
from zonecast.functions.numbers import month_index, month_start
from zonecast.operators.features import ZONE_KEYS, with_market_signals
from zonecast.plans.hot_keys import apply_with_hot_key_split
from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import top_n_per_key, latest_per_key
from zonecast.plans.running import (
    SLICE_COLUMN,
    Running,
    with_range_slices,
    with_running_aggregates,
)
from zonecast.plans.staging import stage

LISTING_KEYS = ("portal", *ZONE_KEYS, "property_title", "area_sqft")
OBSERVATION_ORDER = ("scraped_at", "row_id")


def sightings(market: DataFrame) -> DataFrame:
    """Return the market rows with non-null listing keys and a positive price."""
    return market.dropna(subset=list(LISTING_KEYS)).filter("price_current > 0")


def _init_runs(observations: DataFrame) -> DataFrame:
    """Initialise one run per row. A *run* is a partial aggregate of consecutive observations."""
    return observations.selectExpr(
        "*",
        "1L AS sightings",
        "1 AS months_seen",
        "scraped_at AS first_seen",
        "scraped_at AS last_seen",
        "price_current AS first_price",
        "price_current AS last_price",
        "0L AS price_cuts",
        "0L AS price_rises",
    )


def _merge_runs(
    runs: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive runs, counting price and month changes at run boundaries."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged = runs.select(
        "*",
        lag("last_price").over(window).alias("price_before"),
        lag(month_index("last_seen")).over(window).alias("month_before"),
        row_number().over(window).alias("run_no"),
    )
    same_month = month_index("first_seen") == col("month_before")
    return lagged.groupBy(*keys).agg(
        F.sum("sightings").alias("sightings"),
        (F.sum("months_seen") - count_if(same_month)).cast("int").alias("months_seen"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("first_price", "run_no").alias("first_price"),
        max_by("last_price", "run_no").alias("last_price"),
        expr("sum(price_cuts) + count_if(first_price < price_before) AS price_cuts"),
        expr("sum(price_rises) + count_if(first_price > price_before) AS price_rises"),
    )


def build_price_history(market: DataFrame) -> DataFrame:
    """Summarise each listing's observation period, first and last price, and price change counts.

    Hot listing keys are pre-aggregated per range slice to spread the work across tasks.
    """

    def aggregate_regular_keys(observations: DataFrame) -> DataFrame:
        return _merge_runs(_init_runs(observations), LISTING_KEYS, OBSERVATION_ORDER)

    def aggregate_hot_keys(observations: DataFrame) -> DataFrame:
        runs = _init_runs(
            with_range_slices(observations, LISTING_KEYS, OBSERVATION_ORDER)
        )
        return _merge_runs(
            _merge_runs(runs, [*LISTING_KEYS, SLICE_COLUMN], OBSERVATION_ORDER),
            LISTING_KEYS,
            [SLICE_COLUMN],
        )

    observations = stage(
        sightings(market).select(*LISTING_KEYS, *OBSERVATION_ORDER, "price_current")
    )
    return apply_with_hot_key_split(
        observations,
        LISTING_KEYS,
        ordinary=aggregate_regular_keys,
        hot=aggregate_hot_keys,
    )


def cross_portal_matches(market: DataFrame, tolerance_percent: float = 3) -> DataFrame:
    """Match each portal A observation to the nearest-priced portal B observation with the same
    zone, area and month, if it is within the tolerance. Ties go to the smaller `row_id`.

    With both portals sorted together by price, the nearest match is the last B row at or below the
    price or the first one at or above it, which avoids a pairwise join.
    """
    keys = [*ZONE_KEYS, "area_sqft", "month"]
    observations = sightings(market).withColumn("month", month_index("scraped_at"))
    projected = stage(
        observations.selectExpr(*keys, "price_current AS price", "row_id", "portal")
    )
    # The lower neighbour is selected with `max`, so invert ids to break ties on the smallest id.
    candidates = projected.selectExpr(
        "*",
        "if(portal = 'B', struct(price, ~row_id AS id), NULL) AS as_lower",
        "if(portal = 'B', struct(price, row_id AS id), NULL) AS as_upper",
    )
    neighbour_aggs = {
        "lower": Running(F.max, "as_lower"),
        "upper": Running(F.min, "as_upper", "from"),
    }
    with_neighbours = with_running_aggregates(
        candidates, keys, ["price", "row_id"], neighbour_aggs
    )

    def build_candidate(side: str, row_id_sql: str) -> Column:
        fields = (
            f"abs({side}.price - price) AS gap, {row_id_sql} AS row_id, {side}.price"
        )
        return when(isnotnull(side), expr(f"struct({fields})"))

    nearest = least(
        build_candidate("lower", "~lower.id"), build_candidate("upper", "upper.id")
    )
    return (
        with_neighbours.filter("portal = 'A'")
        .withColumn("nearest", nearest)
        .filter(100 * col("nearest.gap") <= tolerance_percent * col("price"))
        .selectExpr(
            "row_id AS a_row_id",
            "nearest.row_id AS b_row_id",
            *ZONE_KEYS,
            "price AS a_price",
            "nearest.price AS b_price",
        )
    )


def find_undervalued_listings(
    market: DataFrame, zone_scores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's top listings in High-Growth zones by latest yield-to-price ratio."""
    high_growth_zones = zone_scores.filter(col("zone_tier") == HIGH_GROWTH).select(
        *ZONE_KEYS, "zone_score"
    )
    observations = Lookup(high_growth_zones, ZONE_KEYS).attach(
        with_market_signals(sightings(market))
    )
    latest = latest_per_key(observations, LISTING_KEYS, OBSERVATION_ORDER)
    return top_n_per_key(
        latest, ["city"], [desc("undervaluation_raw"), "row_id"], top_n
    )


def estimate_distinct_listings(market: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Count observations and estimate distinct listings per city, by month and overall ('all').

    Monthly HyperLogLog sketches are merged for 'all'. The default size has about 1.2% error.
    """
    sketch = hll_sketch_agg(xxhash64(*LISTING_KEYS), lg_config_k)
    monthly_sketches = (
        sightings(market)
        .groupBy("city", month_start("scraped_at").alias("month"))
        .agg(count("*").alias("sightings"), sketch.alias("sketch"))
    )
    period_sketches = (
        monthly_sketches.withColumn(
            "period", expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("city", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the
    # estimate depend only on the set of listings.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return period_sketches.select(
        "city", "period", "sightings", estimate.alias("listings")
    )
