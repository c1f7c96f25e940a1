"""Rankings, maps and summaries of scored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    median,
    rint,
    row_number,
    struct,
)

from zonecast.functions import formula
from zonecast.functions.formula import (
    EMERGING_CEILING,
    HIGH_GROWTH,
    HORIZON_MONTHS,
    SCORE,
)
from zonecast.functions.geo import mercator_tile
from zonecast.functions.numbers import sum_where
from zonecast.operators.features import ZONE_KEYS, MunicipalLead
from zonecast.operators.scoring import with_weights
from zonecast.plans.ordered import top_n_per_key, with_global_row_number
from zonecast.sources.datasets import MARKET, is_complete, parse_rows


def ranking(scores: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add a global rank, `place`, by descending score, then city, zone and `tie_breakers`."""
    return with_global_row_number(
        scores, [desc(SCORE), *ZONE_KEYS, *tie_breakers]
    ).drop("total")


def with_markers(scores: DataFrame) -> DataFrame:
    """Add map marker radius and colour. Markers grow and go from green to red as scores rise."""
    score_fraction = col(SCORE) / 100
    return scores.withColumns(
        {
            "radius": col(SCORE) * 65,
            "color_r": (255 * score_fraction).try_cast("int"),
            "color_g": (180 * (1 - score_fraction)).try_cast("int"),
            "color_b": lit(70),
        }
    )


def get_top_hotspots(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` rows by score, ranked in `place`. A zone may appear more than once."""
    order_by = [desc(SCORE), *ZONE_KEYS, "row_id"]
    top_rows = scores.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def map_centres(zone_profiles: DataFrame) -> DataFrame:
    """Compute the mean market row position, overall and per city, from zone profiles."""
    cities = zone_profiles.groupBy("city").agg(
        F.sum("row_count").alias("row_count"),
        expr("sum(lat * row_count) / sum(row_count) AS lat"),
        expr("sum(lon * row_count) / sum(row_count) AS lon"),
    )
    overall = cities.selectExpr(
        "'all' AS scope",
        "'' AS city",
        "coalesce(sum(row_count), 0) AS row_count",
        "sum(lat * row_count) / sum(row_count) AS lat",
        "sum(lon * row_count) / sum(row_count) AS lon",
    )
    return overall.unionByName(cities.withColumn("scope", lit("city")))


def zone_scores(scores: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each zone's mean score, rounded half away from zero to two decimals, and its tier."""
    # Whole hundredths sum exactly in floating point, so the mean doesn't depend on row order.
    mean_hundredths = F.round(avg(rint(col(SCORE) * 100)))
    zones = scores.groupBy(*scope, *ZONE_KEYS).agg(
        F.min("lat").alias("lat"),
        F.min("lon").alias("lon"),
        count("*").alias("row_count"),
        (mean_hundredths / 100).alias("zone_score"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
    )
    return zones.withColumn("zone_tier", formula.tier(col("zone_score")))


def get_top_zones_per_city(zone_scores: DataFrame, n: int = 5) -> DataFrame:
    """Return each city's top `n` zones by score, breaking ties by descending row count."""
    order_by = [desc("zone_score"), desc("row_count"), "zone"]
    return top_n_per_key(zone_scores, ["city"], order_by, n)


def find_rising_zones(
    zone_scores: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Find zones below High-Growth that are projected to reach it, with the earliest horizon."""
    score = col("zone_score")
    projections = (
        struct(
            lit(months).alias("horizon_months"),
            formula.project_score(score, months).alias("projection"),
        )
        for months in sorted(horizons)
    )
    above_threshold = F.filter(
        array(*projections), lambda x: x["projection"] > EMERGING_CEILING
    )
    return zone_scores.filter(score <= EMERGING_CEILING).select(
        *ZONE_KEYS, score, inline(F.slice(above_threshold, 1, 1))
    )


def compute_city_tier_shares(scores: DataFrame) -> DataFrame:
    """Compute the distribution of each city's rows across tiers."""
    tiers = scores.groupBy(
        "city", formula.tier_label("hotspot_tier").alias("tier")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("zone").alias("zone_count"),
        # The exact median keeps a count per distinct value. Scores have two decimals, so its
        # state is limited to a few thousand counts regardless of the number of rows.
        median(SCORE).alias("median_score"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("city"))
    return tiers.select(
        "city",
        "tier",
        "row_count",
        "zone_count",
        share.alias("row_share"),
        "median_score",
    )


def build_heat_map_tiles(
    scores: DataFrame, zoom_levels: Sequence[int] = (6, 9, 12)
) -> DataFrame:
    """Aggregate scores per Web Mercator tile. A zone's rows share a position, and thus a tile."""
    zones = (
        scores.filter("lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180")
        .groupBy(*ZONE_KEYS, "lat", "lon")
        .agg(
            count("*").alias("rows"),
            F.sum(SCORE).alias("score_sum"),
            F.max(SCORE).alias("score_max"),
            count_if(col("hotspot_tier") == HIGH_GROWTH).alias("high_growth"),
        )
        .withColumn("zoom", explode(lit(list(zoom_levels))))
    )
    tile_x, tile_y = mercator_tile(col("lat"), col("lon"), col("zoom"))
    return zones.groupBy("zoom", tile_x.alias("tile_x"), tile_y.alias("tile_y")).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("zone_count"),
        (F.sum("score_sum") / F.sum("rows")).alias("mean_score"),
        F.max("score_max").alias("max_score"),
        F.sum("high_growth").alias("high_growth_rows"),
    )


def compute_city_input_coverage(
    raw_market: DataFrame, municipal: DataFrame, weights: DataFrame | None
) -> DataFrame:
    """Report each city's incomplete, matched and unmatched row counts, and its weights' source."""
    zones = (
        parse_rows(raw_market, MARKET)
        .groupBy(*ZONE_KEYS)
        .agg(count("*").alias("raw"), count_if(is_complete(MARKET)).alias("usable"))
    )
    match_level = col("match_level")
    cities = (
        MunicipalLead.of(municipal)
        .join(zones, keep_unmatched=True)
        .groupBy("city")
        .agg(
            F.sum("raw").alias("raw_rows"),
            (F.sum("raw") - F.sum("usable")).alias("incomplete_rows"),
            sum_where(match_level == "zone", "usable").alias("zone_matched_rows"),
            sum_where(match_level == "city", "usable").alias("city_matched_rows"),
            sum_where(match_level.isNull(), "usable").alias("unmatched_rows"),
        )
    )
    return with_weights(cities, weights).select(*cities.columns, "weights_from")
