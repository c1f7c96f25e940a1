"""Features, scores and derived reports, all using the latest saved weights."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.formula import COMPONENTS, POINTS, SCORE, SIGNALS
from zonecast.operators import features, monthly, reports, scoring
from zonecast.operators.features import ZONE_KEYS
from zonecast.queries.data_folder import DataFolder


def municipal_lead_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean declared impact and position per zone and per city.

    A zone's mean impact is its municipal lead. Zones without declarations fall back to the city
    mean, which is averaged over declarations rather than zones.
    """
    return features.compute_lead_means(DataFolder(spark, data_dir).municipal())


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market row's six signals and position, using zone- or city-level declarations.

    These are the scoring inputs. `match_level` records which level was used. Rows in cities without
    declarations are dropped.
    """
    data = DataFolder(spark, data_dir)
    features_df = features.build_zone_features(data.market(), data.municipal())
    return features_df.select(
        "row_id", *ZONE_KEYS, "match_level", "lat", "lon", *SIGNALS
    )


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each score down into its three components and the points each contributes.

    The points sum to the unrounded score, so they explain the row's rank.
    """
    breakdown_df = scoring.explain_scores(DataFolder(spark, data_dir).scores())
    return breakdown_df.select("row_id", *ZONE_KEYS, *COMPONENTS, *POINTS)


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring rows.

    This is the dashboard's shortlist. A zone may appear more than once; use `city_top_zones` for
    distinct zones.
    """
    hotspots_df = reports.get_top_hotspots(DataFolder(spark, data_dir).scores())
    return hotspots_df.select("place", "row_id", *ZONE_KEYS, SCORE, "hotspot_tier")


def map_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map centre, overall and per city.

    A centre is the mean position of the scored rows, so it is skewed towards zones with more rows.
    """
    data = DataFolder(spark, data_dir)
    lead = features.MunicipalLead.of(data.municipal())
    return reports.map_centres(features.build_zone_profiles(data.market(), lead))


def zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row scores into one score and tier per zone.

    Investors choose zones rather than listings, so a zone's score is the mean of its row scores.
    The range shows their spread.
    """
    return reports.zone_scores(DataFolder(spark, data_dir).scores())


def city_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring zones per city.

    Ties are broken by descending market row count.
    """
    top_zones_df = reports.get_top_zones_per_city(zone_scores(spark, data_dir))
    return top_zones_df.select(
        "city", "place", "zone", "zone_score", "zone_tier", "row_count"
    )


def rising_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones projected to become High-Growth, and how soon.

    These are early opportunities: zones currently below the top tier that reach it at one of the
    four projection horizons.
    """
    return reports.find_rising_zones(zone_scores(spark, data_dir))


def city_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's row distribution across tiers, with the median score per tier.

    This distinguishes cities with a few hotspots from cities with widespread growth.
    """
    return reports.compute_city_tier_shares(DataFolder(spark, data_dir).scores())


def city_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the market rows per city that are dropped, matched to their zone or scored by fallback.

    Every raw row is counted exactly once, so the counts indicate how reliable a city's scores are.
    `weights_from` shows whether the city has its own weights.
    """
    data = DataFolder(spark, data_dir)
    raw_market_df = data.unchecked("market_metrics")
    return reports.compute_city_input_coverage(
        raw_market_df, data.municipal(), data.weights()
    )


def heat_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores into Web Mercator tiles at three zoom levels.

    A map can't render markers for millions of rows, but it can render the tiles in the viewport.
    """
    return reports.build_heat_map_tiles(DataFolder(spark, data_dir).scores())


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones in each month-over-month tier transition.

    This measures tier stability. A zone with no rows in the prior month transitions from 'Absent'.
    """
    scores_df = DataFolder(spark, data_dir).monthly_scores()
    return monthly.tier_transitions(monthly.aggregate_monthly_zone_scores(scores_df))


def zone_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each zone's mean score, broken down by component.

    This shows whether an increase was driven by new public works, demand or prices.
    """
    return monthly.compute_score_changes(DataFolder(spark, data_dir).monthly_scores())
