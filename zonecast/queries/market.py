"""Price and listing analytics across crawls."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import listings, prices, reports
from zonecast.queries.data_folder import DataFolder


def announcement_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a zone's asking prices in the 180 days before and after each announcement.

    This tests the score's assumption that public works are a leading indicator of prices. Returns
    one row per zone and announcement date.
    """
    data = DataFolder(spark, data_dir)
    return prices.compute_announcement_response(data.market(), data.municipal())


def observed_price_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year change in median price per zone and month.

    Listing cards have no past price, so their velocity is a fixed estimate. This query measures the
    actual velocity from earlier crawls.
    """
    return prices.compute_observed_velocity(DataFolder(spark, data_dir).market())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market rows whose price per square foot is an outlier for their zone.

    An outlier is more than six median absolute deviations from the median, in a zone with at least
    ten prices. Most are unit errors.
    """
    return prices.find_price_outliers(DataFolder(spark, data_dir).market())


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listing's time on market and price changes.

    A long time on market and repeated price cuts indicate weak demand that one crawl cannot show.
    """
    return listings.build_price_history(DataFolder(spark, data_dir).market_with_cards())


def cross_portal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties listed on both portals, which scoring double-counts.

    Two listings match if they share a zone, area and month and their prices are within 3%. Each
    portal A observation is paired with its closest match.
    """
    return listings.cross_portal_matches(
        DataFolder(spark, data_dir).market_with_cards()
    )


def undervalued_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's ten most undervalued listings in High-Growth zones.

    This turns the zone ranking into a shortlist of listings, ordered by the ratio of rental yield
    to latest observed price.
    """
    data = DataFolder(spark, data_dir)
    zone_scores_df = reports.zone_scores(data.scores())
    shortlist_df = listings.find_undervalued_listings(
        data.market_with_cards(), zone_scores_df
    )
    detail_cols = (
        "property_title",
        "price_current",
        "undervaluation_raw",
        "zone_score",
    )
    return shortlist_df.select("city", "place", "row_id", "zone", *detail_cols)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price per square foot by city and month.

    The 10th, 50th and 90th percentiles give a price range that is robust to outliers. Each has a
    rank error of at most 0.1% of the rows.
    """
    return prices.estimate_price_quantiles(DataFolder(spark, data_dir).market())


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct listing count, by month and overall.

    Row counts overstate supply because most listings reappear in every crawl.
    """
    return listings.estimate_distinct_listings(
        DataFolder(spark, data_dir).market_with_cards()
    )


def approx_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter zones, which each account for at least 0.1% of the market rows.

    These zones dominate the row-level rankings and skew the map centre.
    """
    return prices.find_heavy_hitter_zones(DataFolder(spark, data_dir).market())
