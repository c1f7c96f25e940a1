"""Queries for zone positions, neighbours, name matching and announced public works."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import declarations, neighbours, positions, reports, spelling
from zonecast.operators.scoring import score_market
from zonecast.queries.data_folder import DataFolder


def zone_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a position for each zone that is robust to placeholder and outlier coordinates.

    Uses the median of the non-placeholder coordinates, since a single placeholder can badly skew a
    mean. All neighbour queries use this position.
    """
    return positions.zone_positions(DataFolder(spark, data_dir).municipal())


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declarations whose latitude and longitude appear to be swapped.

    They are over 25 km from their zone as given but within 25 km once swapped, so they can be
    corrected with confidence.
    """
    return positions.swapped_coordinates(DataFolder(spark, data_dir).municipal())


def nearby_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the public works declared within 2 km of each zone.

    A metro station benefits nearby areas regardless of the zone it was filed under. `foreign_rows`
    counts the declarations not included in the zone's own municipal lead.
    """
    return neighbours.nearby_declarations(DataFolder(spark, data_dir).municipal())


def lead_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each zone's municipal lead across its neighbours within 2 km.

    The zone's own lead and its neighbours' smoothed lead are weighted equally, so the effect of
    public works decays with each hop.
    """
    return neighbours.lead_spillover(DataFolder(spark, data_dir).municipal())


def hotspot_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group High-Growth zones into corridors: connected components of neighbours within 2 km.

    A cluster of adjacent hotspots is stronger evidence than an isolated one. Each corridor is named
    after its highest-scoring zone.
    """
    data = DataFolder(spark, data_dir)
    return neighbours.hotspot_corridors(
        reports.zone_scores(data.scores()), data.municipal()
    )


def zone_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled market zone to the most likely declared zone.

    Scoring joins on exact names, so a row with a typo misses its zone's lead. A match has the same
    digits and differs by at most one character, ignoring case, spaces and hyphens.
    """
    data = DataFolder(spark, data_dir)
    return spelling.zone_spelling_matches(data.market(), data.municipal())


def respelled_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `zone_scores` with every correction from `zone_spelling_matches` applied.

    Misspelled variants are merged into the matched zone and use its lead instead of the city mean.
    """
    data = DataFolder(spark, data_dir)
    municipal_df = data.municipal()
    corrected_market_df = spelling.correct_zone_spellings(data.market(), municipal_df)
    return reports.zone_scores(
        score_market(corrected_market_df, municipal_df, data.weights())
    )


def declaration_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public works announcements whose stated impact changed between scrapes.

    The municipal lead averages over all scrapes, so it lags when a project is scaled up or
    down.
    """
    return declarations.find_revised_announcements(
        DataFolder(spark, data_dir).municipal()
    )


def recent_zone_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean impact of each zone's announcements in the last year with earlier ones.

    The municipal lead ignores dates, so it cannot distinguish zones with recent announcements from
    zones with only old ones.
    """
    return declarations.compute_recent_lead(DataFolder(spark, data_dir).municipal())
