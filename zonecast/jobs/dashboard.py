"""Build the tables for the hotspot dashboard. Rendering is left to the front end."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from zonecast.functions.formula import SCORE
from zonecast.jobs.locations import Locations
from zonecast.jobs.scoring import run_scoring
from zonecast.operators import reports
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources.scores import (
    PROJECTION_COLUMNS,
    SCORE_COLUMNS,
    read_scores,
    scores_exist,
)
from zonecast.sources.tables import replace_table

_DISPLAY_COLUMNS = (
    "city",
    "zone",
    "lat",
    "lon",
    SCORE,
    "hotspot_tier",
    *PROJECTION_COLUMNS,
)
# Rows with the same zone and score that also match on these columns are duplicates.
_TIEBREAKER_COLUMNS = (
    "listing_density",
    "rental_absorption",
    "search_volume",
    "undervaluation_raw",
    "pricing_velocity",
)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard tables: ranking with map markers, full detail, map centre and top-ranked rows."""

    ranking: DataFrame
    detail: DataFrame
    centre: DataFrame
    top: DataFrame


def build_dashboard(
    spark: SparkSession, locations: Locations, top: int = 5
) -> Dashboard:
    """Write and return the dashboard tables, running scoring first only if no scores exist."""
    if not scores_exist(spark, locations.scores):
        run_scoring(spark, locations)
    ranked = reports.ranking(
        stage(read_scores(spark, locations.scores)), _TIEBREAKER_COLUMNS
    )
    top_ranked = ranked.orderBy("place").limit(top)
    tables = {
        "ranking": reports.with_markers(ranked.select("place", *_DISPLAY_COLUMNS)),
        "detail": ranked.select("place", *SCORE_COLUMNS),
        "centre": ranked.agg(avg("lat").alias("lat"), avg("lon").alias("lon")),
        "top": top_ranked.select("place", "city", "zone", SCORE, "hotspot_tier"),
    }
    output_dir = locations.dashboard
    writers = (
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return Dashboard(*run_concurrently(spark, *writers))


def run_dashboard(spark: SparkSession, locations: Locations) -> DataFrame:
    """Write the four dashboard tables and return the top-ranked rows."""
    return build_dashboard(spark, locations).top
