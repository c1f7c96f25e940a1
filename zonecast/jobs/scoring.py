"""The scoring job, its tuning step and the monthly refresh.

Every step fully overwrites its outputs and reads only landed tables or earlier outputs of the
same run, so an interrupted job can be recovered by rerunning it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, desc, lit

from zonecast.extraction.ingest import RECORD_KEYS
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.functions.formula import SCORE
from zonecast.jobs.ingestion import read_ingested, run_ingestion
from zonecast.jobs.locations import Locations
from zonecast.operators.features import ZONE_KEYS, aggregate_market_zones
from zonecast.operators.monthly import (
    MONTH_COLUMN,
    monthly_scores,
    aggregate_monthly_zone_scores,
)
from zonecast.operators.scoring import (
    compute_row_components,
    build_lead_with_weights,
    with_projections,
    with_score,
)
from zonecast.operators.tuning import GRID_STEP, MIN_HISTORY_ROWS, tune_weights
from zonecast.plans.ordered import sort_with_skew_handling
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources import files
from zonecast.sources.datasets import (
    HISTORY,
    MARKET,
    MUNICIPAL,
    Dataset,
    load_valid_rows,
)
from zonecast.sources.scores import SCORE_COLUMNS, write_scores
from zonecast.sources.tables import read_landed_or_empty, read_rows, replace_table
from zonecast.sources.weights import get_latest_weights, read_weights, save_weights

logger = logging.getLogger(__name__)


def _load_dataset(
    spark: SparkSession,
    dataset: Dataset,
    location: str,
    ingested_location: str | None = None,
) -> DataFrame:
    """Load valid rows from the ingested table if it exists, otherwise from `location`."""
    if (
        ingested_location
        and (df := read_ingested(spark, ingested_location)) is not None
    ):
        location = ingested_location
    elif files.exists(spark, location):
        df = read_rows(spark, location)
    else:
        searched_paths = " or ".join(filter(None, [ingested_location, location]))
        raise FileNotFoundError(f"No {dataset.name} data at {searched_paths}")
    logger.info("Reading the %s data from %s", dataset.name, location)
    return load_valid_rows(df, dataset)


def load_saved_weights(spark: SparkSession, locations: Locations) -> DataFrame:
    """Load the weights file, falling back to the latest manual version. The result may be empty."""
    if files.exists(spark, locations.weights):
        return read_weights(spark, locations.weights)
    return get_latest_weights(
        read_landed_or_empty(spark, locations.weight_versions, "weight_files")
    )


def run_tuning(
    spark: SparkSession,
    locations: Locations,
    step: float = GRID_STEP,
    min_rows: int = MIN_HISTORY_ROWS,
) -> DataFrame:
    """Tune the city weights on historical returns, save them for later runs and return them."""
    weights = stage(
        tune_weights(_load_dataset(spark, HISTORY, locations.history), step, min_rows)
    )
    save_weights(weights, locations.weights)
    return weights


def run_scoring(
    spark: SparkSession,
    locations: Locations,
    ingest: bool = False,
    tune: bool = False,
    min_span: float = 0.0,
    portals: Portals = PORTALS,
) -> DataFrame:
    """Compute scores and projections, publish the ranking, and return its rows with their input IDs.

    Each input is read from its ingested table, falling back to the sample. `ingest` refreshes the
    ingested tables first. `tune` retunes the weights if history is available. For `min_span`, see
    `score_market`. Also writes the `score_summary` of the scored rows.
    """
    if ingest:
        run_ingestion(spark, locations, portals)
    municipal = _load_dataset(
        spark, MUNICIPAL, locations.sample_municipal, locations.ingested_municipal
    )
    market = _load_dataset(
        spark, MARKET, locations.sample_market, locations.ingested_market
    )

    if tune and not files.exists(spark, locations.history):
        logger.warning("No history at %s; keeping the saved weights", locations.history)
        tune = False

    id_cols = [
        name for name in (MARKET.record_id, *RECORD_KEYS) if name in market.columns
    ]
    zones, weights = run_concurrently(
        spark,
        lambda: stage(aggregate_market_zones(market)),
        lambda: (
            run_tuning(spark, locations)
            if tune
            else stage(load_saved_weights(spark, locations))
        ),
    )
    profiles = build_lead_with_weights(municipal, weights).join(zones)
    scored = with_score(compute_row_components(market, profiles, min_span=min_span))
    # Materialise the scores once for reuse by the ranking, the summary and the caller.
    scores = stage(with_projections(scored).select(*id_cols, *SCORE_COLUMNS))
    run_concurrently(
        spark,
        lambda: write_scores(scores, locations.scores),
        lambda: replace_table(score_summary(scores), locations.score_summary),
    )
    return scores


def score_summary(scores: DataFrame) -> DataFrame:
    """Return the zone keys, score and tier of every row, in published ranking order."""
    summary = scores.select(*ZONE_KEYS, SCORE, "hotspot_tier")
    return sort_with_skew_handling(summary, ["city", desc(SCORE), "zone"])


def run_monthly_refresh(
    spark: SparkSession, locations: Locations, portals: Portals = PORTALS
) -> DataFrame:
    """Ingest, retune and rescore once. Intended to be scheduled on the first of each month.

    Never falls back to saved weights, so nothing is written without a usable history.
    """
    _load_dataset(spark, HISTORY, locations.history)
    scores = run_scoring(spark, locations, ingest=True, tune=True, portals=portals)
    logger.info("Refresh complete: %d rows scored", scores.count())
    return scores


def run_backfill(
    spark: SparkSession, locations: Locations, month: date | None = None
) -> DataFrame:
    """Backfill historical zone scores, partitioned by month, and return the full table.

    If `month` is given (as any date in it), only that partition is scored and overwritten.
    """
    market = _load_dataset(spark, MARKET, locations.sample_market)
    municipal = _load_dataset(spark, MUNICIPAL, locations.sample_municipal)
    versions = read_landed_or_empty(spark, locations.weight_versions, "weight_files")
    if month is None:
        scores = aggregate_monthly_zone_scores(
            monthly_scores(market, municipal, versions)
        )
        writer = scores.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN)
        output_path = locations.monthly_scores
    else:
        month_start = month.replace(day=1)
        before_month_end = col("scraped_at") < add_months(lit(month_start), 1)
        market_in_month = market.filter(
            before_month_end & (col("scraped_at") >= lit(month_start))
        )
        municipal_to_date = municipal.filter(before_month_end)
        scores = aggregate_monthly_zone_scores(
            monthly_scores(market_in_month, municipal_to_date, versions)
        )
        writer = scores.drop(MONTH_COLUMN).write
        output_path = f"{locations.monthly_scores}/{MONTH_COLUMN}={month_start}"
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        output_path
    )
    stored = spark.read.schema(scores.schema).parquet(locations.monthly_scores)
    return stored.select(*scores.columns)
