"""End-to-end job runs, from landed tables to stored outputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonecast.extraction.ingest import RECORD_KEYS
from zonecast.extraction.records import CARD_FIELDS, DECLARATION_FIELDS
from zonecast.jobs import dashboard, ingestion, scoring, workspaces
from zonecast.queries.data_folder import DataFolder
from zonecast.sources.datasets import MARKET, MUNICIPAL, load_market, load_municipal


def ingestion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all configured sources, and count sources and written rows per extractor.

    The five extractors build the municipal and market tables from each source's latest fetch. The
    result has one row per extractor, showing whether a source kind has stopped producing data. The
    run fails without writing anything if either table would be empty.
    """
    return ingestion.run_ingestion(spark, DataFolder(spark, data_dir).trial_locations())


def ingested_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into two CSV tables, then read them back and return the valid rows.

    CSV supports tools that can't read Parquet. Numbers and strings round-trip unchanged, so scoring
    these tables matches `ingest_and_score_run`. Columns missing from a dataset are null.
    """
    default_locations = DataFolder(spark, data_dir).trial_locations()
    municipal_path = f"{default_locations.ingested_municipal}.csv"
    market_path = f"{default_locations.ingested_market}.csv"
    csv_locations = replace(
        default_locations,
        ingested_municipal=municipal_path,
        ingested_market=market_path,
    )
    ingestion.run_ingestion(spark, csv_locations)
    municipal_df = load_municipal(ingestion.read_ingested(spark, municipal_path))
    market_df = load_market(ingestion.read_ingested(spark, market_path))
    combined_df = municipal_df.withColumn("dataset", lit(MUNICIPAL.name)).unionByName(
        market_df.withColumn("dataset", lit(MARKET.name)), allowMissingColumns=True
    )
    fields = (*DECLARATION_FIELDS, *MARKET.numbers)
    non_card_fields = (name for name in fields if name not in CARD_FIELDS)
    return combined_df.select(
        "dataset", *RECORD_KEYS, *non_card_fields, *CARD_FIELDS, "source_url"
    )


def score_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score, tier and projections of every market row using the saved weights.

    This is the product's main output: one row per valid market row whose city has any declaration,
    with its position, six signals, weights, growth velocity score, tier and four projections. The
    same rows are published as a sorted CSV ranking and as a condensed summary.
    """
    return scoring.run_scoring(spark, DataFolder(spark, data_dir).trial_locations())


def tune_city_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each city's three weights on observed returns and save them.

    Return drivers vary by city, so for each city with at least four history rows, a grid search
    picks the weights whose score correlates best with its returns. Other cities use 'default'.
    """
    return scoring.run_tuning(spark, DataFolder(spark, data_dir).trial_locations())


def tune_and_score_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save new weights, then score with them.

    Returns rows as in `score_run`. Historical and current rows are each scaled with their own
    bounds. Later runs without tuning reuse the saved weights.
    """
    return scoring.run_scoring(
        spark, DataFolder(spark, data_dir).trial_locations(), tune=True
    )


def ingest_and_score_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the configured sources' landed pages and score the records with the saved weights.

    Returns one row per ingested market record, keyed by workspace, source and index in the source.
    All workspaces share the municipal means and the scaling bounds.
    """
    return scoring.run_scoring(
        spark, DataFolder(spark, data_dir).trial_locations(), ingest=True
    )


def monthly_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, retune and rescore, overwriting all stored outputs.

    This is the job to schedule. It does not depend on earlier outputs, so an interrupted run can
    safely be rerun. Returns the rows of `ingest_and_score_run`, scored with the new weights.
    """
    return scoring.run_monthly_refresh(
        spark, DataFolder(spark, data_dir).trial_locations()
    )


def dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored scores and add a map marker to each row.

    Rows are ranked from 1 by descending score. Marker size and colour (green to red) scale with the
    score, so the front end only has to render them. Scoring runs first if no scores are stored. The
    map centre and the top five rows are written along with the ranking.
    """
    return dashboard.build_dashboard(
        spark, DataFolder(spark, data_dir).trial_locations()
    ).ranking


def dashboard_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored score with its signals, weights and projections, highest score first.

    This table explains each row's rank. Ranks match `dashboard_run`, and ties on zone and score are
    broken by the signal values.
    """
    return dashboard.build_dashboard(
        spark, DataFolder(spark, data_dir).trial_locations()
    ).detail


def workspace_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each workspace independently from its own CSV files.

    One job serves any number of deployments. Means and bounds are per workspace. A workspace with a
    missing or invalid file is reported and skipped. Returns one row per scored market record.
    """
    return workspaces.run_workspace_scoring(
        spark, DataFolder(spark, data_dir).trial_locations()
    )


def workspace_weight_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each workspace's weights independently from its own history file.

    Returns the rows of `tune_city_weights` per workspace, and writes one weights document for each.
    """
    return workspaces.run_workspace_tuning(
        spark, DataFolder(spark, data_dir).trial_locations()
    )


def workspace_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each workspace independently from its own sources and history file.

    Each gets its own ingested tables, weights and ranking. A failed workspace is reported with the
    reason, keeps its previous outputs and does not block the others. Returns one row per scored
    market record.
    """
    return workspaces.run_workspace_refresh(
        spark, DataFolder(spark, data_dir).trial_locations()
    )


def monthly_score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time zone scores for each past month.

    Each month's market rows are scored with the declarations scraped and weights saved as of month
    end. The resulting score history has no look-ahead bias and is written partitioned by month.
    """
    return scoring.run_backfill(spark, DataFolder(spark, data_dir).trial_locations())
