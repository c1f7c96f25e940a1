"""Score, tune or refresh all workspaces in one job, processing each independently."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, isnull, lit, when

from zonecast.extraction import audits, ingest
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.jobs.locations import Locations
from zonecast.jobs.reporting import report_skipped
from zonecast.operators.scoring import score_market, with_projections
from zonecast.operators.tuning import tune_weights
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources import csv_files
from zonecast.sources.configs import read_configs
from zonecast.sources.datasets import (
    HISTORY,
    MARKET,
    MUNICIPAL,
    Dataset,
    load_valid_rows,
)
from zonecast.sources.keyed_folders import PartitionWriter
from zonecast.sources.scores import SCORE_COLUMNS, write_scores
from zonecast.sources.tables import read_landed, read_landed_or_empty, replace_table
from zonecast.sources.weights import serialize_weights

WORKSPACE = "workspace_id"

# A workspace may have a single portal, whose price changes differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-12


def parse_selected_files(
    all_files: DataFrame, file_ids: Lookup, dataset: Dataset
) -> DataFrame:
    """Return the records of the files with the given IDs, parsed in the tasks that read them."""
    return file_ids.pick(csv_files.read_records(file_ids.sift(all_files), dataset))


def report_superseded_files(
    candidates: DataFrame, locations: Locations, name: str
) -> DataFrame:
    """Report files superseded by a lower file ID for the same workspace, folder and dataset."""
    group_keys = (WORKSPACE, "folder", "dataset")
    file_ids = candidates.select("file_id", *group_keys)
    group_stats = file_ids.groupBy(*group_keys).agg(
        expr("min(file_id) AS chosen_file_id"), expr("count(*) n")
    )
    duplicates = Lookup(group_stats.filter("n > 1"), group_keys, frequency="n").attach(
        file_ids
    )
    superseded = duplicates.filter("file_id > chosen_file_id").select(
        *file_ids.columns, "chosen_file_id"
    )
    return report_skipped(superseded, locations, name)


def run_workspace_scoring(spark: SparkSession, locations: Locations) -> DataFrame:
    """Publish one ranking per workspace using the default weights, and return all scored rows.

    A workspace with a missing or invalid file is reported without blocking the others.
    """
    all_files = read_landed(spark, locations.csv_files, "csv_files")
    selections = stage(csv_files.choose_inputs(all_files))
    not_ready = selections.filter("NOT ready").select(WORKSPACE, "problem")
    file_id = explode(array("municipal_file_id", "market_file_id")).alias("file_id")
    selected_ids = Lookup(selections.filter("ready").select(file_id), ["file_id"])
    market, municipal, *_ = run_concurrently(
        spark,
        lambda: stage(parse_selected_files(all_files, selected_ids, MARKET)),
        lambda: stage(parse_selected_files(all_files, selected_ids, MUNICIPAL)),
        lambda: report_skipped(not_ready, locations, "workspaces_not_ready"),
        lambda: report_superseded_files(
            csv_files.filter_candidate_inputs(all_files),
            locations,
            "unused_input_files",
        ),
    )
    scores = with_projections(score_market(market, municipal, scope=[WORKSPACE]))
    scores = stage(scores.select(WORKSPACE, "record_no", *SCORE_COLUMNS))
    write_scores(scores, locations.workspace_scores, folders_by=WORKSPACE)
    return scores


def _read_history_files(spark: SparkSession, locations: Locations) -> DataFrame:
    all_files = read_landed_or_empty(spark, locations.csv_files, "csv_files")
    return all_files.filter(
        (col("folder") == "historical") & (col("dataset") == HISTORY.name)
    )


def _select_history_files(history_files: DataFrame, locations: Locations) -> DataFrame:
    """Return each workspace's lowest accepted `file_id`, or null, and report all other files."""
    checked = stage(
        csv_files.check_headers(history_files).drop("csv_text", "data_rows")
    )
    min_accepted_id = F.min(when(col("accepted"), col("file_id"))).alias("file_id")
    rejected = checked.filter("NOT accepted").drop("accepted", "has_city")
    selections, *_ = run_concurrently(
        history_files.sparkSession,
        lambda: stage(checked.groupBy(WORKSPACE).agg(min_accepted_id)),
        lambda: report_skipped(rejected, locations, "rejected_history_files"),
        lambda: report_superseded_files(
            checked.filter("accepted"), locations, "unused_history_files"
        ),
    )
    return selections


def _tune_workspace_weights(
    history_files: DataFrame, selections: DataFrame
) -> DataFrame:
    selections = selections.filter("file_id IS NOT NULL")
    selected_ids = Lookup(selections.select("file_id"), ["file_id"])
    history = stage(parse_selected_files(history_files, selected_ids, HISTORY))
    return stage(tune_weights(history, scopes=selections.select(WORKSPACE)))


def run_workspace_tuning(spark: SparkSession, locations: Locations) -> DataFrame:
    """Tune each workspace on its history file, save the weights as JSON, and return them.

    If a workspace has multiple accepted files, the one with the lowest ID is used.
    """
    history_files = _read_history_files(spark, locations)
    weights = _tune_workspace_weights(
        history_files, _select_history_files(history_files, locations)
    )
    replace_table(serialize_weights(weights, [WORKSPACE]), locations.workspace_weights)
    return weights


def _publish_rankings(
    scores: DataFrame, refreshed: DataFrame, locations: Locations
) -> None:
    """Overwrite the refreshed workspaces' rankings, even with empty ones, and report row counts."""
    output_dir = f"{locations.workspace_refresh}/scores"
    write_scores(scores, output_dir, folders_by=WORKSPACE, keep_other_folders=True)
    row_counts = scores.groupBy(WORKSPACE).agg(count("*").alias("scored_rows"))
    row_counts = (
        refreshed.select(WORKSPACE).join(row_counts, WORKSPACE, "left").fillna(0)
    )
    row_counts = replace_table(row_counts, f"{locations.reports}/workspace_scored_rows")
    headers = row_counts.filter("scored_rows = 0").select(
        WORKSPACE, lit(",".join(SCORE_COLUMNS))
    )
    PartitionWriter(output_dir, WORKSPACE).text(headers, extension="csv")


def run_workspace_refresh(
    spark: SparkSession, locations: Locations, portals: Portals = PORTALS
) -> DataFrame:
    """Ingest, tune and score each workspace independently, and return all newly scored rows.

    A workspace without history files uses the default weights. One with no municipal or no market
    rows, or whose history files are all rejected, is reported and keeps its weights and ranking.
    """
    configs = read_configs(spark, locations.source_configs)
    sources, municipal, market = ingest.extract_tables(
        configs,
        read_landed_or_empty(spark, locations.portal_pages, "portal_pages"),
        read_landed_or_empty(spark, locations.notice_pages, "notice_pages"),
        portals,
    )
    history_files = _read_history_files(spark, locations)
    output_dir = locations.workspace_refresh
    municipal, market, selections = run_concurrently(
        spark,
        partial(stage, municipal),
        partial(stage, market),
        lambda: _select_history_files(history_files, locations).withColumn(
            "has_history", lit(True)
        ),
    )
    statuses = audits.workspace_status(
        configs, ingest.ExtractedTables(sources, municipal, market)
    )
    reason = when(col("state") != "ok", col("state"))
    reason = reason.when(col("has_history") & isnull("file_id"), "history_rejected")
    outcomes = stage(
        statuses.join(selections, WORKSPACE, "left").withColumn("reason", reason)
    )
    failed = outcomes.filter("reason IS NOT NULL")
    refreshed = outcomes.filter("reason IS NULL")

    def write_ingested(df: DataFrame, dataset: Dataset) -> None:
        succeeded = df.join(outcomes.filter("state = 'ok'"), WORKSPACE, "left_semi")
        sort_cols = [name for name in ingest.RECORD_KEYS if name != WORKSPACE]
        PartitionWriter(f"{output_dir}/{dataset.name}", WORKSPACE, sort_cols).parquet(
            succeeded
        )

    weights, *_ = run_concurrently(
        spark,
        lambda: _tune_workspace_weights(history_files, refreshed),
        lambda: write_ingested(municipal, MUNICIPAL),
        lambda: write_ingested(market, MARKET),
        lambda: report_skipped(
            failed.select(WORKSPACE, "reason"), locations, "failed_workspaces"
        ),
    )
    listings = load_valid_rows(market.join(refreshed, WORKSPACE, "left_semi"), MARKET)
    declarations = load_valid_rows(municipal, MUNICIPAL)
    scored = with_projections(
        score_market(listings, declarations, weights, [WORKSPACE], _ROUNDING_TOLERANCE)
    )
    scores = stage(scored.select(*ingest.RECORD_KEYS, *SCORE_COLUMNS))
    weights_json = serialize_weights(weights, [WORKSPACE])
    run_concurrently(
        spark,
        lambda: PartitionWriter(f"{output_dir}/weights", WORKSPACE).text(weights_json),
        lambda: _publish_rankings(scores, refreshed, locations),
    )
    return scores
