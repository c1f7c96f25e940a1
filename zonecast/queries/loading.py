"""Load raw tables, CSV files and JSON documents as typed rows, and report rejected input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.extraction.records import DECLARATION_FIELDS, RATE_FIELDS
from zonecast.jobs.reporting import report_skipped, run_quarantine
from zonecast.jobs.workspaces import report_superseded_files
from zonecast.queries.data_folder import DataFolder
from zonecast.sources import configs, csv_files
from zonecast.sources.datasets import HISTORY, MARKET
from zonecast.sources.weights import parse_weights


def market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid market rows with typed columns.

    Rows missing the zone or any of the six metrics required for scoring are dropped. A missing city
    is set to 'default'. Duplicates are kept, and names are not normalised.
    """
    card_cols = (
        "property_title",
        "property_status",
        "area_sqft",
        "price_current",
        "portal",
    )
    market_df = DataFolder(spark, data_dir).market_with_cards()
    return market_df.select("row_id", "scraped_at", *RATE_FIELDS, *card_cols)


def municipal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid declarations with typed columns.

    Zone, coordinates and impact are required. Dates may be ISO or day-first. An unparsable date
    becomes null and the row is kept.
    """
    municipal_df = DataFolder(spark, data_dir).municipal()
    return municipal_df.select(
        "declaration_id", "scraped_at", *DECLARATION_FIELDS, "source_url"
    )


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid historical ROI rows with typed columns.

    This is the training data for tuning. Zone, all six signals and observed return are required.
    """
    history_df = DataFolder(spark, data_dir).history()
    return history_df.select("history_id", "as_of", "city", "zone", *HISTORY.numbers)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the three loaders, with the columns that failed validation.

    Missing values (a source problem) are reported separately from unparsable values (a format
    problem). The records are also quarantined with their raw values so they can be repaired.
    """
    return run_quarantine(spark, DataFolder(spark, data_dir).trial_locations()).drop(
        "raw_cells"
    )


def weights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid entries of every saved weights version, normalised to sum to 1.

    The files are maintained manually, so an invalid entry is skipped without affecting the others.
    """
    return parse_weights(
        DataFolder(spark, data_dir).table("weight_files"), ["version_id"]
    )


def config_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workspace's configured sources, with their kind, position and default city.

    This list drives fetching and ingestion. Configs that are not JSON objects are reported.
    """
    data = DataFolder(spark, data_dir)
    configs_df = data.table("source_configs")
    report_skipped(
        configs.find_invalid_configs(configs_df),
        data.trial_locations(),
        "invalid_configs",
    )
    return configs.list_sources(configs_df)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header against its dataset's required columns and list any missing ones.

    This lets workspace owners fix a file before it causes problems in a job.
    """
    validation_df = csv_files.check_headers(
        DataFolder(spark, data_dir).table("csv_files")
    )
    return validation_df.select(
        "file_id", "dataset", "accepted", "missing_columns", "has_city", "data_rows"
    )


def csv_market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from all market CSV files into one typed table.

    Each file is parsed using its own header, so column order does not matter. Files missing
    required columns are reported.
    """
    data = DataFolder(spark, data_dir)
    market_files_df = data.table("csv_files").filter(col("dataset") == MARKET.name)
    rejected_df = csv_files.find_rejected_files(market_files_df)
    report_skipped(rejected_df, data.trial_locations(), "rejected_market_files")
    records_df = csv_files.read_records(market_files_df, MARKET)
    return records_df.select("file_id", "record_no", "workspace_id", *RATE_FIELDS)


def csv_input_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each workspace's two scoring input files and report whether scoring can run.

    Municipal and market files are selected independently, preferring ingested files over samples.
    If a folder has several files, the first is used and the rest are reported.
    """
    data = DataFolder(spark, data_dir)
    files_df = data.table("csv_files")
    report_superseded_files(
        csv_files.filter_candidate_inputs(files_df),
        data.trial_locations(),
        "unused_input_files",
    )
    return csv_files.choose_inputs(files_df).drop("problem")
