"""Landing table schemas and helpers for reading and writing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.sources import files
from zonecast.sources.csv_tables import CSV_DIALECT, read_csv

SCHEMAS = {
    "market_metrics": (
        "row_id bigint, scraped_at timestamp_ntz, city string, zone string, "
        "listing_density string, price_psf_current string, price_psf_12m_ago string, "
        "rental_yield string, rental_absorption string, search_volume string, "
        "property_title string, property_status string, transaction_type string, "
        "area_sqft string, price_current string, declaration_type string, source_url string"
    ),
    "municipal_declarations": (
        "declaration_id bigint, scraped_at timestamp_ntz, city string, zone string, lat string, "
        "lon string, declaration_type string, announced_date string, infra_impact_score string, "
        "source_url string"
    ),
    "historical_roi": (
        "history_id bigint, as_of date, city string, zone string, municipal_lead_raw string, "
        "listing_density string, rental_absorption string, search_volume string, "
        "pricing_velocity string, undervaluation_raw string, observed_roi_24m string"
    ),
    "portal_pages": (
        "fetch_id bigint, url string, source_kind string, fetched_at timestamp_ntz, "
        "http_status int, html string"
    ),
    "notice_files": "url string, fetched_at timestamp_ntz, http_status int, content binary",
    "notice_pages": "url string, fetched_at timestamp_ntz, page_no int, page_text string",
    "source_configs": "workspace_id bigint, config_json string",
    "csv_files": (
        "file_id bigint, workspace_id bigint, folder string, dataset string, csv_text string"
    ),
    "weight_files": "version_id bigint, saved_at timestamp_ntz, weights_json string",
}

# Partition keys for tables of whole documents, which cost far more to parse than to read.
DOCUMENT_TABLES = {
    "portal_pages": ("fetch_id",),
    "notice_files": ("url", "fetched_at"),
    "notice_pages": ("url", "fetched_at"),
    "csv_files": ("file_id",),
}
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a landing table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def repartition_if_small(
    rows: DataFrame, location: str, keys: Sequence[str]
) -> DataFrame:
    """Repartition across all cores if the table is too small to yield one split per core.

    Larger tables are returned unchanged to avoid a shuffle.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if files.size_in_bytes(spark, location) < parallelism * _MIN_SPLIT_BYTES:
        return rows.repartition(parallelism, *keys)
    return rows


def read_landed(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(location)
    if table_name in DOCUMENT_TABLES:
        return repartition_if_small(df, location, DOCUMENT_TABLES[table_name])
    return df


def read_landed_or_empty(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    """Read a landing table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, location):
        return read_landed(spark, location, table_name)
    return spark.createDataFrame([], SCHEMAS[table_name]).limit(0)


def append_landed(rows: DataFrame, location: str, table_name: str) -> None:
    """Conform rows to a landing table's schema and append them."""
    rows.to(StructType.fromDDL(SCHEMAS[table_name])).write.mode("append").parquet(
        location
    )


def _is_csv(location: str) -> bool:
    return location.rstrip("/").lower().endswith(".csv")


def read_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read a table without schema validation: `.csv` paths as strings, others as Parquet."""
    return (
        read_csv(spark, location) if _is_csv(location) else spark.read.parquet(location)
    )


def write_rows(rows: DataFrame, location: str) -> None:
    """Overwrite a table in the format `read_rows` expects and write a `_SUCCESS` marker."""
    writer = rows.write.mode("overwrite")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if _is_csv(location):
        writer.options(**CSV_DIALECT, lineSep="\n").csv(location)
    else:
        writer.parquet(location)


def replace_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
