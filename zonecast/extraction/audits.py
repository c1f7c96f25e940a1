"""Data quality reports that surface silent data loss during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from zonecast.extraction import ingest, notices, records
from zonecast.extraction.pages import FETCH_ORDER, is_usable
from zonecast.extraction.table_rows import TABLE_DEFAULT_COORDINATES
from zonecast.functions.numbers import month_start
from zonecast.sources.configs import NOTICE_KIND, SOURCE_KEYS, is_valid_config


def source_coverage(
    sources: DataFrame, pages: DataFrame, notice_pages: DataFrame
) -> DataFrame:
    """Label each configured or landed source as 'ok', 'failing', 'never_fetched' or 'unlisted'."""
    fetches = pages.select(*SOURCE_KEYS, *FETCH_ORDER, is_usable().alias("good"))
    notice_fetches = (
        notice_pages.groupBy(*notices.NOTICE_KEYS)
        .agg(bool_or(notices.has_text()).alias("good"))
        .withColumn("source_kind", lit(NOTICE_KIND))
    )
    fetch_stats = (
        fetches.unionByName(notice_fetches, allowMissingColumns=True)
        .groupBy(*SOURCE_KEYS)
        .agg(
            count("*").alias("landings"),
            F.max(when(col("good"), col("fetched_at"))).alias("last_good_at"),
            max_by("good", struct(*FETCH_ORDER)).alias("newest_is_good"),
        )
    )
    configured = sources.groupBy(*SOURCE_KEYS).agg(
        count_distinct("workspace_id").alias("workspaces")
    )
    state = (
        when(isnull("workspaces"), "unlisted")
        .when(isnull("landings"), "never_fetched")
        .when(col("newest_is_good"), "ok")
        .otherwise("failing")
    )
    return (
        configured.join(fetch_stats, list(SOURCE_KEYS), "full")
        .select(
            *SOURCE_KEYS, "workspaces", "landings", "last_good_at", state.alias("state")
        )
        .fillna(0, ["workspaces", "landings"])
    )


def extraction_yield(pages: DataFrame) -> DataFrame:
    """Count fetches and extracted records per source kind and month.

    A page layout change shows up as fetches with no records, or as records that fell back to the
    default coordinates or to a price of 0.
    """
    keys = ("source_kind", month_start("fetched_at").alias("month_start"))
    lat, lon = TABLE_DEFAULT_COORDINATES
    declarations = records.declaration_records(pages).select(
        *keys,
        "record_no",
        ((col("lat") == lat) & (col("lon") == lon)).alias("fell_back")
    )
    market_rows = records.market_records(pages).select(
        *keys, "record_no", (col("price_psf_current") == 0).alias("fell_back")
    )
    fetches = pages.select(*keys, is_usable().alias("usable"))
    return (
        fetches.unionByName(declarations.union(market_rows), allowMissingColumns=True)
        .groupBy("source_kind", "month_start")
        .agg(
            count("usable").alias("fetches"),
            count_if("usable").alias("usable_fetches"),
            (count_if("usable") - count_if(col("record_no") == 1)).alias(
                "barren_fetches"
            ),
            count("record_no").alias("records"),
            count_if("fell_back").alias("fallback_records"),
        )
    )


def page_changes(pages: DataFrame) -> DataFrame:
    """Count each page's `versions` across usable fetches and report when the latest first appeared.

    Versions are identified by a hash of the HTML to avoid shuffling page content.
    """
    versions = (
        pages.filter(is_usable())
        .groupBy(*SOURCE_KEYS, sha2("html", 256))
        .agg(count("*").alias("fetches"), F.min("fetched_at").alias("first_fetched_at"))
    )
    return versions.groupBy(*SOURCE_KEYS).agg(
        F.sum("fetches").alias("usable_fetches"),
        count("*").alias("versions"),
        (1 - count("*") / F.sum("fetches")).alias("repeat_share"),
        F.max("first_fetched_at").alias("last_new_at"),
    )


def workspace_status(configs: DataFrame, tables: ingest.ExtractedTables) -> DataFrame:
    """Report each workspace's source and row counts, and whether its own data suffices for scoring.

    `state` is the first match among 'invalid_config', 'no_municipal', 'no_market' and 'ok'.
    """
    tables_by_metric = {
        "sources": tables.sources,
        "municipal_rows": tables.municipal,
        "market_rows": tables.market,
    }
    workspaces = configs.select("workspace_id", is_valid_config().alias("is_valid"))
    for metric, df in tables_by_metric.items():
        counts = df.groupBy("workspace_id").agg(count("*").alias(metric))
        workspaces = workspaces.join(counts, "workspace_id", "left")
    state = (
        when(~col("is_valid"), "invalid_config")
        .when(isnull("municipal_rows"), "no_municipal")
        .when(isnull("market_rows"), "no_market")
        .otherwise("ok")
    )
    return workspaces.select(
        "workspace_id", *tables_by_metric, state.alias("state")
    ).fillna(0)
