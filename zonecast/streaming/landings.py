"""Streaming jobs for the fetch log and notice pages. Each takes a raw stream and an output path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct, when

from zonecast.extraction import notices, records
from zonecast.extraction.pages import FETCH_ORDER, is_usable
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import latest_per_key
from zonecast.plans.staging import run_concurrently
from zonecast.sources.batch_tables import BatchTable, KeyedTable
from zonecast.sources.configs import SOURCE_KEYS
from zonecast.streaming.runner import StreamJob

_FAILURE_STREAK_COLUMN = "failures_since_good"


def page_ingestion(
    pages: DataFrame, location: str, portals: Portals = PORTALS
) -> StreamJob:
    """Append the market records extracted from every usable fetch."""
    market_df = records.with_default_city(records.market_records(pages, portals))
    table = BatchTable(pages.sparkSession, location, market_df.schema)
    return StreamJob(market_df, table, table.append)


def notice_records(notice_pages: DataFrame, location: str) -> StreamJob:
    """Upsert each URL's latest notice and its declaration, which is null if all pages are blank.

    Pages can arrive arbitrarily late, so the `pages` received so far are retained. They are stored
    in the table rather than the state store, and dropped once a newer notice supersedes them.
    """
    schema = (
        "url string, fetched_at timestamp_ntz, "
        "pages array<struct<page_no: int, page_text: string>>, "
        "declaration struct<city: string, zone: string, lat: double, lon: double, "
        "declaration_type: string, announced_date: string, infra_impact_score: double>"
    )
    table = KeyedTable(
        notice_pages.sparkSession, location, schema, ["url"], bucket_by=["url"]
    )

    def upsert_notices(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(only=batch_df).select(
            *notices.NOTICE_KEYS, inline("pages")
        )
        grouped_df = notices.group_pages_by_notice(batch_df.unionByName(existing_df))
        latest_df = notices.with_full_text(
            latest_per_key(grouped_df, ["url"], ["fetched_at"])
        )
        parsed_df = records.with_default_city(notices.with_declaration(latest_df))
        declaration = when(col("full_text") != "", struct(*records.DECLARATION_FIELDS))
        table.upsert(parsed_df.withColumn("declaration", declaration), batch_id)

    return StreamJob(notice_pages, table, upsert_notices)


def _update_health_totals(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge a micro-batch into the existing totals for its sources.

    `still_open` is the failure streak carried over from earlier batches. It is null when a
    late-arriving successful fetch splits that streak.
    """
    increments_df = batch_df.selectExpr(
        *SOURCE_KEYS,
        "1L AS fetches",
        "bigint(NOT ok) AS failures",
        "if(ok, at, NULL) AS last_good",
        "if(ok, NULL, at) AS last_failure",
    )
    previous_df = existing_df.withColumn(
        "before", struct("last_good", "last_failure", _FAILURE_STREAK_COLUMN)
    )
    totals_df = (
        increments_df.unionByName(previous_df, allowMissingColumns=True)
        .groupBy(*SOURCE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("fetches", "failures")),
            *(
                F.max(name).alias(name)
                for name in ("last_good", "last_failure", "before")
            ),
        )
    )
    carried_streak_sql = f"""CASE
        WHEN last_good <=> before.last_good THEN coalesce(before.{_FAILURE_STREAK_COLUMN}, 0)
        WHEN last_good < before.last_failure THEN NULL
        ELSE 0
    END"""
    return totals_df.withColumn("still_open", expr(carried_streak_sql)).drop("before")


def source_health(pages: DataFrame, location: str) -> StreamJob:
    """Maintain each source's `fetches`, `failures`, `last_good` fetch and `failures_since_good`.

    A late-arriving successful fetch can fall between any two failures, so counters are not enough.
    Failures are also logged to a separate table, which is read only for the affected sources.
    """
    spark = pages.sparkSession
    keys = list(SOURCE_KEYS)
    fetches_df = pages.select(
        *keys, struct(*FETCH_ORDER).alias("at"), is_usable().alias("ok")
    )
    failure_log = BatchTable(
        spark, f"{location}/failures", fetches_df.drop("ok").schema, keys
    )
    fetch_type = "struct<fetched_at: timestamp_ntz, fetch_id: bigint>"
    schema = (
        "source_kind string, url string, fetches bigint, failures bigint, "
        f"last_good {fetch_type}, last_failure {fetch_type}, {_FAILURE_STREAK_COLUMN} bigint"
    )
    table = KeyedTable(spark, location, schema, keys, bucket_by=keys)

    def upsert_health(batch_df: DataFrame, batch_id: int) -> None:
        failures_df = batch_df.filter("NOT ok").drop("ok")
        totals, _ = run_concurrently(
            spark,
            lambda: Lookup(
                _update_health_totals(batch_df, table.read(only=batch_df)),
                keys,
                "failures",
            ),
            lambda: failure_log.append(failures_df.hint("rebalance"), batch_id),
        )
        to_recompute_df = totals.table.filter("still_open IS NULL").select(
            *keys, "last_good"
        )
        incremental_df = totals.attach(failures_df).filter("still_open IS NOT NULL")
        streaks_df = (
            incremental_df.select(*keys, "at", "last_good")
            .union(failure_log.read(only=to_recompute_df).join(to_recompute_df, keys))
            .filter("last_good IS NULL OR at > last_good")
            .groupBy(*keys)
            .count()
        )
        streak = expr("coalesce(still_open, 0) + coalesce(count, 0)")
        table.upsert(
            totals.table.join(streaks_df, keys, "left").withColumn(
                _FAILURE_STREAK_COLUMN, streak
            ),
            batch_id,
        )

    return StreamJob(fetches_df, table, upsert_health)
