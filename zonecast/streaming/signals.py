"""Streaming jobs for declarations and market rows. Each takes a raw stream and an output path.

No stream has a watermark: crawls arrive weeks late and must still be included. Aggregations run
in update mode, so a micro-batch writes only the keys that it changed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, window

from zonecast.functions.formula import LEAD, SCORE
from zonecast.operators import scoring
from zonecast.operators.features import ZONE_KEYS, LeadLookup, with_market_signals
from zonecast.operators.listings import LISTING_KEYS, OBSERVATION_ORDER, sightings
from zonecast.plans.staging import run_concurrently
from zonecast.sources.batch_tables import BatchTable, KeyedTable
from zonecast.sources.datasets import MARKET, MUNICIPAL, load_market, load_valid_rows
from zonecast.streaming.runner import StreamJob


def zone_lead(raw_municipal: DataFrame, location: str) -> StreamJob:
    """Maintain each zone's mean impact and coordinates, deduplicating on `declaration_id`."""
    zone_stats_df = (
        load_valid_rows(raw_municipal, MUNICIPAL)
        .dropDuplicates(["declaration_id"])
        .groupBy(*ZONE_KEYS)
        .agg(
            count("*").alias("declarations"),
            avg("infra_impact_score").alias(LEAD),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )
    table = KeyedTable(
        zone_stats_df.sparkSession, location, zone_stats_df.schema, ZONE_KEYS
    )
    return StreamJob(zone_stats_df, table, table.upsert)


def live_scores(
    raw_market: DataFrame,
    location: str,
    municipal: DataFrame,
    history: DataFrame,
    weights: DataFrame | None = None,
) -> StreamJob:
    """Append a score for each market row.

    Signals are scaled using historical bounds and clipped, so each score is independent of other
    market rows and is never updated. The static inputs are read once, when the job is defined.
    """
    spark = raw_market.sparkSession
    lead_lookup, bounds = run_concurrently(
        spark,
        lambda: LeadLookup(scoring.build_lead_with_weights(municipal, weights)),
        lambda: scoring.compute_row_bounds(history),
    )
    schema = (
        "row_id bigint, scraped_at timestamp_ntz, city string, zone string, "
        f"{SCORE} double, hotspot_tier string"
    )
    table = BatchTable(spark, location, schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scaled_df = scoring.with_components(
            lead_lookup.attach(batch_df), bounds, clip=True
        )
        table.append(scoring.with_score(scaled_df), batch_id)

    market_df = load_valid_rows(raw_market, MARKET).select(
        "row_id", "scraped_at", *ZONE_KEYS, *MARKET.numbers
    )
    return StreamJob(with_market_signals(market_df), table, score_batch)


def market_windows(
    raw_market: DataFrame, location: str, length: str = "28 days", slide: str = "7 days"
) -> StreamJob:
    """Maintain each city's row count, mean price and mean absorption over sliding windows."""
    windowed_df = (
        load_valid_rows(raw_market, MARKET)
        .groupBy("city", window("scraped_at", length, slide))
        .agg(
            count("*").alias("row_count"),
            expr("avg(if(price_psf_current > 0, price_psf_current, NULL)) AS mean_psf"),
            avg("rental_absorption").alias("mean_absorption"),
        )
        .selectExpr(
            "city",
            "date(window.start) AS window_start",
            "row_count",
            "mean_psf",
            "mean_absorption",
        )
    )
    table = KeyedTable(
        windowed_df.sparkSession, location, windowed_df.schema, ["city", "window_start"]
    )
    return StreamJob(windowed_df, table, table.upsert)


def price_drops(
    raw_market: DataFrame, location: str, drop_percent: float = 5
) -> StreamJob:
    """Track the listings whose latest price is at least `drop_percent` percent below their peak."""
    latest_observation = F.max(struct(*OBSERVATION_ORDER, "price_current"))
    prices_df = (
        sightings(load_market(raw_market))
        .groupBy(*LISTING_KEYS)
        .agg(
            latest_observation.alias("newest"),
            F.max("price_current").alias("peak_price"),
        )
        .selectExpr(
            *LISTING_KEYS,
            "newest.scraped_at last_seen",
            "newest.price_current last_price",
            "peak_price",
        )
    )
    is_above_threshold = 100 * col("last_price") > (100 - drop_percent) * col(
        "peak_price"
    )
    table = KeyedTable(prices_df.sparkSession, location, prices_df.schema, LISTING_KEYS)
    return StreamJob(
        prices_df, table, partial(table.upsert, remove_where=is_above_threshold)
    )
