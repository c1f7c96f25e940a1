"""Streaming jobs over the landed tables. New rows arrive as new files in the table directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonecast.extraction.portals import PORTALS, Portals
from zonecast.jobs.locations import Locations
from zonecast.jobs.scoring import load_saved_weights
from zonecast.sources.datasets import load_history, load_municipal
from zonecast.sources.tables import read_rows
from zonecast.streaming import landings, signals
from zonecast.streaming.runner import read_landed_stream

# Maps each stream name to its job builder and landed source table.
STREAMS = {
    "page_ingestion": (landings.page_ingestion, "portal_pages"),
    "notice_records": (landings.notice_records, "notice_pages"),
    "source_health": (landings.source_health, "portal_pages"),
    "zone_lead": (signals.zone_lead, "municipal_declarations"),
    "live_scores": (signals.live_scores, "market_metrics"),
    "market_windows": (signals.market_windows, "market_metrics"),
    "price_drops": (signals.price_drops, "market_metrics"),
}


def run_stream(
    spark: SparkSession,
    locations: Locations,
    name: str,
    every: str | None = None,
    portals: Portals = PORTALS,
) -> DataFrame:
    """Process a stream's available input and return its table. Each run resumes from the last.

    If `every` is a trigger interval such as '5 minutes', keep running until the stream is stopped.
    """
    build_job, table = STREAMS[name]
    if build_job is landings.page_ingestion:
        build_job = partial(build_job, portals=portals)
    elif build_job is signals.live_scores:
        build_job = partial(
            build_job,
            municipal=load_municipal(read_rows(spark, locations.sample_municipal)),
            history=load_history(read_rows(spark, locations.history)),
            weights=load_saved_weights(spark, locations),
        )
    source_paths = {
        "portal_pages": locations.portal_pages,
        "notice_pages": locations.notice_pages,
        "municipal_declarations": locations.sample_municipal,
        "market_metrics": locations.sample_market,
    }
    job = build_job(
        read_landed_stream(spark, source_paths[table], table),
        f"{locations.streams}/{name}",
    )
    if every is None:
        return job.catch_up()
    job.start(processingTime=every).awaitTermination()
    return job.table.read()
