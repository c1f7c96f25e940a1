"""Write audit reports of skipped inputs so that no data is dropped silently."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.locations import Locations
from zonecast.sources.datasets import HISTORY, MARKET, MUNICIPAL, find_rejected_records
from zonecast.sources.tables import read_rows, replace_table

logger = logging.getLogger(__name__)


def report_skipped(skipped: DataFrame, locations: Locations, name: str) -> DataFrame:
    """Write the skipped inputs to the named report, warn if there are any, and return the report."""
    location = f"{locations.reports}/{name}"
    report = replace_table(skipped, location)
    if count := report.count():
        logger.warning(
            "%s: %d, listed in %s", name.replace("_", " ").capitalize(), count, location
        )
    return report


def run_quarantine(spark: SparkSession, locations: Locations) -> DataFrame:
    """Quarantine and return the records rejected by the three loaders, with their raw values."""
    inputs = {
        MARKET: locations.sample_market,
        MUNICIPAL: locations.sample_municipal,
        HISTORY: locations.history,
    }
    rejected = (
        find_rejected_records(read_rows(spark, path), dataset)
        for dataset, path in inputs.items()
    )
    return report_skipped(
        reduce(DataFrame.union, rejected), locations, "quarantined_records"
    )
