"""Incremental merge and streaming queries that replay the full landed tables in batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonecast.extraction.records import RATE_FIELDS
from zonecast.jobs import merges
from zonecast.operators.monthly import MONTH_COLUMN, aggregate_monthly_zone_scores
from zonecast.plans.staging import create_scratch_folder, stage
from zonecast.queries.data_folder import DataFolder
from zonecast.sources.tables import table_location
from zonecast.streaming import landings, signals
from zonecast.streaming.runner import StreamJob, replay

_REPLAY_BATCHES = 3


def declaration_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per declaration, deduplicated across crawls.

    Batches are upserted into a stored register that keeps each announcement's latest details and
    its first-seen and last-seen times.
    """
    register = merges.DeclarationRegister(
        spark, create_scratch_folder(spark, "register")
    )
    municipal_df = DataFolder(spark, data_dir).municipal()
    for batch_df in merges.split_into_batches(
        municipal_df, "declaration_id", _REPLAY_BATCHES
    ):
        register.merge(batch_df)
    return register.read()


def market_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the market rows from each page's latest valid fetch.

    Unlike full ingestion, this parses only new fetches, and a failed fetch leaves the page's last
    valid records in place.
    """
    current_market = merges.CurrentMarket(spark, create_scratch_folder(spark, "market"))
    pages_df = DataFolder(spark, data_dir).table("portal_pages")
    for batch_df in merges.split_into_batches(pages_df, "fetch_id", _REPLAY_BATCHES):
        current_market.merge(batch_df)
    return current_market.read()


def zone_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each zone's tier history (SCD Type 2), with valid-from and valid-to months.

    Months are merged in order into a stored history that supports point-in-time tier lookups. The
    current interval is open-ended.
    """
    history = merges.TierHistory(spark, create_scratch_folder(spark, "tiers"))
    monthly_scores_df = stage(
        aggregate_monthly_zone_scores(DataFolder(spark, data_dir).monthly_scores())
    )
    for batch_df in merges.split_into_batches(
        monthly_scores_df, f"unix_date({MONTH_COLUMN})", _REPLAY_BATCHES
    ):
        history.merge(batch_df)
    return history.read()


def _run_stream_job(
    spark: SparkSession, data_dir: str, name: str, job: Callable[..., StreamJob]
) -> DataFrame:
    job_factory = partial(job, location=create_scratch_folder(spark, "stream"))
    return replay(
        spark, table_location(data_dir, name), name, job_factory, _REPLAY_BATCHES
    )


def stream_page_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract market rows from every fetch as pages arrive.

    Each fetch's records are appended exactly once, building a price history without waiting for the
    monthly run.
    """
    records_df = _run_stream_job(
        spark, data_dir, "portal_pages", landings.page_ingestion
    )
    metadata_cols = ("fetch_id", "record_no", "source_kind", "fetched_at")
    return records_df.select(*metadata_cols, *RATE_FIELDS, "property_title")


def stream_notice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declaration from each URL's latest notice, updated as its pages arrive.

    A late-arriving page can change a notice's type or zone. A newer notice replaces the older one.
    """
    notices_df = _run_stream_job(
        spark, data_dir, "notice_pages", landings.notice_records
    )
    declarations_df = notices_df.filter("declaration IS NOT NULL")
    return declarations_df.selectExpr(
        "url AS source_url", "fetched_at", "declaration.*"
    )


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's fetches, total failures and consecutive failures since its last success.

    Alert on a rising consecutive failure count. Late-arriving fetches count in event-time order.
    """
    return _run_stream_job(
        spark, data_dir, "portal_pages", landings.source_health
    ).selectExpr(
        "source_kind",
        "url",
        "fetches",
        "failures",
        "last_good.fetched_at AS last_good_at",
        "failures_since_good",
    )


def stream_zone_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each zone's municipal lead as declarations arrive.

    Redelivered declarations are deduplicated no matter how late they arrive.
    """
    return _run_stream_job(spark, data_dir, "municipal_declarations", signals.zone_lead)


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score market rows on arrival, using static municipal means, scaling bounds and weights.

    Signals are scaled with the historical bounds, so each score is independent of other market rows
    and never needs updating.
    """
    data = DataFolder(spark, data_dir)
    static_inputs = {
        "municipal": data.municipal(),
        "history": data.history(),
        "weights": data.weights(),
    }
    return _run_stream_job(
        spark, data_dir, "market_metrics", partial(signals.live_scores, **static_inputs)
    )


def stream_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's supply, price and absorption over four-week windows sliding weekly.

    This shows market trends between monthly runs. Late-arriving rows are still included in their
    event-time windows.
    """
    return _run_stream_job(spark, data_dir, "market_metrics", signals.market_windows)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track listings whose latest price is at least 5% below their peak price.

    This is a live watchlist for buyers. A listing is removed when its price recovers.
    """
    return _run_stream_job(spark, data_dir, "market_metrics", signals.price_drops)
