"""Tables maintained by incremental batch upserts.

Each merge reads only the buckets affected by its batch and writes only the changes.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
)

from zonecast.extraction import records
from zonecast.extraction.pages import FETCH_ORDER, is_usable, get_latest_fetches
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.functions.formula import tier_label
from zonecast.functions.numbers import month_index
from zonecast.jobs.locations import Locations
from zonecast.operators.declarations import ANNOUNCEMENT_KEYS
from zonecast.operators.features import ZONE_KEYS
from zonecast.operators.monthly import MONTH_COLUMN
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import run_concurrently, short_lived_scratch, stage
from zonecast.sources.batch_tables import KeyedTable
from zonecast.sources.configs import SOURCE_KEYS
from zonecast.sources.datasets import load_municipal
from zonecast.sources.tables import read_landed, read_rows

MERGES = ("declaration_register", "current_market", "tier_history")


def split_into_batches(
    df: DataFrame, split_expr: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a stored table into backfill batches by consecutive ranges of an integer SQL expression.

    Every row is in exactly one batch. Range filters are pushed down if `split_expr` is a column.
    """
    lower, upper = df.selectExpr(f"min({split_expr})", f"max({split_expr})").first()
    if lower is not None:
        bounds = [
            lower + (upper - lower + 1) * i // num_batches
            for i in range(num_batches + 1)
        ]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                yield df.filter(expr(split_expr).between(start, end - 1))


class DeclarationRegister:
    """Declarations deduplicated across scrapes, with the latest attributes of each.

    Merges are idempotent and independent of batch boundaries and order. Rows without a type or
    date have an incomplete deduplication key and are quarantined in `set_aside`.
    """

    _DECLARATION = (
        "city string, zone string, declaration_type string, announced_date date, "
        "declaration_id bigint, lat double, lon double, infra_impact_score double"
    )

    def __init__(self, spark: SparkSession, location: str):
        self.current = KeyedTable(
            spark,
            f"{location}/current",
            f"{self._DECLARATION}, first_seen timestamp_ntz, last_seen timestamp_ntz",
            ANNOUNCEMENT_KEYS,
            bucket_by=ANNOUNCEMENT_KEYS,
        )
        self.set_aside = KeyedTable(
            spark,
            f"{location}/set_aside",
            f"{self._DECLARATION}, scraped_at timestamp_ntz, source_url string",
            ["declaration_id"],
        )

    def merge(self, municipal: DataFrame) -> None:
        """Upsert a batch of loaded declarations."""
        has_key = isnotnull("declaration_type") & isnotnull("announced_date")
        quarantined = (
            municipal.filter(~has_key).select(*self.set_aside.schema.names).distinct()
        )
        scraped_at = col("scraped_at")
        incoming = municipal.filter(has_key).withColumns(
            {"first_seen": scraped_at, "last_seen": scraped_at}
        )
        existing = self.current.read(only=incoming)

        detail_cols = (
            "last_seen",
            "declaration_id",
            "lat",
            "lon",
            "infra_impact_score",
        )
        merged = (
            existing.union(incoming.select(*existing.columns))
            .groupBy(*ANNOUNCEMENT_KEYS)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(struct(*detail_cols)).alias("newest"),
            )
            .select("*", "newest.*")
        )
        run_concurrently(
            municipal.sparkSession,
            lambda: self.current.upsert(merged),
            lambda: self.set_aside.upsert(quarantined),
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the register."""
        return self.current.read()


class CurrentMarket:
    """Market records from each page's latest usable fetch. Failed and stale fetches are ignored.

    A page without records keeps a tombstone row with a null `record_no`. The tombstone stores its
    fetch so that an older, late-arriving fetch can't restore the deleted records.
    """

    def __init__(self, spark: SparkSession, location: str, portals: Portals = PORTALS):
        self._portals = portals
        schema = (
            "source_kind string, url string, fetched_at timestamp_ntz, record_no int, "
            "fetch_id bigint, city string, zone string, listing_density double, "
            "price_psf_current double, price_psf_12m_ago double, rental_yield double, "
            "rental_absorption double, search_volume double"
        )
        self._table = KeyedTable(
            spark, location, schema, SOURCE_KEYS, bucket_by=SOURCE_KEYS
        )

    @short_lived_scratch()
    def merge(self, pages: DataFrame) -> None:
        """Upsert a batch of fetches, parsing only each page's latest if newer than the stored one."""
        is_market = col("source_kind").isin(records.market_kinds(self._portals))
        usable = pages.filter(is_market & is_usable())
        incoming = stage(get_latest_fetches(usable))
        existing = self._table.read(only=incoming).filter("coalesce(record_no, 1) = 1")
        existing = existing.select(*SOURCE_KEYS, struct(*FETCH_ORDER).alias("stored"))
        newer_fetches = incoming.join(existing, list(SOURCE_KEYS), "left").filter(
            isnull("stored") | (struct(*FETCH_ORDER) > col("stored"))
        )
        pages_to_parse = Lookup(newer_fetches.select("fetch_id"), ["fetch_id"]).pick(
            usable
        )
        parsed = records.market_records(pages_to_parse, self._portals, keep_barren=True)
        self._table.upsert(records.with_default_city(parsed))

    def read(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        df = self._table.read().filter(isnotnull("record_no"))
        return df.drop("fetched_at").withColumnRenamed("url", "source_url")


class TierHistory:
    """SCD Type 2 history of zone tiers, with one row per zone and continuous period in a tier.

    The table's batch ID is the index of the last merged month and acts as a high-water mark.
    Months at or below it are ignored, so an interrupted job can be rerun with all months.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "city string, zone string, valid_from date, valid_to date, tier string, "
            "months_scored int, opening_score double"
        )
        self._table = KeyedTable(
            spark, location, schema, [*ZONE_KEYS, "valid_from"], bucket_by=ZONE_KEYS
        )

    def merge(self, monthly_scores: DataFrame) -> None:
        """Merge complete months of zone scores: extend or close open periods, and add new ones."""
        new_scores = monthly_scores.filter(
            month_index(MONTH_COLUMN) > self._table.last_batch_id()
        )
        (last_month,) = new_scores.agg(F.max(month_index(MONTH_COLUMN))).first()
        if last_month is None:
            return
        incoming = new_scores.select(
            *ZONE_KEYS,
            col(MONTH_COLUMN).alias("valid_from"),
            tier_label("zone_tier").alias("tier"),
            lit(1).alias("months_scored"),
            col("zone_score").alias("opening_score"),
        )
        open_periods = self._table.read(only=incoming).filter(isnull("valid_to"))

        zone_window = Window.partitionBy(*ZONE_KEYS).orderBy("valid_from")
        tier_changed = ~col("tier").eqNullSafe(lag("tier").over(zone_window))
        periods = (
            incoming.unionByName(open_periods.drop("valid_to"))
            .withColumn("opens_run", tier_changed.cast("int"))
            .withColumn("run", F.sum("opens_run").over(zone_window))
            .groupBy(*ZONE_KEYS, "run", "tier")
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.sum("months_scored").cast("int").alias("months_scored"),
                min_by("opening_score", "valid_from").alias("opening_score"),
            )
            .withColumn("valid_to", lead("valid_from").over(zone_window))
        )
        self._table.upsert(periods, last_month)

    def read(self) -> DataFrame:
        """Return the tier history. A zone's current period has a null `valid_to`."""
        return self._table.read()


def run_merge(
    spark: SparkSession, locations: Locations, name: str, portals: Portals = PORTALS
) -> DataFrame:
    """Merge one batch into a stored table and return the table.

    The batch is all data at the location of the declarations, the fetch log or the monthly
    scores. It may contain only new rows or include previously merged ones. The tier history
    processes each month only once, so its input must contain only complete months.
    """
    location = f"{locations.merged}/{name}"
    if name == "declaration_register":
        table = DeclarationRegister(spark, location)
        batch = load_municipal(read_rows(spark, locations.sample_municipal))
    elif name == "current_market":
        table = CurrentMarket(spark, location, portals)
        batch = read_landed(spark, locations.portal_pages, "portal_pages")
    elif name == "tier_history":
        table = TierHistory(spark, location)
        batch = read_rows(spark, locations.monthly_scores)
    else:
        raise ValueError(f"No merged table {name!r}; there are {', '.join(MERGES)}")
    table.merge(batch)
    return table.read()
