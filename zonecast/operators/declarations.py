"""Track individual public works announcements across crawls.

The same announcement is scraped repeatedly under new ids, so `ANNOUNCEMENT_KEYS` is used as its
natural key. Rows with a null key column, such as type or date, can't be identified and are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, struct

from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.staging import stage

ANNOUNCEMENT_KEYS = (*ZONE_KEYS, "declaration_type", "announced_date")


def summarise_announcements(municipal: DataFrame) -> DataFrame:
    """Return each announcement's first and last scrape time and impact, and its impact range."""
    observation = struct("scraped_at", "declaration_id", "infra_impact_score")
    return (
        municipal.dropna(subset=list(ANNOUNCEMENT_KEYS))
        .groupBy(*ANNOUNCEMENT_KEYS)
        .agg(
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.min("infra_impact_score").alias("lowest_impact"),
            F.max("infra_impact_score").alias("highest_impact"),
        )
        .selectExpr(
            *ANNOUNCEMENT_KEYS,
            "first.scraped_at AS first_seen",
            "last.scraped_at AS last_seen",
            "first.infra_impact_score AS first_impact",
            "last.infra_impact_score AS last_impact",
            "lowest_impact",
            "highest_impact",
        )
    )


def find_revised_announcements(municipal: DataFrame) -> DataFrame:
    """Return the announcements whose impact score changed between scrapes."""
    return summarise_announcements(municipal).filter("lowest_impact < highest_impact")


def compute_recent_lead(municipal: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute the count and mean impact of recent and earlier announcements per zone.

    Each announcement counts once, with its latest impact score. It is recent if dated after the
    cutoff, which is `lookback_days` before the latest scrape of any announcement.
    """
    announcements = stage(summarise_announcements(municipal))
    latest_scrape_date = announcements.agg(
        F.max(col("last_seen").cast("date"))
    ).scalar()
    flagged = announcements.withColumn(
        "is_recent", datediff(latest_scrape_date, "announced_date") < lookback_days
    )
    return flagged.groupBy(*ZONE_KEYS).agg(
        count_if("is_recent").alias("recent_announcements"),
        count_if(~col("is_recent")).alias("earlier_announcements"),
        expr("avg(last_impact) FILTER (WHERE is_recent) AS recent_lead"),
        expr("avg(last_impact) FILTER (WHERE NOT is_recent) AS earlier_lead"),
    )
