"""SparkSession setup for the CLI, and accessors for the Spark configs that the library reads."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_MIN_ROWS_CONF = "spark.zonecast.hotKeyMinRows"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM never JIT-compiles larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Sizing and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName("zonecast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a hot key, regardless of its share of the rows."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, "20000"))
