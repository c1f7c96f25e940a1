"""The workspaces' source configs: JSON objects with a default city and one URL list per kind."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from zonecast.extraction.portals import PORTALS, Portals
from zonecast.functions import json_values
from zonecast.functions.formula import DEFAULT_CITY
from zonecast.sources import files
from zonecast.sources.tables import read_landed

NOTICE_KIND = "municipal_pdf"
SOURCE_KEYS = ("source_kind", "url")


def get_source_kinds(portals: Portals = PORTALS) -> dict[str, str]:
    """Map each source kind to its target dataset. Configs list a kind's URLs under '<kind>_urls'."""
    market_kinds = dict.fromkeys(
        ["listing", *(portal.kind for portal in portals)], "market"
    )
    return {"municipal": "municipal", NOTICE_KIND: "municipal", **market_kinds}


def read_configs(spark: SparkSession, location: str) -> DataFrame:
    """Read the configs table, or a single '.json' file as the config for workspace 1."""
    if not files.exists(spark, location):
        raise FileNotFoundError(f"No source configs at {location}")
    if location.lower().endswith(".json"):
        text_df = spark.read.text(location, wholetext=True)
        return text_df.selectExpr("1L AS workspace_id", "value AS config_json")
    return read_landed(spark, location, "source_configs")


def list_sources(configs_df: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Explode configs into one row per URL with its position and default city, keeping duplicates.

    Fields of the wrong type are skipped without affecting the rest of the config.
    """
    config = col("config")
    city = json_values.as_string(json_values.get_member(config, "default_city"))
    url_lists = (
        struct(
            lit(kind).alias("source_kind"),
            json_values.get_member(config, f"{kind}_urls").alias("urls"),
        )
        for kind in get_source_kinds(portals)
    )
    return (
        configs_df.withColumn("config", json_values.parse_object(col("config_json")))
        .withColumn("default_city", coalesce(city, lit(DEFAULT_CITY)))
        .select("workspace_id", "default_city", inline(array(*url_lists)))
        .select(
            "*", posexplode(json_values.as_array(col("urls"))).alias("index", "element")
        )
        .select(
            "workspace_id",
            "source_kind",
            (col("index") + 1).alias("list_no"),
            json_values.as_string(col("element")).alias("url"),
            "default_city",
        )
        .filter(isnotnull("url"))
    )


def is_valid_config() -> Column:
    """Check whether a config is a JSON object. Any other config yields no sources."""
    return json_values.parse_object(col("config_json")).isNotNull()


def find_invalid_configs(configs_df: DataFrame) -> DataFrame:
    """Return the configs that are not JSON objects."""
    return configs_df.filter(~is_valid_config())
