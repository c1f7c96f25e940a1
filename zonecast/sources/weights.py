"""City weights as JSON: {"<city>": {"municipal": x, "demand": y, "undervaluation": z}}."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from zonecast.functions import json_values
from zonecast.functions.cells import number_cell
from zonecast.functions.formula import BUILT_IN_WEIGHTS, WEIGHTS
from zonecast.plans.ordered import latest_per_key
from zonecast.plans.staging import create_scratch_folder, with_columns_once
from zonecast.sources import files

VERSION_ORDER = ("saved_at", "version_id")

_OPENING = "{\n"
_SEPARATOR = ",\n"
_CLOSING = "\n}\n"


def _json_key(weight: str) -> str:
    return weight.removeprefix("w_")


def _extract_raw_weight(weight: str) -> Column:
    """Extract a weight from `members` as text. Missing keys get the default; nulls do not."""
    members, key = col("members"), _json_key(weight)
    value = when(
        json_values.has_member(members, key), json_values.get_member(members, key)
    )
    return json_values.as_text(value.otherwise(str(BUILT_IN_WEIGHTS[weight])))


def parse_weights(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse each `weights_json` into one row per valid entry, with weights normalized to sum to 1.

    Missing weights use the built-in defaults. An entry is skipped if it is not an object, has a
    non-numeric weight, or sums to 0 or less. For duplicate cities, only the last entry is used.
    """
    members = json_values.parse_object(col("weights_json"))
    entries_df = documents.select(
        *keys, posexplode(members).alias("position", "name", "entry")
    )
    raw_df = (
        latest_per_key(entries_df, [*keys, "name"], ["position"])
        .withColumn("members", json_values.as_object(col("entry")))
        .filter(isnotnull("members"))
        .select(
            *keys,
            "name",
            *(_extract_raw_weight(weight).alias(weight) for weight in WEIGHTS),
        )
    )
    parsed_df = with_columns_once(
        raw_df, {weight: number_cell(weight) for weight in WEIGHTS}
    )
    total = expr(" + ".join(WEIGHTS))
    return parsed_df.filter(total > 0).select(
        *keys,
        json_values.as_string(col("name")).alias("city"),
        *((col(weight) / total).alias(weight) for weight in WEIGHTS),
    )


def get_latest_weights(versions: DataFrame) -> DataFrame:
    """Parse the latest saved version, with no fallback to an older one if it is invalid."""
    return parse_weights(versions.orderBy(*map(desc, VERSION_ORDER)).limit(1))


def _format_json_entry() -> Column:
    """Format a city and its weights as one line of a JSON object."""
    entry = struct(*(col(weight).alias(_json_key(weight)) for weight in WEIGHTS))
    return regexp_replace(
        to_json(create_map("city", entry)), r"(?s)\A\{(.*)\}\z", "  $1"
    )


def serialize_weights(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one `weights_json` object per key. Assumes few cities per key, as in a single file."""
    lines = array_join(sort_array(collect_list(_format_json_entry())), _SEPARATOR)
    document = concat(lit(_OPENING), lines, lit(_CLOSING))
    return weights.groupBy(*keys).agg(document.alias("weights_json"))


def save_weights(weights: DataFrame, location: str) -> None:
    """Write the weights to a single JSON file, one line per city, overwriting any existing file.

    The executors write the lines, so this scales to any number of cities.
    """
    spark = weights.sparkSession
    staging_dir = create_scratch_folder(spark, "weights")
    lines_df = weights.sortWithinPartitions("city").select(_format_json_entry())
    lines_df.write.mode("append").text(
        staging_dir, compression="none", lineSep=_SEPARATOR
    )
    files.merge_part_files(spark, staging_dir, location, _OPENING, _SEPARATOR, _CLOSING)


def read_weights(spark: SparkSession, location: str) -> DataFrame:
    """Read a generated or handwritten weights file."""
    return parse_weights(spark.read.text(location, wholetext=True).toDF("weights_json"))
