"""Fuzzy-match misspelled market zones to declared zones without an all-pairs comparison per city.

Two names are within edit distance 1 if and only if they share a prefix and a suffix that omit at
most one character of each. Each name is therefore indexed by all such pairs and only the best
declared name per pair is kept, which reduces matching to an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lower,
    regexp_replace,
    xxhash64,
)

from zonecast.functions.formula import DEFAULT_CITY
from zonecast.functions.text import WHITE_SPACE
from zonecast.operators.features import ZONE_KEYS
from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import top_n_per_key
from zonecast.session import get_shuffle_partitions


def normalise_name(name_col: str) -> Column:
    """Lowercase the name and remove whitespace and hyphens."""
    return regexp_replace(lower(name_col), rf"[{WHITE_SPACE}\-]+", "")


def _with_deletion_variants(zones: DataFrame) -> DataFrame:
    """Explode each name into variants with `gap` characters deleted after position `cut`.

    Digits are never deleted, as 'Sector 14' is not a misspelling of 'Sector 15'. `cut = -1`
    represents the full name, so that an exact match is not masked by a more frequent fuzzy match.
    """
    # The explode multiplies the row count, so small partitions must not be coalesced before it.
    variants = (
        zones.repartition(
            get_shuffle_partitions(zones.sparkSession), xxhash64(*ZONE_KEYS)
        )
        .withColumn("folded", normalise_name("zone"))
        .selectExpr("*", "explode(sequence(-1, length(folded))) AS cut")
        .selectExpr("*", "explode(array(0, 1)) AS gap")
        .filter("gap = 0 OR cut >= 0 AND substr(folded, cut + 1, 1) RLIKE '[^0-9]'")
    )
    # Hashing the join key keeps the shuffle size linear in the length of a name.
    variant_sql = "if(gap = 0, folded, overlay(folded, '', cut + 1, 1))"
    return variants.withColumn(
        "pattern", expr(f"unhex(md5(concat_ws(' ', cut, {variant_sql}, city)))")
    )


def zone_spelling_matches(market: DataFrame, municipal: DataFrame) -> DataFrame:
    """Match each market zone without declarations to the closest declared zone name in its city.

    Candidates are within edit distance 1 after normalisation and have the same digits. They are
    ranked by fewest edits, then most declarations.
    """
    has_known_city = col("city") != DEFAULT_CITY
    declared_zones = (
        municipal.filter(has_known_city)
        .groupBy(*ZONE_KEYS)
        .agg(count("*").alias("declarations"))
    )
    market_zones = (
        market.filter(has_known_city)
        .groupBy(*ZONE_KEYS)
        .agg(count("*").alias("market_rows"))
    )
    unmatched = market_zones.join(declared_zones, list(ZONE_KEYS), "left_anti")

    order_by = (desc("declarations"), "matched_zone")
    candidates = _with_deletion_variants(declared_zones).selectExpr(
        "pattern", "zone matched_zone", "declarations"
    )
    # Size estimates ignore the explode, so force a sort-merge join to prevent a broadcast.
    best_per_pattern = top_n_per_key(candidates, ["pattern"], order_by).hint("merge")
    matches = (
        _with_deletion_variants(unmatched)
        .selectExpr("pattern", *ZONE_KEYS, "market_rows", "int(cut >= 0) AS edits")
        .join(best_per_pattern, "pattern")
    )
    best_matches = top_n_per_key(matches, ZONE_KEYS, ["edits", *order_by])
    return best_matches.select(*ZONE_KEYS, "matched_zone", "edits", "market_rows")


def correct_zone_spellings(market: DataFrame, municipal: DataFrame) -> DataFrame:
    """Replace each misspelled market zone with its match from `zone_spelling_matches`."""
    corrections = Lookup(
        zone_spelling_matches(market, municipal), ZONE_KEYS, frequency="market_rows"
    )
    joined = corrections.attach(market, "left", ["matched_zone"])
    return joined.withColumn("zone", coalesce("matched_zone", "zone")).drop(
        "matched_zone"
    )
