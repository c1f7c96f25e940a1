"""Zone neighbourhood analysis, using great-circle distances between median zone positions."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from zonecast.functions.formula import HIGH_GROWTH
from zonecast.functions.numbers import clamp, steady_mean, sum_where
from zonecast.operators.features import ZONE_KEYS
from zonecast.operators.positions import (
    has_valid_coordinates,
    km_from_zone,
    compute_median_positions,
)
from zonecast.plans.hot_keys import (
    replicate_for_salts,
    estimate_key_counts,
    find_hot_keys,
    with_salt,
)
from zonecast.plans.lookup import Lookup, SingleRow
from zonecast.plans.proximity import (
    Neighbourhoods,
    cluster_within_radius,
    find_neighbourhoods,
    aggregate_within_radius,
)
from zonecast.plans.staging import run_concurrently, stage
from zonecast.session import get_shuffle_partitions

NEIGHBOUR_RADIUS_KM = 2.0

_CHAINED_PASSES = 4


def _stage_declarations(municipal: DataFrame) -> DataFrame:
    return stage(municipal.select(*ZONE_KEYS, "lat", "lon", "infra_impact_score"))


def _with_ids(df: DataFrame) -> DataFrame:
    """Add a unique `id` and stage the result so that the IDs are stable across reads."""
    return stage(df.withColumn("id", monotonically_increasing_id()))


def nearby_declarations(
    municipal: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Aggregate geolocated declarations near each zone, regardless of their declared zone."""
    declarations = _stage_declarations(municipal)
    geolocated = declarations.filter(has_valid_coordinates())
    points = geolocated.groupBy(*ZONE_KEYS, "lat", "lon").agg(
        count("*").alias("rows"),
        F.sum("infra_impact_score").alias("impact_sum"),
        F.max("infra_impact_score").alias("max_impact"),
    )
    zones, points = run_concurrently(
        municipal.sparkSession,
        lambda: _with_ids(compute_median_positions(declarations)),
        lambda: _with_ids(points),
    )
    aggregations = {"rows": F.sum, "impact_sum": F.sum, "max_impact": F.max}
    nearby_totals = aggregate_within_radius(zones, points, radius_km, aggregations)
    centres = Lookup(
        zones.selectExpr(*ZONE_KEYS, "id", "lat zone_lat", "lon zone_lon"), ZONE_KEYS
    )
    same_zone_counts = (
        centres.attach(points.drop("id"))
        .groupBy("id", *ZONE_KEYS)
        .agg(sum_where(km_from_zone() <= radius_km, "rows").alias("own_rows"))
    )
    return same_zone_counts.join(nearby_totals, "id", "left").selectExpr(
        *ZONE_KEYS,
        "coalesce(rows, 0) AS nearby_rows",
        "coalesce(rows, 0) - own_rows AS foreign_rows",
        "impact_sum / rows AS nearby_lead",
        "max_impact",
    )


def hotspot_corridors(
    zone_scores: DataFrame, municipal: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group High-Growth zones into connected components, each named after its top-scoring zone."""
    hotspots = zone_scores.filter(col("zone_tier") == HIGH_GROWTH).select(
        *ZONE_KEYS, "zone_score"
    )
    zones = _with_ids(
        hotspots.join(
            compute_median_positions(_stage_declarations(municipal)), list(ZONE_KEYS)
        )
    )
    members = cluster_within_radius(zones, radius_km).withColumnRenamed(
        "chain", "corridor"
    )
    corridors = members.groupBy("corridor").agg(
        F.min(struct((-col("zone_score")).alias("rank"), *ZONE_KEYS)).alias("lead"),
        count("*").alias("corridor_zones"),
        avg("zone_score").alias("corridor_score"),
    )
    labelled = Lookup(corridors, ["corridor"], frequency="corridor_zones").attach(
        members
    )
    return labelled.selectExpr(
        *ZONE_KEYS,
        "lead.city lead_city",
        "lead.zone lead_zone",
        "corridor_zones",
        "corridor_score",
    )


def _chebyshev_steps(tolerance: float) -> list[float]:
    """Return step sizes that scale the error by `tolerance` for eigenvalues in [0.5, 1.5].

    Plain averaging halves the error per pass. Chebyshev steps divide it by 2 + sqrt(3), which
    nearly halves the number of passes.
    """
    num_passes = math.ceil(math.log(2 / tolerance, 2 + math.sqrt(3)))
    return [
        1 / (1 + math.cos(math.pi * (k + 0.5) / num_passes) / 2)
        for k in range(num_passes)
    ]


@contextmanager
def settled_links(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins values on `part_id` to staged links, shuffling the links once.

    Hot `part_id` keys are salted to avoid skew. The sorted links are persisted to executor disk,
    and partitions lost with an executor are recomputed from the staged table.
    """
    hot_keys = find_hot_keys(estimate_key_counts(links, ["part_id"]))
    join_keys = ["part_id"] if hot_keys is None else ["part_id", "_salt"]
    salted = with_salt(links, hot_keys, ["part_id"], by=F.hash("probe_id"))
    salted = salted.repartition(get_shuffle_partitions(links.sparkSession), *join_keys)
    salted = salted.sortWithinPartitions(*join_keys).persist(StorageLevel.DISK_ONLY)
    try:
        salted.count()
        yield lambda df: salted.join(
            replicate_for_salts(df, hot_keys, ["part_id"]), join_keys
        )
    finally:
        salted.unpersist()


def _apply_smoothing_pass(
    neighbourhoods: Neighbourhoods,
    join_links: Callable,
    estimate: DataFrame,
    step_size: float,
) -> DataFrame:
    """Update each zone's `lead` by `step_size` times the residual of its smoothing equation."""
    values = estimate.selectExpr("id", "lead", "1L AS zones")
    part_totals = neighbourhoods.part_values(values, {"lead": F.sum, "zones": F.sum})
    # Each zone is in its own neighbourhood, so its self-link subtracts it from the sums.
    totals = (
        join_links(part_totals)
        .groupBy("probe_id")
        .agg(
            expr("max(own_lead) AS own_lead"),
            expr("max(lead) FILTER (WHERE own_lead IS NOT NULL) AS lead"),
            expr("sum(if(own_lead IS NULL, lead, -lead)) AS around"),
            expr("sum(if(own_lead IS NULL, zones, -1)) AS neighbours"),
        )
    )
    target_sql = "if(neighbours = 0, own_lead, (own_lead + around / neighbours) / 2)"
    updated_lead_sql = f"lead + {step_size!r}D * ({target_sql} - lead) AS lead"
    return totals.selectExpr("probe_id AS id", updated_lead_sql, "neighbours")


def lead_spillover(
    municipal: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Spatially smooth the municipal lead, since public works also benefit neighbouring zones.

    A zone's `smoothed_lead` is half its `own_lead` plus half its neighbours' mean `smoothed_lead`.
    The resulting linear system is solved iteratively, with one join per pass.
    """
    declarations = _stage_declarations(municipal)
    leads = declarations.groupBy(*ZONE_KEYS).agg(
        steady_mean("infra_impact_score").alias("own_lead")
    )
    zones = _with_ids(
        compute_median_positions(declarations).join(leads, list(ZONE_KEYS))
    )
    neighbourhoods = find_neighbourhoods(zones, zones, radius_km)
    # An extra self-link gives each zone its own values, which saves a join per pass.
    self_links = zones.selectExpr("id AS probe_id", "id AS part_id", "own_lead")
    links = stage(
        neighbourhoods.reach.unionByName(self_links, allowMissingColumns=True)
    )
    neighbourhoods = Neighbourhoods(
        links, neighbourhoods.members and stage(neighbourhoods.members)
    )

    # With dense areas a pass reads the estimate twice, so each chained pass would double the plan.
    passes_per_stage = _CHAINED_PASSES if neighbourhoods.members is None else 1
    step_sizes = _chebyshev_steps(tolerance)
    estimate = zones.selectExpr("id", "own_lead AS lead")
    with settled_links(links) as join_links:
        for pass_number, step_size in enumerate(step_sizes, 1):
            estimate = _apply_smoothing_pass(
                neighbourhoods, join_links, estimate, step_size
            )
            if pass_number % passes_per_stage == 0 or pass_number == len(step_sizes):
                estimate = stage(estimate)

    lead_bounds = SingleRow(
        zones.selectExpr("min(own_lead) AS lowest", "max(own_lead) AS highest")
    )
    smoothed = clamp(col("lead"), col("lowest"), col("highest")).alias("smoothed_lead")
    solution = lead_bounds.attach(zones.join(estimate, "id"))
    return solution.select(*ZONE_KEYS, "own_lead", "neighbours", smoothed)
