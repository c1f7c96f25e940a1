"""Radius search that avoids all-pairs comparisons in dense areas.

Space is partitioned into cubes as wide as the search diameter, so each *probe* (query point)
searches at most eight. In a sparse cube, the probe is compared with every *site* (indexed point).
A dense cube is first tested by the bounding box of its sites: it is matched as a single *part* if
fully inside the radius, pruned if fully outside, and otherwise subdivided recursively. The result
is exact, and the cost per probe scales with the search circle's perimeter rather than its area.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from zonecast.functions.geo import cartesian_km, chord_km
from zonecast.plans.components import connected_components
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import stage

_AXES = ("x", "y", "z")
_SITE_AXES = tuple(f"site_{axis}" for axis in _AXES)
_SPLITS_PER_AXIS = 4
# After the first subdivision, a cube is dense if it exceeds this fraction of the capacity.
_INNER_CAPACITY_RATIO = 1 / 32
# Subdivision stops at one micrometre, the limit of coordinate precision.
_MIN_CUBE_SIDE_KM = 1e-9
# Greater than sqrt(3) so that a cell's diagonal fits within the radius, and less than 2 so that
# neighbours are at most two cells away.
_CELLS_PER_RADIUS = 1.75
_CELL_OFFSETS = range(-2, 3)
# Two 64-bit words hold one bit for each of the 125 cells around a point.
_CELL_MASK_COLUMNS = ("low_cells", "high_cells")

# Maps each site column to its aggregate function: `F.sum`, `F.min` or `F.max`.
Aggregations = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class Neighbourhoods:
    """The sites within the radius of each probe, grouped into disjoint parts.

    A part in `reach` (probe_id, part_id) is either a single site, identified by its own ID, or a
    dense cube with a negative ID. `members` (part_id, site_id) maps dense cubes to their sites, and
    is None if there are no dense cubes.
    """

    reach: DataFrame
    members: DataFrame | None

    def part_values(self, site_values: DataFrame, aggs: Aggregations) -> DataFrame:
        """Aggregate values keyed by site `id` to one row per `part_id`."""
        sites = site_values.select(col("id").alias("part_id"), *aggs)
        if self.members is None:
            return sites
        cubes = self.members.join(
            sites.withColumnRenamed("part_id", "site_id"), "site_id"
        )
        return sites.union(cubes.groupBy("part_id").agg(*_build_agg_exprs(aggs)))


def _build_agg_exprs(aggs: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggs.items()]


def _to_cartesian(points: DataFrame, prefix: str, *passthrough_cols: str) -> DataFrame:
    coordinates = cartesian_km(col("lat"), col("lon"))
    return points.select(
        col("id").alias(f"{prefix}_id"),
        *(value.alias(f"{prefix}_{axis}") for axis, value in zip(_AXES, coordinates)),
        *passthrough_cols,
    )


def _cube_key(parent: str, coordinates: Sequence[str], side: float) -> Column:
    """Compute a cube's hash key. Collisions are harmless: colliding cubes are searched together."""
    indexes = ", ".join(
        f"floor(({coordinate}) / {side!r}D)" for coordinate in coordinates
    )
    return expr(f"xxhash64({parent}, {indexes})")


def _is_within_chord(delta_template: str, chord: float) -> Column:
    """Check whether a distance is at most `chord`, given SQL for its component along axis `{0}`."""
    squared_distance = " + ".join(
        f"pow({delta_template.format(axis)}, 2)" for axis in _AXES
    )
    return expr(squared_distance) <= chord**2


def _find_dense_cubes(
    sites: DataFrame, capacity: int, depth: int, aggs: Aggregations
) -> Lookup:
    """Return the bounding box, aggregates and `part_id` of each cube with over `capacity` sites."""
    boxes = sites.groupBy("cube").agg(
        count("*").alias("_sites"),
        *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES),
        *_build_agg_exprs(aggs),
    )
    part_id = -1 - (monotonically_increasing_id() * 64 + depth)
    return Lookup(
        boxes.filter(col("_sites") > capacity).withColumn("part_id", part_id), ["cube"]
    )


def _assign_probes_to_cubes(probes: DataFrame, margin: float, side: float) -> DataFrame:
    """Explode each probe into one row per `cube` containing a corner of its search bounding box."""
    axis_bounds = (
        [f"probe_{axis} {sign} {margin!r}D" for sign in "-+"] for axis in _AXES
    )
    cubes = array(
        *(_cube_key("0", corner, side) for corner in itertools.product(*axis_bounds))
    )
    return _to_cartesian(probes, "probe").withColumn(
        "cube", explode(array_distinct(cubes))
    )


def _subdivide_cubes(
    probe_cubes: DataFrame, sites: DataFrame, side: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the probed cubes and reassign their probes and sites to non-empty child cubes."""
    probe_cubes = stage(probe_cubes)
    candidate_sites = Lookup(probe_cubes.select("cube").distinct(), ["cube"]).attach(
        sites, "left_semi"
    )
    sites = stage(
        candidate_sites.withColumn("child", _cube_key("cube", _SITE_AXES, side))
    )
    probe_cubes = Lookup(sites.select("cube", "child").distinct(), ["cube"]).attach(
        probe_cubes
    )
    return tuple(
        df.drop("cube").withColumnRenamed("child", "cube")
        for df in (probe_cubes, sites)
    )


def find_neighbourhoods(
    probes: DataFrame,
    sites: DataFrame,
    radius_km: float,
    capacity: int = 256,
    aggs: Aggregations | None = None,
) -> Neighbourhoods:
    """Find the sites within a great-circle distance of `radius_km` from each probe.

    Both inputs need `lat`, `lon` and a stable `id`. Site IDs must be unique, non-negative numbers.
    A cube is dense when it contains more than `capacity` sites. Each part in the result's `reach`
    also includes the aggregates defined by `aggs`.
    """
    aggs = aggs or {}
    chord = chord_km(radius_km)
    margin = chord + _MIN_CUBE_SIDE_KM
    side = 2.001 * margin
    probe_cubes = _assign_probes_to_cubes(probes, margin, side)
    sites = _to_cartesian(sites, "site", *aggs).withColumn(
        "cube", _cube_key("0", _SITE_AXES, side)
    )

    site_in_radius = _is_within_chord("probe_{0} - site_{0}", chord)
    box_in_radius = _is_within_chord(
        "greatest(probe_{0} - low_{0}, high_{0} - probe_{0})", chord
    )
    box_intersects = _is_within_chord(
        "greatest(low_{0} - probe_{0}, probe_{0} - high_{0}, 0D)", chord
    )

    def match_pairwise(probe_cubes: DataFrame, sites: DataFrame) -> DataFrame:
        pairs = probe_cubes.join(sites, "cube").filter(site_in_radius)
        return pairs.select("probe_id", "site_id", *aggs)

    matches, members = [], []
    while side > _MIN_CUBE_SIDE_KM:
        limit = math.ceil(capacity * _INNER_CAPACITY_RATIO) if members else capacity
        dense_cubes = _find_dense_cubes(sites, limit, len(members), aggs)
        if dense_cubes.table.isEmpty():
            break
        probe_boxes = dense_cubes.attach(probe_cubes)
        matches.append(
            match_pairwise(
                *(dense_cubes.attach(df, "left_anti") for df in (probe_cubes, sites))
            )
        )
        matches.append(
            probe_boxes.filter(box_in_radius).select("probe_id", "part_id", *aggs)
        )
        members.append(
            dense_cubes.attach(sites, columns=["part_id"]).select("part_id", "site_id")
        )

        partial_overlaps = probe_boxes.filter(box_intersects & ~box_in_radius).select(
            probe_cubes.columns
        )
        side /= _SPLITS_PER_AXIS
        probe_cubes, sites = _subdivide_cubes(partial_overlaps, sites, side)
    matches.append(match_pairwise(probe_cubes, sites))
    return Neighbourhoods(
        reduce(DataFrame.union, matches).toDF("probe_id", "part_id", *aggs),
        reduce(DataFrame.union, members) if members else None,
    )


def aggregate_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_km: float,
    aggs: Aggregations,
    capacity: int = 2048,
) -> DataFrame:
    """Aggregate the sites within the radius per probe `id`, omitting probes with no matches.

    Pairs are aggregated map-side and never stored or shuffled, so a larger capacity performs
    better here than in `find_neighbourhoods`.
    """
    matches = find_neighbourhoods(probes, sites, radius_km, capacity, aggs).reach
    return matches.groupBy(col("probe_id").alias("id")).agg(*_build_agg_exprs(aggs))


def _cell_bitmasks(cell: Column) -> dict[str, Column]:
    """Build masks with only this cell's bit set. Bit positions repeat every five cells per axis."""
    period = len(_CELL_OFFSETS)
    bit_index = sum(
        pmod(cell[axis], period) * period**axis for axis in range(len(_AXES))
    )
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    return {
        name: when(floor(bit_index / 64) == word_index, bit).otherwise(0)
        for word_index, name in enumerate(_CELL_MASK_COLUMNS)
    }


def _with_grid_cell(points: DataFrame, radius_km: float) -> DataFrame:
    """Add each point's grid `cell`. Points in the same cell are within the radius of each other."""
    side = max(chord_km(radius_km), _MIN_CUBE_SIDE_KM) / _CELLS_PER_RADIUS
    indexes = (floor(value / side) for value in cartesian_km(col("lat"), col("lon")))
    return points.withColumn("cell", array(*indexes))


def find_linked_cells(
    points: DataFrame, radius_km: float, capacity: int = 2048
) -> DataFrame:
    """Find cell pairs (`cell` < `other_cell`) that have points within the radius of each other.

    Neighbouring cells are aggregated into bitmasks map-side, so point pairs are never shuffled.
    """
    points = _with_grid_cell(points, radius_km)
    probes = points.selectExpr("cell AS id", "lat", "lon")
    sites = points.withColumns(_cell_bitmasks(col("cell")))
    masks = aggregate_within_radius(
        probes, sites, radius_km, dict.fromkeys(_CELL_MASK_COLUMNS, bit_or), capacity
    )

    offsets = (
        offset
        for offset in itertools.product(_CELL_OFFSETS, repeat=3)
        if offset > (0, 0, 0)
    )
    offset = expr(
        f"explode(array({', '.join(f'array{offset}' for offset in offsets)}))"
    )
    other_cell = array(
        *(col("id")[axis] + col("step")[axis] for axis in range(len(_AXES)))
    )
    candidates = masks.withColumn("step", offset).withColumn("other_cell", other_cell)
    bits = _cell_bitmasks(col("other_cell"))
    in_low_mask, in_high_mask = (
        col(name).bitwiseAND(bits[name]) != 0 for name in _CELL_MASK_COLUMNS
    )
    return candidates.filter(in_low_mask | in_high_mask).selectExpr(
        "id AS cell", "other_cell"
    )


def cluster_within_radius(
    points: DataFrame, radius_km: float, capacity: int = 2048
) -> DataFrame:
    """Add a single-linkage cluster ID, `chain`, linking points at most `radius_km` apart.

    Points have the same requirements as sites in `find_neighbourhoods`. Connected components are
    computed over grid cells, each of which has at most 124 edges regardless of point density.
    """
    gridded = _with_grid_cell(points, radius_km)
    cells = stage(
        gridded.groupBy("cell").agg(F.min("id").alias("node"), count("*").alias("size"))
    )
    other_cells = cells.selectExpr("cell AS other_cell", "node AS other")
    edges = (
        find_linked_cells(points, radius_km, capacity)
        .join(cells, "cell")
        .join(other_cells, "other_cell")
    )
    labelled = cells.join(
        connected_components(edges.select("node", "other")), "node", "left"
    )
    clusters = labelled.selectExpr("cell", "size", "coalesce(component, node) AS chain")
    return (
        Lookup(clusters, ["cell"], frequency="size")
        .attach(gridded, columns=["chain"])
        .drop("cell")
    )
