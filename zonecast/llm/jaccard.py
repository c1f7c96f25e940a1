"""Exact Jaccard similarity self-join on word shingles, using prefix, length and bitmap filters.

Sets are blocked into tiles by size band and shared rare shingle, so that every similar pair occurs
in at least one tile. The Hamming distance between two sets' bitmaps gives an upper bound on their
overlap (Sandes, Teodoro and Melo, Information Systems 2020). Only pairs that pass this filter are
verified by intersecting their sorted shingles.

To avoid all-pairs comparisons within clusters of near-duplicates, each tile first compares its
members with a single anchor, and nodes connected this way are not compared again. The remaining
comparisons are partitioned into cells of bounded size. No edge that would merge two connected
components is skipped.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from zonecast.functions.numbers import clamp
from zonecast.llm.shingles import build_shingle_profiles
from zonecast.plans.components import connected_components
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import short_lived_shuffles, stage

# Approximate maximum number of sets on each side of a comparison cell.
CELL_SIDE = 2048


def _min_required_overlap(total_size, threshold: Fraction):
    """Return the minimum overlap for two sets of this combined size to meet the threshold."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold bitmaps to the narrowest width, one per row, preserving each shingle's bit flip."""
    width = min(map(len, bitmaps)) // 8
    words = (np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in bitmaps)
    return np.array([np.bitwise_xor.reduce(chunks) for chunks in words])


def overlap_upper_bound(total_size, bitmap: np.ndarray, other_bitmaps: np.ndarray):
    """Return the maximum possible overlap. Each differing bit implies an unshared shingle."""
    return (
        total_size
        - np.bitwise_count(bitmap ^ other_bitmaps).sum(axis=-1, dtype=np.int64)
    ) // 2


def _similarity(pair: dict, threshold: Fraction) -> float | None:
    """Return the pair's Jaccard similarity, or None if it is below the threshold."""
    left, right = (
        np.frombuffer(pair[name], np.uint64) for name in ("shingles", "other_shingles")
    )
    total_size = len(left) + len(right)
    min_overlap = _min_required_overlap(total_size, threshold)
    if (
        overlap_upper_bound(
            total_size, *_fold_bitmaps([pair["bitmap"], pair["other_bitmap"]])
        )
        < min_overlap
    ):
        return None
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialize the (`node`, `other`) pairs that meet the threshold, with their `jaccard` score."""
    pairs = candidates.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    pairs = stage(pairs.distinct())
    left_sets = profiles.select("node", "bitmap", "shingles").filter("size(prefix) > 0")
    right_sets = left_sets.toDF("other", "other_bitmap", "other_shingles")
    # Both joins read directly from shuffles, so AQE can split partitions skewed by a hot anchor.
    joined = pairs.join(left_sets, "node").join(right_sets, "other")

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(
                [_similarity(pair, threshold) for pair in batch.to_pylist()], "double"
            )
            yield batch.select(["node", "other"]).append_column(
                "jaccard", scores
            ).drop_null()

    return stage(
        joined.mapInArrow(
            filter_similar_pairs, "node bigint, other bigint, jaccard double"
        )
    )


def _assign_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per `tile` and node, with its `size` and maximum partner size there (`reach`).

    A pair is assigned by the size band of its smaller set and its first common shingle. The
    shingles from that position onward bound the overlap, and therefore each set's partner size.
    Tiles with identical members are deduplicated, since near-duplicates share many shingles. Each
    node is initialized as its own `component`.
    """

    def size_band(size: Column) -> Column:
        return floor(log(size) / math.log(max(1 / threshold, 1.01)))

    numerator, denominator = threshold.as_integer_ratio()
    size = col("size")
    max_partner_size = col("reach")
    entries = sets.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).withColumn(
        "reach",
        expr(f"(n_shared - place) * {numerator + denominator} div {numerator} - size"),
    )
    min_partner_size = expr(
        f"(size * {numerator} + {denominator - 1}) div {denominator}"
    )
    bands = sequence(
        size_band(min_partner_size), size_band(least(size, max_partner_size))
    )
    entries = entries.select("*", explode(bands).alias("band")).select(
        xxhash64("shingle", "band").alias("key"),
        ((col("band") == size_band(size)) & (max_partner_size >= size)).alias(
            "can_be_smaller"
        ),
        *("node", "size", "reach", "centrality"),
    )
    tiles = entries.groupBy("key").agg(
        bit_xor(xxhash64("node")).alias("tile"),
        count("*").alias("n_members"),
        F.max("can_be_smaller").alias("is_needed"),
    )
    tiles = Lookup(
        tiles.filter("n_members > 1 AND is_needed"), ["key"], frequency="n_members"
    )
    members = tiles.attach(entries, columns=["tile"])
    deduplicated = members.groupBy("tile", "node", "size", "centrality").agg(
        F.max(max_partner_size).alias("reach")
    )
    return stage(deduplicated.withColumn("component", col("node")))


def _find_unresolved_tiles(members: DataFrame) -> Lookup:
    """Return tiles that span multiple components, with the largest (`main`) and an `anchor` node.

    `n_loose` counts the unresolved members, meaning those outside the main component. The anchor
    is the node with the highest centrality among the tile's smallest components.
    """
    component_stats = members.groupBy("tile", "component").agg(
        count("*").alias("n"), F.max(struct("centrality", "node")).alias("best")
    )
    tiles = component_stats.groupBy("tile").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_loose"),
        F.max(struct("n", "component"))["component"].alias("main"),
        F.max(struct(-col("n"), "best"))["best"]["node"].alias("anchor"),
    )
    return Lookup(tiles.filter("n_loose > 0"), ["tile"], frequency="n_members")


def _compare_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return cross-component (probe, member) pairs that pass the size and bitmap filters."""
    node, size, max_partner_size, component, is_unresolved, is_probe = (
        cell[name].to_numpy()
        for name in ("node", "size", "reach", "component", "is_loose", "is_probe")
    )
    bitmaps = _fold_bitmaps(cell["bitmap"].to_pylist())
    pairs = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(is_probe):
        is_eligible = (
            ~is_probe
            & (component != component[probe])
            & (~is_unresolved | (node > node[probe]))
        )
        candidates = np.flatnonzero(
            is_eligible
            & (size <= max_partner_size[probe])
            & (size[probe] <= max_partner_size)
        )
        total_size = size[probe] + size[candidates]
        max_overlap = overlap_upper_bound(
            total_size, bitmaps[probe], bitmaps[candidates]
        )
        candidates = candidates[
            max_overlap >= _min_required_overlap(total_size, threshold)
        ]
        pairs.append([np.full(len(candidates), node[probe]), node[candidates]])
    return pa.table(list(np.concatenate(pairs, axis=1)), ["node", "other"])


def _generate_candidate_pairs(
    members: DataFrame, profiles: DataFrame, threshold: Fraction, cell_side: int
) -> DataFrame:
    """Generate pairs from a per-tile grid of unresolved members (rows) by all members (columns).

    Tiles with few unresolved members use more, narrower cells, since replicating them is cheap.
    """
    side = clamp(col("n_loose"), math.ceil(cell_side / 32), cell_side)
    n_rows, n_columns = (ceil(col(name) / side) for name in ("n_loose", "n_members"))
    node_hash = xxhash64("node")
    is_unresolved = col("component") != col("main")

    def build_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            (row * n_columns + column).alias("cell"), lit(is_probe).alias("is_probe")
        )

    column_cells = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: build_cell(row, pmod(node_hash, n_columns), False),
    )
    row_cells = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: build_cell(pmod(node_hash, n_rows), column, True),
    )
    bitmaps = profiles.select("node", "bitmap").filter("bitmap IS NOT NULL")
    cell_assignments = members.join(bitmaps, "node").select(
        *("tile", "node", "size", "reach", "component", "bitmap"),
        is_unresolved.alias("is_loose"),
        inline(
            when(is_unresolved, concat(row_cells, column_cells)).otherwise(column_cells)
        ),
    )
    return cell_assignments.groupBy("tile", "cell").applyInArrow(
        lambda cell: _compare_cell(cell, threshold), "node bigint, other bigint"
    )


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("node", "other"))
    labelled = df.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_spanning_links(
    members: DataFrame, profiles: DataFrame, threshold: Fraction, cell_side: int
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    tiles = _find_unresolved_tiles(members)
    edges, prev_comparisons = None, math.inf
    while True:
        non_anchors = tiles.attach(members, columns=["anchor"]).filter("node != anchor")
        new_edges = _verify_candidates(
            non_anchors.selectExpr("node", "anchor AS other"), profiles, threshold
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        members = stage(_with_components(non_anchors.drop("anchor"), edges))
        tiles = _find_unresolved_tiles(members)

        # More anchor rounds are only worthwhile for tiles with many unresolved members, and only
        # while each round halves the remaining comparisons.
        large_tiles = tiles.table.filter(col("n_loose") > cell_side // 8)
        (remaining_comparisons,) = large_tiles.agg(
            F.sum(col("n_loose").cast("double") * col("n_members"))
        ).first()
        if not remaining_comparisons or remaining_comparisons > prev_comparisons / 2:
            break
        prev_comparisons = remaining_comparisons
    candidates = _generate_candidate_pairs(
        tiles.attach(members), profiles, threshold, cell_side
    )
    return edges.union(_verify_candidates(candidates, profiles, threshold))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _build_profiles_and_tiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, ...]:
    """Materialize the shingle profiles, equivalence classes of identical sets, and their tiles."""
    profiles = stage(build_shingle_profiles(docs, width, threshold))
    by_fingerprint = profiles.filter("size > 0").groupBy("fingerprint")
    classes = by_fingerprint.agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_copies"),
        count("n_shared").alias("n_prefixes"),
    )
    classes = stage(classes.filter("n_copies > 1 OR n_prefixes > 0"))
    distinct_sets = profiles.filter("n_shared IS NOT NULL").join(
        classes, "node", "left_semi"
    )
    return profiles, classes, _assign_tiles(distinct_sets, threshold)


def jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, cell_side: int = CELL_SIDE
) -> DataFrame:
    """Return the edges behind `jaccard_components` as `doc_id`, a larger `other_id` and `jaccard`.

    Documents with identical shingle sets are represented by their smallest id. That id has an edge
    to each of its duplicates and to the representative of every similar set. Null ids have no edges.
    """
    exact_threshold = _to_fraction(threshold)
    with short_lived_shuffles(docs.sparkSession):
        profiles, classes, members = _build_profiles_and_tiles(
            docs, width, exact_threshold
        )
        members = _find_unresolved_tiles(members).attach(members)
        edges = _verify_candidates(
            _generate_candidate_pairs(members, profiles, exact_threshold, cell_side),
            profiles,
            exact_threshold,
        )
    ids = classes.select("node", "first_id")
    near_duplicates = edges.join(ids.toDF("other", "doc_id"), "other").join(ids, "node")
    exact_duplicates = Lookup(classes, ["fingerprint"], "n_copies").attach(
        profiles, columns=["first_id"]
    )
    endpoints = (
        "least(doc_id, first_id) AS doc_id",
        "greatest(doc_id, first_id) AS other_id",
    )
    all_edges = near_duplicates.selectExpr(*endpoints, "jaccard").union(
        exact_duplicates.selectExpr(*endpoints, "1D")
    )
    return all_edges.filter("doc_id < other_id")


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, cell_side: int = CELL_SIDE
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Two documents are connected if their sets of `width`-word shingles meet the Jaccard `threshold`.
    A shorter text forms a single shingle. Null texts and texts without words never match. Rows are
    compared by text only, so duplicate ids remain separate rows and a null id is never chosen to
    represent a component. Other columns are ignored.
    """
    exact_threshold = _to_fraction(threshold)
    with short_lived_shuffles(docs.sparkSession):
        profiles, classes, members = _build_profiles_and_tiles(
            docs, width, exact_threshold
        )
        edges = _find_spanning_links(members, profiles, exact_threshold, cell_side)
        classes = stage(_with_components(classes, edges))
        component_ids = classes.groupBy("component").agg(
            F.min("first_id").alias("component_id"), count("*").alias("n_classes")
        )
        labelled_classes = Lookup(
            component_ids, ["component"], frequency="n_classes"
        ).attach(classes)
        labels = Lookup(labelled_classes, ["fingerprint"], frequency="n_copies")
    # Empty sets have a null fingerprint. Fall back to the node id to avoid skew on null join keys.
    join_key = coalesce("fingerprint", col("node").cast("string").cast("binary"))
    labelled = labels.attach(
        profiles.withColumn("fingerprint", join_key), "left", ["component_id"]
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per component and preserving all columns.

    An id is retained only if it equals the `component_id` of all its rows, in which case one row is
    kept per distinct text. Rows with a null id are always retained.
    """
    components = jaccard_components(docs, width, threshold).filter("doc_id IS NOT NULL")
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    dedup_status = components.groupBy(doc_id).agg(
        expr("bool_and(doc_id = component_id) AS stays"), count("*").alias("n_rows")
    )
    dedup_status = stage(dedup_status.filter("NOT stays OR n_rows > 1"))
    unique_docs = Lookup(dedup_status.select("doc_id"), ["doc_id"]).omit(docs)
    if (duplicate_ids := dedup_status.filter("stays").select("doc_id")).isEmpty():
        return unique_docs
    duplicate_id_docs = Lookup(duplicate_ids, ["doc_id"]).pick(docs)
    return unique_docs.unionByName(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))
