"""Tests that skew-safe plans match their plain equivalents and distribute hot keys across tasks."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, median

from tests.support import (
    assert_same_rows,
    largest_task_share,
    collect_rows,
    count_shuffled_rows,
)
from zonecast.operators.features import MunicipalLead
from zonecast.operators.neighbours import settled_links
from zonecast.plans import ordered, running
from zonecast.plans.components import connected_components
from zonecast.plans.hot_keys import (
    estimate_key_counts,
    find_hot_keys,
    apply_with_hot_key_split,
)
from zonecast.plans.lookup import Lookup
from zonecast.plans.proximity import (
    cluster_within_radius,
    find_linked_cells,
    find_neighbourhoods,
    aggregate_within_radius,
)
from zonecast.plans.running import Running
from zonecast.plans.staging import (
    run_concurrently,
    create_scratch_folder,
    short_lived_scratch,
    stage,
)
from zonecast.session import HOT_KEY_MIN_ROWS_CONF


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 accounts for half of the rows."""
    return spark.range(0, 12_000, 1, 16).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 301) AS key",
        "double(pmod(hash(id), 2000)) AS value",
    )


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    before_dir = create_scratch_folder(spark, "kept")
    with short_lived_scratch():
        scoped_dirs = [create_scratch_folder(spark, "direct")]
        scoped_dirs += run_concurrently(
            spark, lambda: create_scratch_folder(spark, "threaded")
        )
    after_dir = create_scratch_folder(spark, "kept")
    assert [Path(f).exists() for f in (before_dir, *scoped_dirs, after_dir)] == [
        True,
        False,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(400).selectExpr("id % 200 AS key", "id AS payload")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    assert_same_rows(Lookup(lookup_df, ["key"]).attach(skewed, how), expected)


@pytest.mark.parametrize("frequency", [None, "count"])
def test_salted_lookup_distributes_duplicate_rows(skewed, as_if_large, frequency):
    duplicates_df = skewed.select("key")
    counts_df = duplicates_df.groupBy("key").count()
    assert largest_task_share(duplicates_df.join(counts_df, "key")) > 0.5
    assert (
        largest_task_share(Lookup(counts_df, ["key"], frequency).attach(duplicates_df))
        < 0.3
    )


def test_municipal_lead_join_distributes_skewed_city(skewed, as_if_large):
    zones_df = skewed.selectExpr("string(key) AS city", "string(id) AS zone")
    municipal_df = zones_df.selectExpr(
        "*", "50D AS infra_impact_score", "18D AS lat", "73D AS lon"
    )
    assert largest_task_share(MunicipalLead.of(municipal_df).join(zones_df)) < 0.3


def test_skewed_links_are_distributed_and_not_reshuffled(skewed, as_if_large):
    links_df = stage(skewed.selectExpr("id AS probe_id", "key AS part_id"))
    with settled_links(links_df) as join_links:
        joined_df = join_links(skewed.sparkSession.range(301).toDF("part_id"))
        assert joined_df.count() == 12_000 and largest_task_share(joined_df) < 0.3
        assert count_shuffled_rows(joined_df, "probe_id") == 0


def test_prefiltered_joins_match_plain_joins(spark, skewed, as_if_large):
    df = skewed.withColumn("id", F.expr("nullif(id, 7)"))
    lookup_df = spark.range(0, 20_000, 7)
    lookup = Lookup(lookup_df, ["id"])
    assert_same_rows(
        lookup.pick(df), collect_rows(df.join(lookup_df, "id", "left_semi"))
    )
    assert_same_rows(
        lookup.omit(df), collect_rows(df.join(lookup_df, "id", "left_anti"))
    )
    assert lookup.sift(df).count() < 1.1 * 12_000 / 7


def test_lookup_broadcasts_only_within_threshold(spark, skewed, settings, capsys):
    lookup_df = spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS payload")
    for threshold, is_salted in (("1m", False), ("20k", True)):
        settings(
            {
                "spark.sql.autoBroadcastJoinThreshold": threshold,
                HOT_KEY_MIN_ROWS_CONF: "1000",
            }
        )
        Lookup(lookup_df, ["key"]).attach(skewed).explain()
        assert ("_salt" in capsys.readouterr().out) == is_salted


def test_hot_keys_must_meet_share_and_row_count_thresholds(skewed, settings):
    assert find_hot_keys(estimate_key_counts(skewed, ["key"])) is None
    settings({HOT_KEY_MIN_ROWS_CONF: "1"})
    flagged_rows = apply_with_hot_key_split(
        skewed,
        ["key"],
        ordinary=lambda df: df.selectExpr("id", "key", "false AS is_hot"),
        hot=lambda df: df.selectExpr("id", "key", "true AS is_hot"),
    ).collect()
    assert sorted(row.id for row in flagged_rows) == list(range(12_000))
    assert all(row.is_hot == (row.key == 0) for row in flagged_rows)


def test_range_slices_distribute_hot_key(skewed, as_if_large):
    assert largest_task_share(running.with_range_slices(skewed, ["key"], ["id"])) < 0.2


def test_running_aggregates_match_window_functions(skewed, as_if_large):
    df = skewed.withColumn("rare", F.expr("if(id % 997 = 0, value, NULL)"))
    window = Window.partitionBy("key").orderBy("id")
    frames = {
        "up_to": window,
        "from": window.rowsBetween(0, Window.unboundedFollowing),
        "whole": Window.partitionBy("key"),
    }
    agg_specs = {
        f"{aggregate.__name__}_{span}": Running(aggregate, column, span)
        for aggregate, column in ((F.sum, "value"), (F.min, "rare"), (F.max, "rare"))
        for span in frames
    }
    window_exprs = {
        name: spec.aggregate(spec.column).over(frames[spec.span])
        for name, spec in agg_specs.items()
    }
    expected = collect_rows(df.withColumns(window_exprs))
    assert_same_rows(
        running.with_running_aggregates(df, ["key"], ["id"], agg_specs), expected
    )


def test_medians_are_exact(skewed, as_if_large):
    values_by_key = defaultdict(list)
    for row in skewed.collect():
        values_by_key[row.key].append(row.value)
    expected = [
        {"key": key, "row_count": len(group), "median": statistics.median(group)}
        for key, group in values_by_key.items()
    ]
    assert_same_rows(running.compute_medians(skewed, ["key"], "value"), expected)


def test_chained_medians_match_window_functions(skewed, as_if_large):
    value_exprs = {
        "centre": F.expr("if(id % 5 > 0, value, NULL)"),
        "spread": F.expr("abs(value - centre)"),
    }
    expected_df = skewed.withColumn(
        "row_count", count("*").over(Window.partitionBy("key"))
    )
    for name, expr in value_exprs.items():
        expected_df = expected_df.withColumn(
            name, median(expr).over(Window.partitionBy("key"))
        )
    assert_same_rows(
        running.with_medians(skewed, ["key"], value_exprs), collect_rows(expected_df)
    )


def test_global_row_numbers_are_contiguous_and_ties_are_distributed(
    skewed, as_if_large
):
    numbered_rows = sorted(
        ordered.with_global_row_number(skewed, [desc("key")]).collect(),
        key=lambda row: row.place,
    )
    assert [row.place for row in numbered_rows] == list(range(1, 12_001))
    assert all(
        a.key >= b.key and a.total == 12_000
        for a, b in itertools.pairwise(numbered_rows)
    )
    assert largest_task_share(ordered.sort_with_skew_handling(skewed, ["key"])) < 0.25


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_nodes = random.Random(0).sample(range(1000), 300)
    star_edges = [(2000, n) for n in range(2001, 2200)]
    edges = [*itertools.pairwise(chain_nodes), *star_edges, (-1, -2), (-2, -1)]
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=min) == [
        {-1, -2},
        set(chain_nodes),
        set(range(2000, 2200)),
    ]
    assert all(label in members for label, members in components.items())


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def create_points_df(spark, points):
    rows = [(n, *point) for n, point in enumerate(points)]
    return spark.createDataFrame(rows, "id long, lat double, lon double")


@pytest.mark.parametrize("capacity", [4, 10_000])
def test_radius_aggregation_matches_brute_force(spark, capacity):
    rng = random.Random(0)
    points = [(rng.gauss(18.5, 0.02), rng.gauss(73.8, 0.02)) for _ in range(400)]
    points += [(18.5, 73.8)] * 100 + [(90.0, 0.0), (89.99, 120.0), (89.99, -60.0)]
    points += [(rng.gauss(0, 0.01), rng.choice((-1, 1)) * 179.995) for _ in range(30)]
    points_df = create_points_df(spark, points).selectExpr(
        "*", "1L AS found", "id AS id_sum"
    )
    neighbour_ids = [
        [n for n, b in enumerate(points) if haversine_km(a, b) <= 2] for a in points
    ]
    assert_same_rows(
        aggregate_within_radius(
            points_df, points_df, 2.0, {"found": F.sum, "id_sum": F.sum}, capacity
        ),
        [
            {"id": n, "found": len(ids), "id_sum": sum(ids)}
            for n, ids in enumerate(neighbour_ids)
        ],
    )


def test_dense_cluster_avoids_all_pairs_expansion(spark):
    rng = random.Random(0)
    points_df = create_points_df(
        spark, [(rng.gauss(18.5, 1e-3), rng.gauss(73.8, 1e-3)) for _ in range(3000)]
    )
    assert (
        find_neighbourhoods(points_df, points_df, 2.0, capacity=16).reach.count()
        < 3000 * 20
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_radius_clustering_matches_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    points = [
        (rng.uniform(-33.6, -33.2), rng.uniform(-70.9, -70.5)) for _ in range(450)
    ]
    points += [(-33.4, -70.7)] * 250 + [(90.0, 0.0), (89.99, 120.0), (89.99, -60.0)]
    points += [(rng.gauss(0, 0.03), rng.choice((-1, 1)) * 179.995) for _ in range(30)]
    expected = []
    for n, point in enumerate(points):
        neighbour_ids = {
            other for other in range(n) if haversine_km(point, points[other]) <= 2
        }
        merged_cluster = {n}.union(
            *(cluster for cluster in expected if cluster & neighbour_ids)
        )
        expected = [
            *(cluster for cluster in expected if not cluster & neighbour_ids),
            merged_cluster,
        ]

    actual = defaultdict(list)
    for row in cluster_within_radius(
        create_points_df(spark, points), 2.0, 200 if is_large else 2048
    ).collect():
        actual[row.chain].append(row.id)
    assert len(expected) > 10
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_cell_link_count_scales_with_area_not_point_count(spark):
    rng = random.Random(0)
    points = [(rng.uniform(18.5, 18.53), rng.uniform(73.8, 73.83)) for _ in range(2000)]
    assert 0 < find_linked_cells(create_points_df(spark, points), 2.0).count() < 300
