"""Test weighted shard assignment, contiguous slots and limited data movement on rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import sort_rows
from zonecast.llm import queries
from zonecast.llm.sharding import (
    Topology,
    find_moved_documents,
    build_shard_manifest,
    write_shards,
)

TOPOLOGY = Topology.regular(regions=2, racks=2, shards=4)


@pytest.fixture
def many_ids(spark):
    return spark.range(100_000).toDF("doc_id")


def assert_manifest_matches(manifest: list, rows: list[tuple]) -> None:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = ((doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded)
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_corpus(spark, corpus_dir, sample_rows):
    manifest = queries.hash_tree_shards(spark, corpus_dir).collect()
    assert_manifest_matches(manifest, sample_rows)
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {16}


def test_edge_case_rows_and_empty_input(awkward_docs, awkward_rows, no_docs):
    assert_manifest_matches(
        build_shard_manifest(awkward_docs, TOPOLOGY).collect(), awkward_rows
    )
    assert build_shard_manifest(no_docs, TOPOLOGY).collect() == []


def test_shard_sizes_are_proportional_to_weights(many_ids):
    topology = Topology(
        {"east": {"a": {0: 1, 1: 2}, "b": {2: 3, 3: 0}}, "west": {"a": {4: 4}}}
    )
    counts = dict(many_ids.groupBy(topology.shard_of(col("doc_id"))).count().collect())
    assert counts == pytest.approx(
        {0: 10_000, 1: 20_000, 2: 30_000, 4: 40_000}, rel=0.04
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(many_ids):
    for shard, topology in ((16, TOPOLOGY), (17, TOPOLOGY.grown())):
        move_counts_df = (
            find_moved_documents(many_ids, topology, topology.grown())
            .groupBy("new_shard")
            .count()
        )
        assert dict(move_counts_df.collect()) == pytest.approx(
            {shard: 100_000 / (shard + 1)}, rel=0.05
        )


def test_increasing_weight_moves_rows_only_into_that_shard_rack_or_region(many_ids):
    reweighted_topology = TOPOLOGY.with_shard("region-0", "rack-0", 0, weight=2)
    moves = (
        find_moved_documents(many_ids, TOPOLOGY, reweighted_topology)
        .drop("doc_id")
        .distinct()
        .collect()
    )
    assert moves
    for old_shard, new_shard in moves:
        into_region = old_shard >= 8 > new_shard
        into_rack = old_shard >= 4 > new_shard
        assert into_region or into_rack or new_shard == 0


def test_written_shards_match_manifest(spark, awkward_docs, tmp_path):
    write_shards(awkward_docs, TOPOLOGY, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    manifest_df = build_shard_manifest(awkward_docs, TOPOLOGY).select("doc_id", "shard")
    assert Counter(written_df.collect()) == Counter(manifest_df.collect())


@pytest.mark.parametrize(
    "racks", [{"a": {0: 1}, "b": {0: 1}}, {"a": {0: 2, 1: -1}}, {"a": {}}]
)
def test_rejects_invalid_topology(racks):
    with pytest.raises(ValueError):
        Topology({"east": racks})
