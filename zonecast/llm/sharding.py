"""Assign documents to shards using a weighted hierarchy of regions, racks and shards.

At each level, every child is scored by hashing the key with the child's name and scaling by its
weight, and the highest score is selected (CRUSH straw buckets; Weil et al., SC 2006). A score
depends only on the key, the child and its weight. When weights change, rows therefore move only
into subtrees that gained weight or out of subtrees that lost weight, and adding a shard in a new
region moves rows only to that shard.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    crc32,
    elt,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from zonecast.llm.batches import text_or_empty

# Number each shard's rows in this many sub-partitions, so no task processes a whole shard.
_PARTS_PER_SHARD = 1024

Rack = Mapping[int, float]
Region = Mapping[str, Rack]


def _subtree_weight(node: Mapping | float) -> float:
    return (
        sum(map(_subtree_weight, node.values())) if isinstance(node, Mapping) else node
    )


def _select_shard(key: Column, node: Mapping, path: str) -> Column:
    """Select the shard under `node` for the key. Only the selected subtree is evaluated."""
    children = [
        (name, child) for name, child in node.items() if _subtree_weight(child) > 0
    ]
    scores = []
    for name, child in children:
        hash_bits = shiftrightunsigned(xxhash64(key, lit(f"{path}/{name}")), 11)
        scores.append(log((hash_bits + 1) / float(1 << 53)) / _subtree_weight(child))
    best = array_max(array(*(struct(score, lit(i)) for i, score in enumerate(scores))))
    child_shards = [
        (
            _select_shard(key, child, f"{path}/{name}")
            if isinstance(child, Mapping)
            else lit(str(name))
        )
        for name, child in children
    ]
    return elt(best["col2"] + 1, *child_shards)


@dataclass(frozen=True)
class Topology:
    """Shard IDs and weights, grouped by region and rack. A shard with weight 0 gets no rows."""

    regions: Mapping[str, Region]

    def __post_init__(self):
        shards = self.shards()
        if len(dict(shards)) < len(shards):
            raise ValueError("A shard may lie in only one rack")
        if (
            any(weight < 0 for _, weight in shards)
            or not _subtree_weight(self.regions) > 0
        ):
            raise ValueError("Weights may not be negative, and one must be positive")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "Topology":
        """Build a uniform topology with `racks` per region, `shards` per rack and IDs from 0."""
        shard_ids = iter(range(regions * racks * shards))
        return cls(
            {
                f"region-{region}": {
                    f"rack-{rack}": {next(shard_ids): 1.0 for _ in range(shards)}
                    for rack in range(racks)
                }
                for region in range(regions)
            }
        )

    def shards(self) -> list[tuple[int, float]]:
        """Return the ID and weight of every shard."""
        racks = (rack for region in self.regions.values() for rack in region.values())
        return [shard for rack in racks for shard in rack.items()]

    def with_shard(
        self, region: str, rack: str, shard: int, weight: float = 1.0
    ) -> "Topology":
        """Return a copy with one shard added or reweighted. The region and rack may be new."""
        racks = self.regions.get(region, {})
        updated_racks = {**racks, rack: {**racks.get(rack, {}), shard: weight}}
        return Topology({**self.regions, region: updated_racks})

    def grown(self) -> "Topology":
        """Return a copy with an additional shard of weight 1 in a new region."""
        shard = max(self.shards())[0] + 1
        return self.with_shard(f"region-of-{shard}", "rack-0", shard)

    def shard_of(self, key: Column) -> Column:
        """Return the shard ID for each key. All null keys map to the same shard."""
        return _select_shard(key, self.regions, "").cast("int")


def build_shard_manifest(docs: DataFrame, topology: Topology) -> DataFrame:
    """Return each document's `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `slot` is the zero-based position within the shard. `size` is the text's length in UTF-8 bytes
    plus one for a separator. Null text is treated as empty, and duplicate rows get adjacent slots.
    Other columns are ignored.
    """
    text = text_or_empty().cast("binary")
    sharded = docs.select(
        "doc_id",
        (octet_length(text) + lit(1).cast("bigint")).alias("size"),
        crc32(text).alias("text_crc32"),
        topology.shard_of(col("doc_id")).alias("shard"),
        pmod(F.hash("doc_id"), _PARTS_PER_SHARD).alias("part"),
    )
    # The count reads only the IDs and produces a bounded number of rows per shard.
    part_counts = sharded.groupBy("shard", "part").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    first_slots = broadcast(
        part_counts.select("shard", "part", offset.alias("first_slot"))
    )

    part_window = Window.partitionBy("shard", "part").orderBy(
        "doc_id", "text_crc32", "size"
    )
    numbered = sharded.withColumn("place", row_number().over(part_window) - 1)
    return numbered.join(first_slots, ["shard", "part"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "first_slot + place AS slot"
    )


def find_moved_documents(
    docs: DataFrame, before: Topology, after: Topology
) -> DataFrame:
    """Return `doc_id`, `old_shard` and `new_shard` for documents moved by a topology change."""
    key = col("doc_id")
    old = before.shard_of(key).alias("old_shard")
    new = after.shard_of(key).alias("new_shard")
    return docs.select(key, old, new).filter("old_shard != new_shard")


def write_shards(docs: DataFrame, topology: Topology, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by `shard`."""
    sharded = docs.withColumn("shard", topology.shard_of(col("doc_id")))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
