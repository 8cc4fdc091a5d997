"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a hash of the document id and child name gives every child an exponential draw with rate equal to its
weight, and the smallest draw is selected (based on Weil et al., "CRUSH", SC 2006). A child's draw is independent of
its siblings, so a document only moves into or out of a subtree whose weight changed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import doc_id, bind_once, get_column_refs
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_number

_LEVELS = ("region", "rack", "shard")
_HASH_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. It receives documents in proportion to its weight; weight 0 drains it."""

    number: int
    region: int
    rack: int
    weight: float = 1.0
    expansion: int = 0

    @property
    def way(self) -> tuple[int, int, int, int]:
        """The path from the root to this shard. Each expansion gets its own region subtree."""
        return self.expansion, self.region, self.rack, self.number


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``num_shards - 1``, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, rack // racks_per_region, rack)
        for shard_id, rack in enumerate(racks)
    ]


def add_shard(
    tree: Sequence[Shard], region: int, rack: int, weight: float = 1.0
) -> list[Shard]:
    """Return the tree with one shard added, such that documents move only to the new shard.

    Simply increasing the rack and region weights would also move documents to their existing shards. Instead, the
    expansion is attached at the root, leaving existing weights unchanged (Wang et al., "MAPX", FAST 2020).
    """
    max_shard_id = max(shard.number for shard in tree)
    max_expansion = max(shard.expansion for shard in tree)
    return [*tree, Shard(max_shard_id + 1, region, rack, weight, max_expansion + 1)]


def compute_placement(key: Column, tree: Sequence[Shard]) -> Column:
    """Map a key to a struct of ``region``, ``rack`` and ``shard``. Null is treated like any other key."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError("shard numbers must differ and weights must not be negative")
    active_shards = sorted(
        (shard for shard in tree if shard.weight > 0), key=lambda shard: shard.way
    )
    if not active_shards:
        raise ValueError("at least one shard must have a positive weight")
    schema = "string"
    for _ in _LEVELS:
        schema = f"array<struct<number: int, name: string, weight: double, children: {schema}>>"
    return _descend_tree(
        key, F.from_json(F.lit(json.dumps(_build_nodes(active_shards, 0))), schema), []
    )


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, the zero-based position within the shard in id order.

    Placement depends only on ``doc_id`` and the tree, so texts may be null, empty, long or duplicated. Rows with the
    same id (including null) share a shard but get distinct slots; null ids sort first. Input columns with the same
    names as the four outputs are replaced, and all others are preserved. Empty input gives empty output. Slots are
    computed with a range-partitioned sort, so no task holds an entire shard.
    """
    assigned = docs.select(
        F.struct("*").alias("row"),
        doc_id(),
        compute_placement(doc_id(), tree).alias("place"),
    )
    # Break ties between duplicate ids by content hash to keep the order deterministic.
    assigned = assigned.select(
        "row", "doc_id", "place.*", F.xxhash64(F.to_json("row")).alias("content")
    )
    numbered, _ = with_row_number(assigned, ["shard", "doc_id", "content"], "number")
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    slot = (F.col("number") - F.col("first")).alias("slot")
    return skew_join(numbered, shard_offsets, "shard").select(
        *get_column_refs(docs, [*_LEVELS, "slot"], "row"), *_LEVELS, slot
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write documents as Parquet to the new directory ``path``, partitioned by ``region``, ``rack`` and ``shard``."""
    assigned = docs.select(
        F.struct("*").alias("row"), compute_placement(doc_id(), tree).alias("place")
    )
    output_df = assigned.select(*get_column_refs(docs, _LEVELS, "row"), "place.*")
    output_df.hint("rebalance", "shard").write.partitionBy(*_LEVELS).parquet(path)


def _build_nodes(shards: Sequence[Shard], level: int) -> list[dict] | None:
    if level == len(_LEVELS):
        return None
    subtrees = {
        path: list(leaves)
        for path, leaves in groupby(shards, key=lambda shard: shard.way[: level + 2])
    }
    return [
        {
            "number": path[-1],
            "name": "/".join(map(str, path)),
            "weight": sum(shard.weight for shard in leaves),
            "children": _build_nodes(leaves, level + 1),
        }
        for path, leaves in subtrees.items()
    ]


def _descend_tree(key: Column, children: Column, path: list[Column]) -> Column:
    if len(path) == len(_LEVELS):
        return F.struct(
            *(node_id.alias(level) for node_id, level in zip(path, _LEVELS))
        )

    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], key), 64 - _HASH_BITS) + 0.5
        ) / 2.0**_HASH_BITS
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"), index.alias("index")
        )

    selected_child = F.get(
        children, F.array_min(F.transform(children, score_child))["index"]
    )
    return bind_once(
        selected_child,
        lambda node: _descend_tree(key, node["children"], [*path, node["number"]]),
    )
