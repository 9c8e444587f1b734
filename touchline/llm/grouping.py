"""Build edges within candidate groups and compute connected components without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchline.llm.tiles import Tile, replicate_to_tiles, map_tiles
from touchline.operators.components import connected_components
from touchline.operators.skew import skew_safe_join
from touchline.sources.scratch import materialize

# A matcher takes a tile's payloads and returns a function from (row index, candidate indices) to a match mask.
Matcher = Callable[[np.ndarray], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_ROWS = 512
_BLOCK_BYTES = 4 << 20
_LINKS_PER_TASK = 2_000_000


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges from ``left`` to ``right``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def components_of(edges: DataFrame, links_per_task: int = _LINKS_PER_TASK) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots have no output row.

    ``edges`` holds its endpoints in ``node`` and ``root``. Each task first contracts a bounded partition of the
    edges with union-find, so few distributed iterations are needed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
            nodes, endpoints = np.unique(
                np.concatenate(edge_arrays), return_inverse=True
            )
            roots = nodes[union_find(len(nodes), *endpoints.reshape(-1, 2).T)]
            yield pa.record_batch({"node": nodes, "root": roots})

    non_loop_edges = edges.select("node", "root").filter("node != root")
    partitioned_edges = non_loop_edges.repartition(
        non_loop_edges.count() // links_per_task + 1
    )
    return connected_components(
        partitioned_edges.mapInArrow(contract_partition, "node bigint, root bigint")
    )


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all matching pairs within each group.

    ``members`` is a materialized table of ``group``, ``node`` and a binary ``payload``. Each group is hash-partitioned
    into bounded blocks, and its smallest node, the *pivot*, is replicated to every block. One pass resolves
    single-block groups, and groups of any size whose members all connect to the pivot. Only members not connected
    to the pivot (``strays``) are compared with the other blocks, in a second, tiled pass.
    """
    # Fraction of a block that a row occupies. Capped at half so that any two rows fit together, however large.
    load = least(
        greatest(lit(1 / block_rows), length("payload") / _BLOCK_BYTES), lit(0.5)
    )
    group_stats = members.groupBy("group").agg(
        ceil(F.sum(load)).alias("blocks"), F.min("node").alias("pivot")
    )
    large_groups = materialize(group_stats.filter("blocks > 1"))
    annotated = skew_safe_join(members, large_groups, ["group"]).fillna(1, ["blocks"])

    pivot_blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    )
    block = explode(pivot_blocks.otherwise(array(pmod(xxhash64("node"), "blocks"))))
    blocked = annotated.select("group", "node", "payload", block.alias("block"))
    edges = materialize(
        map_tiles(
            blocked,
            ["group", "block"],
            _make_tile_search(matcher),
            ["group", "node", "root"],
        )
    )
    if large_groups.isEmpty():
        return edges

    roots = (
        skew_safe_join(edges, large_groups, ["group"], "semi")
        .groupBy("group", "node")
        .agg(F.min("root").alias("root"))
    )
    labeled = materialize(
        annotated.filter("blocks > 1")
        .join(roots, ["group", "node"], "left")
        .select(
            "group",
            "node",
            "payload",
            coalesce("root", "node").alias("root"),
            "pivot",
            load.alias("load"),
        )
    )
    is_unresolved = col("root") != col("pivot")
    block_counts = labeled.groupBy("group").agg(
        ceil(F.sum(when(is_unresolved, col("load")))).alias("strays"),
        ceil(F.sum(when(~is_unresolved, col("load")))).alias("settled"),
    )
    node_hash = xxhash64("node")
    block = when(is_unresolved, pmod(node_hash, "strays")).otherwise(
        col("strays") + pmod(node_hash, "settled")
    )
    num_partners = col("strays") + when(is_unresolved, col("settled")).otherwise(0)
    tiled = replicate_to_tiles(
        skew_safe_join(labeled, materialize(block_counts), ["group"]),
        block,
        num_partners,
    )
    tile_rows = tiled.select("group", "low", "high", "node", "root", "payload")
    tile_edges = map_tiles(
        tile_rows,
        ["group", "low", "high"],
        _make_tile_search(matcher),
        ["group", "node", "root"],
    )
    return edges.union(materialize(tile_edges))


def _make_tile_search(matcher: Matcher) -> Callable[[Tile], np.ndarray]:
    def search_tile(tile: Tile) -> np.ndarray:
        """Return (group, old root, new root) for merged components. Rows in the same component are never compared."""
        initial_roots = tile.get("root", tile["node"])
        roots = initial_roots.copy()
        is_match = matcher(tile["payload"])
        for row in range(1, len(roots)):
            candidates = np.flatnonzero(roots[:row] != roots[row])
            if len(candidates) and len(
                matches := candidates[is_match(row, candidates)]
            ):
                min_root, *merged_roots = sorted({roots[row], *roots[matches].tolist()})
                for old_root in merged_roots:
                    roots[roots == old_root] = min_root
        changed = roots != initial_roots
        return np.column_stack(
            [tile["group"][changed], initial_roots[changed], roots[changed]]
        )

    return search_tile
