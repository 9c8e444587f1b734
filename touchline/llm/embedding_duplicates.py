"""Group near-duplicate embeddings by cosine similarity, using locality-sensitive hashing (LSH).

Each LSH table hashes a vector to the signs of its dot products with random hyperplanes (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Buckets are searched tile by tile in two passes:

1. A 32-byte *sketch* of additional sign bits is shuffled to every table to find candidate neighbors.
2. The full vector is shuffled only to tables with candidates, for exact comparison. Most vectors skip this pass.

A pair is counted only in the first table where it collides, so tiles can emit counts and a spanning forest
instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    exists,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from touchline.llm.frames import broadcast_if_small, column, is_finite_vector
from touchline.llm.grouping import components_of, union_find
from touchline.llm.superminhash import mix64
from touchline.llm.tiles import Tile, replicate_to_tiles, map_tiles, binary_to_matrix
from touchline.operators.skew import skew_safe_join
from touchline.sources.scratch import materialize

BLOCK_ROWS = 1024

# Hash codes are sized for about this many vectors per bucket, which one matrix product can compare.
_TARGET_BUCKET_ROWS = 256
_LEAST_BITS, _MOST_BITS = 4, 31
# Sign bits per sketch, and the fraction of the miss rate allocated to the sketch filter rather than the tables.
_SKETCH_BITS, _SKETCH_MISSES = 256, 0.1


def embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 1e-5,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and they have the
    same value in the ``within`` column. There are no false positives, and a pair exactly at the threshold is missed
    with probability ``miss_rate``, regardless of input size.

    A row has no links if its ID or ``within`` value is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are not compared. Duplicate rows are linked to each other;
    different vectors with the same ID are not distinguished. Other columns are ignored, and empty input returns
    an empty result.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    group_key = column(within).cast("string") if within else lit("")
    scope = concat(size(column(vector)).cast("string"), lit(":"), group_key)
    df = vectors.select(column(key).cast("bigint"), column(vector), scope).toDF(
        "vec_id", "vector", "scope"
    )
    is_valid_vector = is_finite_vector(col("vector")) & exists(
        "vector", lambda x: x != 0
    )
    is_eligible = is_valid_vector & expr("scope IS NOT NULL AND vec_id IS NOT NULL")
    # Deduplicate identical vectors into a single node, weighted by its row count.
    digest = unhex(sha2(concat(col("vector").cast("string"), "scope"), 256))
    df = materialize(df.withColumn("digest", when(is_eligible, digest)))
    agg_exprs = (
        "min(vec_id) AS node",
        "count(*) AS weight",
        "first(scope) AS scope",
        "first(vector) AS vector",
    )
    nodes = materialize(
        df.dropna(subset="digest").groupBy("digest").agg(*map(expr, agg_exprs))
    )

    matches = materialize(
        _search_lsh_tables(nodes, threshold, miss_rate, seed, block_rows)
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results = nodes.join(link_counts, "node", "left").join(
        components_of(matches), "node", "left"
    )
    results = results.selectExpr(
        "digest",
        "weight - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    return skew_safe_join(df, results, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash code that keep buckets small, and the number of tables needed to meet ``miss_rate``."""
    num_bits = min(
        max((num_vectors // _TARGET_BUCKET_ROWS).bit_length(), _LEAST_BITS), _MOST_BITS
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability <= ``miss_rate``."""
    p_flip = math.acos(threshold) / math.pi
    p_tail = 0.0
    for distance in range(_SKETCH_BITS, 0, -1):
        p_tail += (
            math.comb(_SKETCH_BITS, distance)
            * p_flip**distance
            * (1 - p_flip) ** (_SKETCH_BITS - distance)
        )
        if p_tail > miss_rate:
            return distance
    return 0


def _search_lsh_tables(
    nodes: DataFrame, threshold: float, miss_rate: float, seed: int, block_rows: int
) -> DataFrame:
    """Return rows with a ``node``, a partial weighted count of its ``links``, and a ``root`` it is connected to."""
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    num_bits, num_tables = choose_lsh_params(
        max_scope_size, threshold, (1 - _SKETCH_MISSES) * miss_rate
    )
    hashed = nodes.withColumn(
        "signs", _compute_sign_hashes(col("vector"), num_bits, num_tables, seed)
    )
    signatures = materialize(
        hashed.select("node", "weight", "scope", "vector", "signs.*")
    )

    # Bucket hash collisions only add candidates to verify.
    entries = signatures.select("*", posexplode("codes").alias("table", "code"))
    sketches = entries.select(
        "table", xxhash64("scope", "code").alias("bucket"), "node", "sketch"
    )
    sketch_filter = _make_sketch_filter(
        max_hamming_distance(threshold, _SKETCH_MISSES * miss_rate)
    )
    candidates = _search_buckets(
        sketches,
        ["table", "bucket"],
        block_rows,
        sketch_filter,
        ["node", "table", "partners"],
    )
    # Skip tables where a vector has the same neighbors as in an earlier table, since they add no new pairs.
    first_tables = candidates.groupBy("node", "partners").agg(
        F.min("table").cast("int").alias("table")
    )
    probes = materialize(first_tables.select("node", "table").distinct())

    probe_vectors = (
        signatures.drop("sketch")
        .join(broadcast_if_small(probes), "node")
        .withColumn("code", get("codes", "table"))
    )
    verify = _make_cosine_verifier(threshold)
    return _search_buckets(
        probe_vectors,
        ["scope", "table", "code"],
        block_rows,
        verify,
        ["node", "links", "root"],
    )


def _search_buckets(
    entries: DataFrame,
    bucket: list[str],
    block_rows: int,
    search: Callable[[Tile], np.ndarray],
    outputs: list[str],
) -> DataFrame:
    block_counts = entries.groupBy(*bucket).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    sized = skew_safe_join(
        entries, materialize(block_counts.filter("blocks > 1")), bucket
    ).fillna(1, ["blocks"])
    tiled = replicate_to_tiles(
        sized, pmod(xxhash64("node"), "blocks"), col("blocks")
    ).drop("blocks")
    return map_tiles(tiled, [*bucket, "low", "high"], search, outputs)


def _compute_sign_hashes(
    vector: Column, num_bits: int, num_tables: int, seed: int
) -> Column:
    def project_to_signs(
        unit_vectors: np.ndarray, stream_id: int, num_planes: int
    ) -> np.ndarray:
        return (
            unit_vectors
            @ np.random.default_rng([seed, stream_id]).standard_normal(
                (unit_vectors.shape[1], num_planes)
            )
            > 0
        )

    @arrow_udf("codes array<int>, sketch binary")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.empty((len(vectors), num_tables), np.int32)
        sketches = np.empty((len(vectors), _SKETCH_BITS), bool)
        for length in np.unique(lengths):
            unit_vectors = _normalize_rows(
                vectors.filter(lengths == length)
                .flatten()
                .to_numpy()
                .reshape(-1, length)
            )
            sketches[lengths == length] = project_to_signs(
                unit_vectors, num_tables, _SKETCH_BITS
            )
            for table in range(num_tables):
                codes[lengths == length, table] = project_to_signs(
                    unit_vectors, table, num_bits
                ) @ (1 << np.arange(num_bits))
        code_lists = pa.ListArray.from_arrays(
            np.arange(len(codes) + 1, dtype=np.int32) * num_tables, codes.reshape(-1)
        )
        packed_sketches = pa.array(
            map(bytes, np.packbits(sketches, axis=1)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [code_lists, packed_sketches], ["codes", "sketch"]
        )

    return hash_vectors(vector)


def _make_sketch_filter(max_distance: int) -> Callable[[Tile], np.ndarray]:
    def find_candidates(tile: Tile) -> np.ndarray:
        """Return each node whose sketch is within ``max_distance`` of others, with a checksum of those neighbors."""
        signs = (
            np.unpackbits(binary_to_matrix(tile["sketch"], np.uint8), axis=1).astype(
                np.float32
            )
            * 2
            - 1
        )
        low, high = _split_tile_blocks(tile)
        is_near = signs[low] @ signs[high].T >= _SKETCH_BITS - 2 * max_distance
        is_near &= low[:, None] != high
        # Node hashes are positive and small enough to sum exactly in floating point.
        node_hashes = (mix64(tile["node"].astype(np.uint64)) >> 24) + 1.0
        checksums = np.zeros(len(node_hashes), np.int64)
        checksums[low], checksums[high] = (
            is_near @ node_hashes[high],
            node_hashes[low] @ is_near,
        )
        return np.column_stack([tile["node"], tile["table"], checksums])[checksums > 0]

    return find_candidates


def _make_cosine_verifier(threshold: float) -> Callable[[Tile], np.ndarray]:
    def verify(tile: Tile) -> np.ndarray:
        unit_vectors = _normalize_rows(np.stack(tile["vector"]))
        low, high = _split_tile_blocks(tile)
        is_linked = unit_vectors[low] @ unit_vectors[high].T >= threshold
        left, right = np.nonzero(is_linked)
        left, right = low[left], high[right]
        if tile["low"][0] == tile["high"][0]:
            left, right = left[left < right], right[left < right]
        for codes in np.stack(tile["codes"]).T[: tile["table"][0]]:
            is_new = codes[left] != codes[right]
            left, right = left[is_new], right[is_new]

        nodes, weights = tile["node"], tile["weight"]
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        return np.column_stack(
            [nodes, link_counts, nodes[union_find(len(nodes), left, right)]]
        )[link_counts > 0]

    return verify


def _split_tile_blocks(tile: Tile) -> list[np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical when a block is compared with itself."""
    return [np.flatnonzero(tile["block"] == tile[side]) for side in ("low", "high")]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
