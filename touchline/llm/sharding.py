"""Uniform random shuffle into exactly sized shards, using only Spark SQL.

The method is from Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (SPAA 2003). Rows
move from source *blocks* to *targets*. The number of rows each block sends to each target is sampled from the
multivariate hypergeometric distribution, which those counts follow under a uniform permutation. Each block is then
permuted and split by its counts, the rows are exchanged, and each target is permuted again.

Blocks are hash buckets rather than input splits, so a retried task sees exactly the rows that were counted. A shard
consists of several targets, so no task has to sort a whole shard. Each block and each target gets its own task,
and the communication matrix is sampled on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.frames import column, prefix_scan
from touchline.llm.hypergeometric import multivariate_hypergeometric
from touchline.sources.scratch import materialize

# A block is skewed if it exceeds twice the mean block size by this many rows, which won't happen by chance.
_SPARE_ROWS = 100


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    seed: int = 0,
    blocks: int | None = None,
) -> DataFrame:
    """Add or replace the columns ``shard`` (zero-based) and ``slot`` (contiguous from 0 within each shard).

    Shard sizes differ by at most one row. The order depends only on ``seed``, ``key`` and ``blocks``, not on the
    input layout. ``blocks`` sets the parallelism and defaults to the session's shuffle partition count.
    Every row gets a unique slot regardless of content, even with a null or duplicate key. A hot key that skews a
    block is salted across all blocks, and only then does the layout matter. Empty input yields empty output.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, got {shards}")
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = (blocks - 1).bit_length()
    num_targets = shards * math.ceil(blocks / shards)

    payload_cols = [column(name) for name in df.drop("shard", "slot").columns]
    hashed = df.select(
        struct(*payload_cols).alias("row"),
        xxhash64(lit(seed), column(key)).alias("draw"),
    )
    bucketed, counts = assign_random_blocks(hashed, 1 << depth)
    matrix = communication_matrix(counts, depth, num_targets, seed)

    # Break ties between rows with the same key by content hash, so that retries are deterministic.
    block_window = Window.partitionBy("block").orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    permuted = bucketed.repartitionById(1 << depth, "block").withColumn(
        "place", row_number().over(block_window) - 1
    )
    routed = _with_target(
        permuted, matrix.repartitionById(1 << depth, "block"), num_targets
    )

    # Targets are assigned to shards round-robin, and the first ``total % num_targets`` get one extra row.
    shard = f"target % {shards}"
    target_rank = f"(target div {shards})"
    extra_rows = f"(total % {num_targets} + {shards - 1} - {shard}) div {shards}"
    first_slot = expr(
        f"{target_rank} * (total div {num_targets}) + least({target_rank}, {extra_rows})"
    )
    target_window = Window.partitionBy("target").orderBy(
        xxhash64("draw", "place"), "block", "place"
    )
    slot = first_slot + row_number().over(target_window) - 1
    exchanged = routed.repartitionById(num_targets, "target")
    return exchanged.select("row.*", expr(shard).alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new Parquet directory per shard. Each file contains sorted runs of consecutive slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_random_blocks(hashed: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``block`` hashed from ``draw``, and partial ``count`` rows that sum to each block's size.

    Many identical ``draw`` values skew a block, in which case its rows are salted individually. Duplicate rows
    differ only by input position, so the salted rows are materialized before they are counted.
    """
    block = pmod(xxhash64("draw"), lit(blocks)).cast("int")
    bucketed = hashed.withColumn("block", block)
    counts = materialize(bucketed.groupBy("block").count())
    skew_threshold = counts.agg(2 * F.sum("count") / blocks + _SPARE_ROWS).scalar()
    # Fewer than half of the blocks can be skewed, which bounds this collect.
    skewed_blocks = [
        row.block for row in counts.filter(col("count") > skew_threshold).collect()
    ]
    if not skewed_blocks:
        return bucketed, counts

    is_balanced = ~col("block").isin(skewed_blocks)
    salted = bucketed.filter(~is_balanced).withColumn(
        "draw", xxhash64("draw", monotonically_increasing_id())
    )
    rehashed = materialize(salted.withColumn("block", block))
    return bucketed.filter(is_balanced).union(rehashed), counts.filter(
        is_balanced
    ).union(rehashed.groupBy("block").count())


def communication_matrix(
    counts: DataFrame, depth: int, num_targets: int, seed: int
) -> DataFrame:
    """Return the per-target row ``quotas`` for each of ``2 ** depth`` blocks, along with the ``total`` row count.

    ``counts`` holds each ``block`` with its ``count``. All blocks start in a root node whose quotas are the target
    sizes. Each node is split by sampling the quotas of its first half; the second half gets the remainder.
    """
    all_blocks = counts.sparkSession.range(1 << depth).selectExpr(
        "id AS block", "0L AS count"
    )
    sizes = (
        all_blocks.unionByName(counts)
        .groupBy("block")
        .agg(F.sum("count").alias("count"))
    )
    sizes_by_block = sort_array(collect_list(struct("block", "count")))["count"]
    nodes = sizes.agg(
        sizes_by_block.alias("sizes"), F.sum("count").alias("total")
    ).selectExpr(
        "total",
        "1L AS node",
        "sizes",
        f"transform(sequence(1, {num_targets}), target -> (total + {num_targets} - target) div {num_targets}) AS quotas",
    )
    left_quotas = multivariate_hypergeometric(
        col("quotas"), col("first_rows"), xxhash64(lit(seed), "node")
    )
    for level in reversed(range(depth)):
        nodes = _split_nodes(nodes.repartition("node"), 1 << level, left_quotas)
    return nodes.selectExpr(f"int(node - {1 << depth}) AS block", "total", "quotas")


def _split_nodes(nodes: DataFrame, half: int, left_quotas: Column) -> DataFrame:
    return (
        nodes.selectExpr(
            "*",
            f"slice(sizes, 1, {half}) AS first",
            f"slice(sizes, {half + 1}, {half}) AS second",
        )
        .selectExpr(
            "*", "aggregate(first, 0L, (so_far, size) -> so_far + size) AS first_rows"
        )
        .withColumn("sent", left_quotas)
        .selectExpr(
            "*", "zip_with(quotas, sent, (quota, gone) -> quota - gone) AS rest"
        )
        .selectExpr(
            "total",
            "stack(2, 2 * node, first, sent, 2 * node + 1, second, rest) AS (node, sizes, quotas)",
        )
    )


def _with_target(permuted: DataFrame, matrix: DataFrame, num_targets: int) -> DataFrame:
    """Assign each row a ``target`` by binary search for its ``place`` in the block's cumulative quotas."""
    ends = matrix.select(
        "block", "total", prefix_scan(col("quotas"), lambda a, b: a + b).alias("ends")
    )
    # Use a sort-merge join: the rows are already sorted by block, and the matrix may be too large to broadcast.
    routed = permuted.join(ends.hint("merge"), "block").withColumn("target", lit(0))
    for step in (1 << bit for bit in reversed(range(num_targets.bit_length()))):
        is_past_end = get("ends", col("target") + step - 1) <= col("place")
        routed = routed.withColumn(
            "target", col("target") + when(is_past_end, step).otherwise(0)
        )
    return routed.drop("ends")
