from __future__ import annotations

import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import physical_plan, rows
from touchline.llm.hypergeometric import hypergeometric
from touchline.llm.queries import document_shards, read_corpus_table
from touchline.llm.sharding import (
    communication_matrix,
    assign_random_blocks,
    shuffle_into_shards,
    write_shards,
)


def expected_shard_slots(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize(
    ("count", "shards", "blocks"), [(1003, 3, 16), (5, 24, 4), (40, 1, 1), (0, 4, 2)]
)
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, count, shards, blocks):
    assignments = rows(
        shuffle_into_shards(spark.range(count), shards, key="id", blocks=blocks)
    )
    assert [row[0] for row in assignments] == list(range(count))
    assert sorted(row[1:] for row in assignments) == expected_shard_slots(count, shards)


@pytest.mark.parametrize(
    ("balls", "good", "draws"),
    [(0, 0, 0), (9, 9, 4), (10, 7, 8), (500, 1, 20), (400, 60, 200)],
)
def test_samples_follow_hypergeometric_distribution(spark, balls, good, draws):
    sample_col = hypergeometric(
        *(lit(n).cast("bigint") for n in (balls, good, draws)), col("id")
    )
    observed = dict(
        spark.range(20_000).select(sample_col.alias("k")).groupBy("k").count().collect()
    )
    pmf = {
        k: comb(good, k) * comb(balls - good, draws - k) / comb(balls, draws)
        for k in range(draws + 1)
    }
    assert all(pmf[k] > 0 for k in observed)
    assert all(
        abs(observed.get(k, 0) - 20_000 * p) <= 4 * (20_000 * p) ** 0.5 + 1
        for k, p in pmf.items()
    )


@pytest.mark.parametrize(
    ("block_rows", "halvings", "targets"), [(50, 9, 2), (4000, 1, 500), (10**9, 4, 8)]
)
def test_communication_matrix_has_exact_marginals_and_hypergeometric_variance(
    spark, block_rows, halvings, targets
):
    num_blocks = 1 << halvings
    counts_df = spark.range(num_blocks).selectExpr(
        "id AS block", f"{block_rows}L AS count"
    )
    matrix = np.array(
        [
            row.quotas
            for row in communication_matrix(
                counts_df, halvings, targets, seed=1
            ).collect()
        ]
    )
    assert set(matrix.sum(axis=1)) == {block_rows} and set(matrix.sum(axis=0)) == {
        block_rows * num_blocks // targets
    }
    variance = block_rows / targets * (1 - 1 / targets) * (1 - 1 / num_blocks)
    assert matrix.var() == pytest.approx(
        variance, rel=3.5 * (2 / (num_blocks - 1) / (targets - 1)) ** 0.5
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def collect_assignments(df, seed):
        return np.array(rows(shuffle_into_shards(df, 4, key="id", seed=seed, blocks=8)))

    assignments = collect_assignments(spark.range(4000), 1)
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.06
    assert np.mean(assignments[1:, 1] == assignments[:-1, 1]) == pytest.approx(
        0.25, abs=0.03
    )
    assert (
        collect_assignments(spark.range(4000).repartition(5), 1) == assignments
    ).all()
    assert np.mean(
        collect_assignments(spark.range(4000), 2)[:, 1] == assignments[:, 1]
    ) == pytest.approx(0.25, abs=0.03)


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    documents = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (None, "d"),
        (4, "é" * 2_000_000),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, documents), "shard", "target", "place", "draw"
    )
    write_shards(shuffle_into_shards(df, 3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored_df.columns) == sorted([*df.columns, "slot"])
    assert rows(stored_df, "doc_id", "text", "target") == rows(
        df, "doc_id", "text", "target"
    )
    assert rows(stored_df, "shard", "slot") == expected_shard_slots(len(documents), 3)


def test_skewed_draw_value_is_spread_across_all_blocks(spark):
    assigned_df, counts_df = assign_random_blocks(
        spark.range(48_000).selectExpr("if(id % 3 = 0, 0, id) AS draw"), 16
    )
    block_sizes = rows(assigned_df.groupBy("block").count())
    assert block_sizes == rows(counts_df.groupBy("block").sum("count"))
    # The skewed block's 18,000 rows are spread across all blocks; every other block also keeps its own 2,000.
    assert sorted(size for _, size in block_sizes) == pytest.approx(
        [1125] + [3125] * 15, rel=0.1
    )


def test_rows_with_null_and_duplicate_hot_keys_are_preserved_and_evenly_distributed(
    spark,
):
    keys_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS doc_id"
    )
    df = with_conflicting_columns(keys_df, "draw")
    assignments = rows(
        shuffle_into_shards(df, 4, blocks=16), "shard", "slot", "doc_id", "draw"
    )
    assert [row[:2] for row in assignments] == expected_shard_slots(6000, 4)
    assert Counter(row[2:] for row in assignments) == Counter(
        rows(df, "doc_id", "draw")
    )
    for hot_key in (None, -1):
        half_shard_counts = Counter(
            (shard, slot // 750)
            for shard, slot, key, _ in assignments
            if key == hot_key
        )
        assert list(half_shard_counts.values()) == pytest.approx([250] * 8, abs=50)


def test_sharding_uses_two_exchanges_and_equal_sized_partitions(spark):
    sharded_df = shuffle_into_shards(spark.range(1200), 3, key="id", blocks=4)
    assert [
        size for _, size in sharded_df.groupBy(spark_partition_id()).count().collect()
    ] == [200] * 6
    exchanges = re.findall(
        r"Exchange (\w+)", physical_plan(sharded_df).partition("Range")[0]
    )
    assert exchanges == ["shufflepartitionidpassthrough"] * 2


def test_document_shards_computes_checksums_without_python_udfs(spark, sample_dir):
    shards_df = document_shards(spark, sample_dir)
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "Broadcast")
        if node in physical_plan(shards_df)
    ]
    documents = rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = rows(shards_df)
    assert [row[:3] for row in actual] == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert sorted(row[4:6] for row in actual) == expected_shard_slots(
        len(documents), 24
    )
