from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, rows
from touchline.llm import embedding_duplicates, queries, sql
from touchline.llm.embedding_duplicates import (
    embedding_duplicate_groups,
    max_hamming_distance,
    choose_lsh_params,
)
from touchline.llm.top_k import TopKSearch, Vectors, quantize, top_inner_products
from touchline.sources.tables import create_control_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    return [
        (query, rank, candidate, -neg_score)
        for query in query_ids
        for ranked in [
            sorted(
                (-score, n)
                for n, score in enumerate((vectors @ vectors[query]).tolist())
                if n != query
            )
        ]
        for rank, (neg_score, candidate) in enumerate(ranked[:k], 1)
    ]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_groups_match_brute_force_for_any_block_size(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 24))
    samples = centroids[
        np.r_[np.zeros(200, int), rng.integers(0, 30, 300)]
    ] + 0.28 * rng.standard_normal((500, 24))
    vectors = rng.permutation(
        np.r_[samples, samples[[0] * 40], samples[-20:], 3 * samples[-5:]]
    ).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    df = create_control_table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDINGS_SCHEMA,
    )
    result_df = embedding_duplicate_groups(df, within="label", block_rows=block_rows)
    assert rows(result_df) == brute_force_groups(vectors, labels)


def test_near_duplicate_embeddings_query_matches_brute_force(spark, sample_dir):
    _, vectors, labels = zip(
        *rows(queries.read_corpus_table(spark, sample_dir, "embeddings")), strict=True
    )
    expected = brute_force_groups(np.array(vectors), np.array(labels))
    assert rows(queries.near_duplicate_embeddings(spark, sample_dir)) == expected


def test_lsh_params_scale_with_vector_count_and_meet_miss_rate():
    lsh_params = [choose_lsh_params(count, 0.93, 1e-5) for count in (0, 10**5, 10**9)]
    assert [bits for bits, _ in lsh_params] == [4, 9, 22]
    assert all(
        (1 - (1 - math.acos(0.93) / math.pi) ** bits) ** tables <= 1e-5
        for bits, tables in lsh_params
    )


def test_max_hamming_distance_is_smallest_that_meets_miss_rate():
    distances = np.random.default_rng(3).binomial(
        256, math.acos(0.93) / math.pi, 400_000
    )
    max_distance = max_hamming_distance(0.93, 0.01)
    assert (
        (distances > max_distance).mean() <= 0.01 < (distances >= max_distance).mean()
    )


def test_shuffles_only_candidate_vectors_and_isolated_pairs_only_once(
    spark, monkeypatch
):
    original_search_buckets = embedding_duplicates._search_buckets
    shuffled_ids = []

    def spy_search_buckets(entries_df, *args):
        shuffled_ids.extend(
            rows(entries_df, "node") if "vector" in entries_df.columns else []
        )
        return original_search_buckets(entries_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_search_buckets", spy_search_buckets)
    vectors = np.random.default_rng(4).standard_normal((400, 64))
    vectors[:5] = vectors[5:10] + 0.2 * vectors[:5]
    df = create_control_table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    matched_ids = rows(embedding_duplicate_groups(df).filter("n_links = 1"), "vec_id")
    assert shuffled_ids == matched_ids == [(n,) for n in range(10)]


def test_invalid_vectors_are_not_matched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    matched = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [3e38, 3e38], 0),
        (3, [1e-44, 1e-44], 0),
    ]
    df = with_conflicting_columns(
        create_control_table(spark, matched + unmatched, EMBEDDINGS_SCHEMA),
        "scope",
        "vector",
        "kept",
    )
    expected = [(key, 3, 1, key == 1) for key, *_ in matched] + [
        (key, 0, key, True) for key, *_ in unmatched
    ]
    assert_same_rows(embedding_duplicate_groups(df, within="label").collect(), expected)
    assert embedding_duplicate_groups(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("dimensions", "spread", "block_rows"),
    [(32, 0.0, 8192), (8, 1.5, 300), (2, 0.3, 40)],
)
def test_top_k_matches_brute_force_with_many_ties(
    spark, dimensions, spread, block_rows
):
    rng = np.random.default_rng(2)
    vectors = (
        3 * rng.standard_normal((900, dimensions)) * rng.lognormal(0, spread, (900, 1))
    ).astype(np.int64)
    vectors[::3] = vectors[0]
    df = create_control_table(
        spark, enumerate(vectors.tolist()), INTEGER_VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, block_rows=block_rows
    )
    assert rows(result_df) == brute_force_top_k(vectors, range(0, 900, 10), 5)


@pytest.mark.parametrize("pruned_by", ["length", "coordinates"])
def test_pruning_skips_most_inner_products(pruned_by):
    rng = np.random.default_rng(3)
    if pruned_by == "length":
        vectors = rng.standard_normal((8000, 32)) * rng.lognormal(0, 1.5, (8000, 1))
    else:
        heavy_tailed = rng.standard_normal((8000, 16)) ** 5
        vectors = heavy_tailed / np.linalg.norm(heavy_tailed, axis=1, keepdims=True)
    quantized = (1000 * vectors).astype(np.int64)
    search = TopKSearch(Vectors(np.arange(200), quantized[:200]), k=3)
    for bucket in Vectors(np.arange(8000), quantized).buckets():
        search.visit(bucket)
    assert search.best.tolist() == [
        [query, *rest]
        for query, _, *rest in brute_force_top_k(quantized, range(200), 3)
    ]
    assert search.products < 0.2 * 200 * 8000


def test_top_k_handles_edge_case_vectors(spark):
    vectors = [
        (1, [1.0, -0.001], 0),
        (1, [1.0, -0.001], 0),
        (2, [0.5], 0),
        (2, [0.5], 0),
        (3, [], 0),
        (4, [3e38], 0),
    ]
    vectors += [
        (5, None, 0),
        (6, [1.0, None], 0),
        (7, [math.nan], 0),
        (8, [math.inf], 0),
        (None, [1.0], 0),
    ]
    df = with_conflicting_columns(
        create_control_table(
            spark, [*vectors, (9, [0.0, 1.0], None)], EMBEDDINGS_SCHEMA
        ),
        "id",
        "score",
    )
    df = df.withColumn("embedding", quantize(col("embedding"), 256))
    result_df = top_inner_products(df.filter("vec_id IN (1, 5, 6, 7)"), df, 9)
    assert rows(result_df) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 256 * 128),
        (1, 3, 3, 0),
        (1, 4, 9, -256),
    ]
    assert top_inner_products(df, df.limit(0), 3).isEmpty()
    assert top_inner_products(df.limit(0), df, 3).isEmpty()


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(sql.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir).collect(), expected)
