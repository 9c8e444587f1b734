from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    reference_connected_components,
    random_text,
    create_texts_df,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import rows
from touchline.llm import superminhash
from touchline.llm.grouping import components_of, link_within_groups
from touchline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from touchline.llm.prefix_filter import prefix_filter_buckets
from touchline.llm.queries import near_duplicate_documents, read_corpus_table
from touchline.sources.tables import create_control_table

SETS_SCHEMA = "node bigint, elements array<bigint>"


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_into_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(documents: list[tuple[int, str | None]]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in documents}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 7 * overlap >= 3 * (len(sets[a]) + len(sets[b]))
    ]
    return sorted(
        (node, len(sets[node]), root, node == root)
        for node, root in reference_connected_components(sets, edges).items()
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_early_stopping_matches_full_permutation_signature():
    rng, signature_size = np.random.default_rng(1), 16
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 2, 7, 40, 500)]
    for elements, signature in zip(
        sets, superminhash.compute_signatures(sets, signature_size), strict=True
    ):
        min_hashes = [np.iinfo(np.int64).max] * signature_size
        for element in elements.reshape(-1, 1):
            permutation = list(range(signature_size))
            for rank in range(signature_size):
                (swap_index,), (hash_value,) = superminhash._step(
                    element, rank, signature_size
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                min_hashes[permutation[rank]] = min(
                    min_hashes[permutation[rank]], hash_value
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (2000, 40), np.uint64)
    left, right = (
        superminhash.compute_signatures(list(part), 240)
        for part in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.002)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 240


def test_case_folding_and_whitespace_splitting_are_ascii_only():
    texts = [
        "A b\tC",
        " a\x0bB\r\nc ",
        "a b\xa0c",
        "ä b c",
        "Ä b c",
        "a b\x1cc",
        "b a c",
    ]
    sets = [
        tuple(hashes)
        for hashes in superminhash.shingle_sets(pa.array(texts, pa.large_string()), 5)
    ]
    assert sets[0] == sets[1] and len(set(sets)) == 6


@pytest.mark.parametrize("block_rows", [512, 7])
def test_groups_match_brute_force_for_any_block_size(spark, block_rows):
    rng = random.Random(3)
    template = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(70)]
        + chain
        + [random_text(rng, 30)] * 40
    )
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)]
    at_threshold = ["a b c d e f g h", "a b c d e f g"]
    below_threshold = ["1 2 3 4 5 6 7", "1 2 3 4 5 6"]
    texts += [
        *at_threshold,
        *below_threshold,
        "x y",
        "X  Y",
        "x y z",
        None,
        None,
        "",
        " \n",
    ]
    rng.shuffle(texts)
    result_df = near_duplicate_groups(
        create_texts_df(spark, texts), SimilarityConfig(block_rows=block_rows)
    )
    assert rows(result_df) == brute_force_groups(list(enumerate(texts)))


def test_near_duplicate_documents_query_matches_brute_force(spark, sample_dir):
    documents = rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert rows(near_duplicate_documents(spark, sample_dir)) == brute_force_groups(
        documents
    )


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 300_000)
    documents = [
        (1, long_text),
        (2, f"{long_text} end"),
        (-3, "a b"),
        (-3, "a b"),
        (4, "a b"),
        (5, None),
        (5, None),
        (6, ""),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [*documents, (None, "a b")]),
        "kept",
        "payload",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id") == [(-3,), (1,), (5,), (6,), (None,)]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).isEmpty()


def test_comparison_count_is_linear_for_large_dense_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(payloads):
        assert len(payloads) < 60
        return lambda row, candidates: comparison_count.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "X'00' AS payload"
    )
    edges_df = link_within_groups(members_df, match_all, block_rows=20)
    assert rows(edges_df, "node", "root") == [(node, 0) for node in range(1, 3000)]
    assert comparison_count.value < 3000 * 20


@pytest.mark.parametrize("threshold", [0.6, 0.75, 1.0])
def test_prefix_filter_puts_every_similar_pair_in_shared_bucket(spark, threshold):
    rng = random.Random(6)
    bases = [rng.sample(range(60), rng.randint(1, 16)) for _ in range(40)]
    sets = [
        set(),
        *(
            {x for x in base if rng.random() < 0.9} | {rng.randrange(8)}
            for base in bases
            for _ in range(5)
        ),
    ]
    df = create_control_table(
        spark, [*enumerate(map(list, sets)), (7, list(sets[7]))], SETS_SCHEMA
    )
    buckets_by_node = [set() for _ in sets]
    for bucket, node in rows(prefix_filter_buckets(df, threshold)):
        buckets_by_node[node].add(bucket)
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left & right) / len(left | right) >= threshold
    ]
    assert similar_pairs and all(
        buckets_by_node[a] & buckets_by_node[b] for a, b in similar_pairs
    )


@pytest.mark.parametrize("own", [100, 20])
def test_prefix_filter_buckets_only_near_duplicates_despite_shared_boilerplate(
    spark, own
):
    sets = [
        [*range(80), *range(1000 * node, 1000 * node + own)] for node in range(1, 601)
    ]
    df = create_control_table(
        spark, enumerate([*sets, sets[3][:-2], sets[500][1:]]), SETS_SCHEMA
    )
    assert rows(prefix_filter_buckets(df, 0.75)) == [
        (3, 3),
        (3, 600),
        (500, 500),
        (500, 601),
    ]


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    result_df = components_of(
        create_control_table(spark, edges, "node bigint, root bigint"),
        links_per_task=30,
    )
    assert rows(result_df) == sorted(
        item
        for item in reference_connected_components(range(200), edges).items()
        if item[0] != item[1]
    )
