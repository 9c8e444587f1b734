from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import configured, rows
from touchline.llm.mixing import cycled_weights, allocate_capped_targets, plan_mix
from touchline.llm.queries import source_mix
from touchline.sources.tables import create_control_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def create_weights_df(spark, weights: dict):
    return create_control_table(spark, weights.items(), "source string, weight double")


@pytest.mark.parametrize(
    ("total_epochs", "targets"),
    [
        (0.01, [6.25, 2.5, 1.25, 0]),
        (0.2, [20, 120, 60, 0]),
        (1, [20, 180, 800, 0]),
        (5, [20, 180, 1600, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, total_epochs, targets):
    source_stats = [
        ("a", 10, 5.0, 20),
        ("b", 90, 2.0, 180),
        ("c", 800, 1.0, 1600),
        ("d", 100, None, 200),
    ]
    df = create_control_table(
        spark,
        source_stats,
        "source string, source_size bigint, weight double, cap bigint",
    )
    assert [
        target
        for _, target in rows(
            allocate_capped_targets(df, total_epochs), "source", "target"
        )
    ] == targets


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    names = [
        "Z",
        "a",
        "src10",
        "src2",
        "\uff5e",
        "😀",
        *(f"m{number}" for number in range(200)),
    ]
    documents_df = create_control_table(
        spark, [(name,) for name in [None, *names] * 2], "source string"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(cycled_weights(documents_df, (5, 2, 1)).collect())
    assert weights == {
        name: (5, 2, 1)[index % 3] for index, name in enumerate([*sorted(names), None])
    }


def test_each_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(1)
    documents = [
        (n, random_text(rng, rng.randint(1, 20)), rng.choice(["hot"] * 8 + ["a", None]))
        for n in range(12_000)
    ]
    df = create_control_table(spark, documents, DOCUMENTS_SCHEMA)
    weights_df = create_weights_df(spark, {"hot": 3.0, "a": 1.0, None: 4.0})
    mix = plan_mix(df, weights_df, max_epochs=3, seed=1)
    plan_rows = mix.repetitions().collect()

    for source, expected_copies in {"hot": {0, 1}, "a": {1, 2}, None: {3}}.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 10
        assert {row.copies for row in source_rows} == expected_copies
    assert Counter(mix.documents().collect()) == Counter(
        {documents[row.doc_id]: row.copies for row in plan_rows}
    )
    assert set(
        plan_mix(df.repartition(3), weights_df, max_epochs=3, seed=1)
        .repetitions()
        .collect()
    ) == set(plan_rows)
    assert set(
        plan_mix(df, weights_df, max_epochs=3, seed=2).repetitions().collect()
    ) != set(plan_rows)


def test_plan_mix_handles_edge_case_rows(spark):
    documents = [
        (1, None, "a"),
        (2, "x\xa0y\x0bz", "a"),
        (2, "x\xa0y\x0bz", "a"),
        (3, "", "wordless"),
    ]
    documents += [(None, "w " * 500_000, None), (4, "x", "unweighted")]
    df = with_conflicting_columns(
        create_control_table(spark, documents, DOCUMENTS_SCHEMA),
        "size",
        "copies",
        "draw",
        "target",
    )
    weights_df = create_weights_df(
        spark, {"a": 1.0, "wordless": 1.0, None: 1.0, "absent": 9.0}
    )
    mix = plan_mix(df, weights_df, total_epochs=9, max_epochs=2)
    expected = [
        (1, 0, 0),
        (2, 2, 4),
        (2, 2, 4),
        (3, 0, 0),
        (4, 1, 0),
        (None, 500_000, 1_000_000),
    ]
    assert rows(mix.repetitions(), "doc_id", "size", "taken") == expected
    assert mix.documents().columns == df.columns and mix.documents().count() == 8
    assert plan_mix(df.limit(0), weights_df).documents().isEmpty()


def test_source_mix_query_allocates_one_and_a_half_epochs(spark, sample_dir):
    plan_df = source_mix(spark, sample_dir)
    assert plan_df.filter("taken > 2 * size OR target > 2 * source_size").isEmpty()
    total_size, total_target = (
        plan_df.dropDuplicates(["source"])
        .agg(F.sum("source_size"), F.sum("target"))
        .first()
    )
    assert total_target == pytest.approx(1.5 * total_size)
