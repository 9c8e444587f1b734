from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    configured,
    make_contract,
    connect_duckdb,
    build_layers,
    make_lead,
    rows,
    fetch_sql_rows,
)
from touchline.models import markov, scores
from touchline.models.scorecard import WEIGHTS_SCHEMA, Scorecard
from touchline.plans.scoring import score_with_stored_model, train_and_score
from touchline.queries import models, profiles
from touchline.sources.tables import create_control_table
from touchline.sources.versions import get_latest_output_dir, new_output

TRANSITIONS_SCHEMA = "origin string, target string, steps bigint"


def removal_effects(transitions: list[tuple]) -> list[tuple]:
    """Compute reference removal effects by dropping each channel and iterating the Markov chain to convergence."""
    states = sorted({state for transition in transitions for state in transition[:2]})
    counts = np.zeros((len(states), len(states)))
    for origin, target, steps in transitions:
        counts[states.index(origin), states.index(target)] = steps
    start_idx = states.index(markov.START)
    conversion_idx = states.index(markov.CONVERSION)

    def conversion_prob(removed_idx: int | None) -> float:
        transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        transition_matrix[conversion_idx, conversion_idx] = 1
        if removed_idx is not None:
            transition_matrix[:, removed_idx] = 0
        return float(
            np.linalg.matrix_power(transition_matrix, 2**20)[start_idx, conversion_idx]
        )

    effects = {
        i: 1 - conversion_prob(i) / conversion_prob(None)
        for i, state in enumerate(states)
        if not state.startswith(" ")
    }
    shares = {i: effect / sum(effects.values()) for i, effect in effects.items()}
    return [
        (
            states[i],
            counts[i].sum(),
            effects[i],
            shares[i],
            float(shares[i] * counts[:, conversion_idx].sum()),
        )
        for i in effects
    ]


def test_removal_effects_match_brute_force(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        transitions = fetch_sql_rows(conn, "channel_transitions")
    expected = removal_effects(transitions)
    assert_same_rows(
        models.markov_channel_attribution(spark, awkward_dir).collect(), expected
    )
    blockwise_df = markov.markov_channel_attribution(
        create_control_table(spark, transitions, TRANSITIONS_SCHEMA),
        channels_per_task=1,
    )
    assert_same_rows(blockwise_df.collect(), expected)


def test_markov_attribution_handles_many_channels_and_slow_convergence(spark):
    rng = np.random.default_rng(1)
    channels = [f"c{i}" for i in range(150)]
    absorbing_states = [markov.CONVERSION, markov.LOSS]
    transitions = [(markov.START, channel, 5) for channel in [*channels, "ping"]]
    transitions += [
        (a, str(b), rng.integers(1, 9))
        for a in channels
        for b in [*rng.choice(channels, 6, False), *absorbing_states]
    ]
    transitions += [
        ("ping", "pong", 9_999),
        ("pong", "ping", 9_994),
        ("pong", markov.CONVERSION, 5),
    ]
    actual = markov.markov_channel_attribution(
        create_control_table(spark, transitions, TRANSITIONS_SCHEMA)
    )
    assert_same_rows(
        rows(actual, "channel", "credit_share"),
        [(x[0], x[3]) for x in removal_effects(transitions)],
    )


def test_channels_get_no_credit_without_conversions(spark, empty_dir):
    transitions = create_control_table(
        spark,
        [(markov.START, "google", 2), ("google", markov.LOSS, 2)],
        TRANSITIONS_SCHEMA,
    )
    assert rows(markov.markov_channel_attribution(transitions)) == [
        ("google", 2, None, None, None)
    ]
    assert models.markov_channel_attribution(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("query", "key_index"),
    [(models.lead_propensity_scores, 0), (models.cancellation_risk_scores, 8)],
)
def test_model_beats_channel_rate_baseline_on_holdout(
    spark, larger_sample_dir, tmp_path, query, key_index
):
    scored = rows(query(spark, larger_sample_dir, str(tmp_path)))
    with connect_duckdb(larger_sample_dir) as conn:
        sorted_by_last_touch = sorted(
            fetch_sql_rows(conn, "lead_attribution"), key=lambda row: row[10]
        )
    source_by_key = {row[key_index]: row[4] for row in sorted_by_last_touch}
    outcomes = defaultdict(list)
    for key, split, outcome, _ in scored:
        if split == "train":
            outcomes[source_by_key[key]].append(outcome)
            outcomes[None].append(outcome)
    rates = {channel: statistics.fmean(labels) for channel, labels in outcomes.items()}
    holdout = [
        (outcome, score, rates.get(source_by_key[key], rates[None]))
        for key, split, outcome, score in scored
        if split == "test"
    ]
    model_mse = statistics.fmean(
        (outcome - score) ** 2 for outcome, score, _ in holdout
    )
    baseline_mse = statistics.fmean(
        (outcome - rate) ** 2 for outcome, _, rate in holdout
    )

    assert model_mse < baseline_mse
    assert all(0 <= score <= 1 for *_, score in scored) and len(
        {row[0] for row in scored}
    ) == len(scored)
    reported_metrics = spark.read.parquet(
        f"{get_latest_output_dir(spark, str(tmp_path))}/test_errors"
    ).collect()
    assert_same_rows(reported_metrics, [(len(holdout), model_mse, baseline_mse)])
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert rows(query(spark, larger_sample_dir)) == scored


@pytest.mark.parametrize(
    "prediction",
    [scores.LEAD_PROPENSITY, scores.CANCELLATION_RISK],
    ids=lambda x: x.outcome,
)
def test_model_beats_baseline_when_high_cardinality_channel_is_only_signal(
    spark, prediction
):
    examples = spark.range(60_000).selectExpr(
        "if(id < 18000, 'train', 'test') AS data_split",
        "string(id % 900) AS source",
        f"pmod(xxhash64(id), 100) < 5 + pmod(xxhash64(id % 900, 'rate'), 80) AS {prediction.outcome}",
        *(
            f"pmod(xxhash64(id, '{name}'), 7) AS {name}"
            for name in prediction.features[1:]
        ),
    )
    model = prediction.fit(examples)
    errors = prediction.test_errors(examples, model).first()
    assert (
        errors.model_mse < errors.baseline_mse
        and model.weights.filter("feature = 'source'").count() == 900
    )


def test_lead_features_use_only_prior_days_and_splits_follow_cutoff(spark):
    days = ["2025-03-01", "2025-03-01", "2025-03-31", "2025-04-01", "2025-04-02", None]
    mart = build_layers(
        spark,
        [make_lead(n, day=day) for n, day in enumerate(days)],
        [make_contract(9, 4, day="2025-05-11")],
    ).stored_mart
    examples = scores.build_lead_examples(mart)
    assert rows(
        examples,
        "lead_id",
        "data_split",
        "converted",
        "earlier_leads",
        "days_since_last",
    ) == [
        (0, "train", False, None, None),
        (1, "train", False, None, None),
        (2, "train", False, 1, 4),
        (3, "test", False, 1, 0),
        (4, "open", True, 2, 0),
    ]


def test_score_falls_back_to_training_base_rate_without_both_classes(
    spark, empty_dir, tmp_path
):
    contracts = [
        make_contract(7, 1, status="cancelled"),
        make_contract(8, 1, day="2025-04-01"),
        make_contract(9, 1, status="pending"),
    ]
    mart = build_layers(spark, [make_lead(1)], contracts).stored_mart
    scored = train_and_score(
        scores.CANCELLATION_RISK,
        scores.build_contract_examples(mart),
        str(tmp_path / "one"),
    )
    assert rows(scored) == [
        (7, "train", True, 1.0),
        (8, "test", False, 1.0),
        (9, "open", None, 1.0),
    ]
    no_train_split_df = scores.build_contract_examples(mart, test_from=date(2000, 1, 1))
    assert set(
        rows(
            train_and_score(
                scores.CANCELLATION_RISK, no_train_split_df, str(tmp_path / "none")
            ),
            "score",
        )
    ) == {(0.0,)}
    assert models.lead_propensity_scores(spark, empty_dir).isEmpty()


def test_saved_scorecard_scores_new_rows_with_unseen_categories(spark, tmp_path):
    weights = create_control_table(
        spark, [("source", "google", float(np.log(3)))], WEIGHTS_SCHEMA
    )
    with new_output(spark, str(tmp_path)) as folder:
        Scorecard(0.5, ["source"], weights).save(folder)
    mart = build_layers(
        spark, [make_lead(1), make_lead(2, source="billboard")]
    ).stored_mart
    scored = score_with_stored_model(
        scores.LEAD_PROPENSITY, scores.build_lead_examples(mart), str(tmp_path)
    )
    assert_same_rows(
        scored.collect(), [(1, "open", False, 0.75), (2, "open", False, 0.5)]
    )


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_sketches_stay_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with connect_duckdb(data_dir) as conn:
        leads = fetch_sql_rows(conn, "stage_leads")
        contracts = fetch_sql_rows(conn, "stage_conversions")

    emails_by_group = defaultdict(list)
    for _, email, _, source, day, _ in leads:
        for month in (day.replace(day=1), None) if email and day else ():
            emails_by_group[month, source or "unknown"].append(email)
            emails_by_group[month, None].append(email)
    estimates = rows(profiles.approx_distinct_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(emails) for group, emails in emails_by_group.items()
    }
    for month, source, _, customers in estimates:
        assert customers == pytest.approx(
            len(set(emails_by_group[month, source])), rel=0.05, abs=2
        )

    counts = Counter(row[1] for row in leads if row[1])
    heavy_hitters = rows(profiles.approx_heavy_addresses(spark, data_dir))
    assert {
        email for email, count in counts.items() if count >= 0.002 * counts.total()
    } <= {row[0] for row in heavy_hitters}
    for email, estimate, total in heavy_hitters:
        assert total == counts.total() and counts[email] >= 0.001 * total >= abs(
            estimate - counts[email]
        )

    quantiles = rows(profiles.approx_premium_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(
        {row[5] for row in contracts if row[3] is not None}
    )
    for status, percentile, count, premium in quantiles:
        premiums = sorted(
            row[3] for row in contracts if row[5] == status and row[3] is not None
        )
        rank_errors = [
            abs(rank - count * percentile / 100)
            for rank, value in enumerate(premiums, 1)
            if value == premium
        ]
        assert count == len(premiums) and min(rank_errors) <= 0.001 * count + 1
