"""Seeded sampling without replacement, as column expressions whose cost is independent of the population size.

The sampler is from Stadlober, "The Ratio of Uniforms Approach for Generating Discrete Random Variates" (1990).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from touchline.llm.frames import let

# The acceptance rate exceeds 1/5, so the probability of rejecting every trial is below double-precision epsilon.
_MAX_TRIALS = 160


def multivariate_hypergeometric(
    category_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category in ``draws`` draws without replacement, given an array of category sizes."""

    def sample_category(state: Column, size: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            return _urn_state(
                state.balls - size,
                state.draws - sampled,
                array_append(state.taken, sampled),
            )

        return let(
            hypergeometric(
                state.balls, size, state.draws, xxhash64(seed, F.size(state.taken))
            ),
            update_state,
        )

    population = aggregate(
        category_sizes, lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return aggregate(
        category_sizes,
        _urn_state(population, draws, array().cast("array<bigint>")),
        sample_category,
        lambda state: state.taken,
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` among ``population`` items appear in ``draws`` draws without replacement."""
    p_success = successes / greatest(population, lit(1))
    variance = (
        p_success
        * (1 - p_success)
        * draws
        * (population - draws)
        / greatest(population - 1, lit(1))
    )
    width = (
        2 * math.sqrt(2 / math.e) * sqrt(variance + 0.5) + 3 - 2 * math.sqrt(3 / math.e)
    )
    min_k = greatest(lit(0), draws + successes - population)
    max_k = least(successes, draws)
    mode = greatest(
        min_k, least(max_k, floor((draws + 1.0) * (successes + 1) / (population + 2)))
    )

    def neg_log_weight(k: Column) -> Column:
        cell_counts = array(
            k, successes - k, draws - k, population - successes - draws + k
        )
        return aggregate(cell_counts, lit(0.0), lambda acc, n: acc + _log_factorial(n))

    def run_trial(accepted: Column, trial_number: Column) -> Column:
        u = _uniform(seed, trial_number)
        v = _uniform(seed, -trial_number) - 0.5

        def accept_or_reject(k: Column) -> Column:
            return when(
                k.between(min_k, max_k),
                when(2 * log(u) <= neg_log_weight(mode) - neg_log_weight(k), k),
            )

        return coalesce(
            accepted,
            let(floor(p_success * draws + 0.5 + width * v / u), accept_or_reject),
        )

    sample = aggregate(
        sequence(lit(1), lit(_MAX_TRIALS)), lit(None).cast("bigint"), run_trial
    )
    return coalesce(when(min_k < max_k, sample), mode)


def _urn_state(population: Column, draws: Column, sampled_counts: Column) -> Column:
    return struct(
        population.alias("balls"), draws.alias("draws"), sampled_counts.alias("taken")
    )


def _uniform(seed: Column, counter: Column) -> Column:
    return (shiftrightunsigned(xxhash64(seed, counter), 11) + 1) / 2.0**53


def _log_factorial(n: Column) -> Column:
    stirling = (
        (n + 0.5) * log(n)
        - n
        + math.log(2 * math.pi) / 2
        + 1 / (12.0 * n)
        - 1 / (360 * F.pow(n, 3))
    )
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)
