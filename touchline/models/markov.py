"""Channel attribution by removal effect in a first-order Markov chain of journeys.

See Anderl et al., "Mapping the customer journey" (2016). Let ``N[i, j]`` be the expected number of visits
to state ``j`` from state ``i``, the chain's fundamental matrix. Removing channel ``c`` loses exactly the
conversions that pass through it, which is ``N[start, c] / N[c, c] * N[c, conversion]``. So the start row, the
diagonal and the conversion column give all removal effects, with no simulation. The matrix is never materialized:
each task receives the sparse transition counts and solves for the columns of one block of channels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from touchline.functions.numbers import ratio
from touchline.models.linear import solve_gmres
from touchline.operators.cohorts import data_cutoff
from touchline.operators.journeys import is_journey_complete, with_journey_positions
from touchline.operators.skew import repartition_for_fan_out
from touchline.settings import WINDOW_DAYS
from touchline.sources.scratch import materialize

# The leading space prevents collisions with channel names, which are trimmed.
START = " start"
CONVERSION = " conversion"
LOSS = " loss"

CHANNELS_PER_TASK = 128


def channel_transitions(mart: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Count the transitions (``steps``) from each ``origin`` state to each ``target`` state in complete journeys.

    The states are the channels plus ``START``, ``CONVERSION`` and ``LOSS``.
    """
    touches = with_journey_positions(mart, window_days).filter(
        is_journey_complete(data_cutoff(mart), window_days)
    )
    terminal_state = when(col("conversion_id").isNotNull(), CONVERSION).otherwise(LOSS)
    incoming_transition = struct(
        coalesce("previous_source", lit(START)).alias("origin"),
        col("source").alias("target"),
    )
    terminal_transition = when(
        col("ends_journey"),
        struct(col("source").alias("origin"), terminal_state.alias("target")),
    )
    transitions = touches.select(
        inline(array(incoming_transition, terminal_transition))
    ).filter("origin IS NOT NULL")
    return transitions.groupBy("origin", "target").agg(count("*").alias("steps"))


def markov_channel_attribution(
    transitions: DataFrame, channels_per_task: int = CHANNELS_PER_TASK
) -> DataFrame:
    """Compute each channel's touchpoint count, removal effect, credit share and attributed conversions."""
    transitions = materialize(transitions)
    losses = materialize(_compute_removal_losses(transitions, channels_per_task))
    # The chain's conversion probability equals the observed conversion rate of the journeys it was fitted to.
    conversion_count = (
        transitions.filter(col("target") == CONVERSION).agg(F.sum("steps")).scalar()
    )
    journey_count = (
        transitions.filter(col("origin") == START).agg(F.sum("steps")).scalar()
    )
    share = when(
        conversion_count > 0, ratio("lost", losses.agg(F.sum("lost")).scalar())
    )
    return losses.select(
        "channel",
        "touchpoints",
        (col("lost") * journey_count / conversion_count).alias("removal_effect"),
        share.alias("credit_share"),
        (share * conversion_count).alias("conversions"),
    )


def _compute_removal_losses(
    transitions: DataFrame, channels_per_task: int
) -> DataFrame:
    """Return each ``channel`` with its ``touchpoints`` and the conversion probability ``lost`` by removing it."""
    num_blocks = (
        transitions.select("origin").distinct().count() // channels_per_task + 1
    )

    def compute_block_losses(block_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        states = pa.array(
            sorted({START, CONVERSION, LOSS, *table["origin"].unique().to_pylist()})
        )
        origin, target = (
            pc.index_in(table[col_name], states).to_numpy()
            for col_name in ("origin", "target")
        )
        touchpoints = np.bincount(origin, table["steps"], len(states))
        transition_probs = table["steps"].to_numpy() / touchpoints[origin]

        def solve_expected_visits(state: int) -> np.ndarray:
            unit_vector = np.eye(1, len(states), state)[0]
            return solve_gmres(
                lambda x: x
                - np.bincount(origin, transition_probs * x[target], len(states)),
                unit_vector,
            ).clip(min=0)

        start = states.index(START).as_py()
        conversion_probs = solve_expected_visits(states.index(CONVERSION).as_py())
        block_channels = np.setdiff1d(origin, [start])[
            block_key[0].as_py() :: num_blocks
        ]
        losses = (
            np.array(
                [
                    (visits := solve_expected_visits(channel))[start] / visits[channel]
                    for channel in block_channels
                ]
            )
            * conversion_probs[block_channels]
        )
        return pa.table(
            {
                "channel": states.take(block_channels),
                "touchpoints": touchpoints[block_channels].astype(np.int64),
                "lost": losses,
            }
        )

    replicated = repartition_for_fan_out(
        transitions.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1)))),
        "block",
    )
    return replicated.groupBy("block").applyInArrow(
        compute_block_losses, "channel string, touchpoints bigint, lost double"
    )
