"""Statistical models, built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models import fractional, markov, maturity, scores
from touchline.plans.layers import Layers
from touchline.plans.scoring import train_and_score


def fractional_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's credit under first-touch, last-touch, linear and position-based attribution."""
    return fractional.fractional_attribution(Layers.read(spark, data_dir).mart)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel-to-channel transition frequencies for complete journeys, including start and end states."""
    layers = Layers.read(spark, data_dir)
    return markov.channel_transitions(layers.stored_mart, layers.window_days)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute credit to each channel by its removal effect: the conversions that would be lost without it."""
    return markov.markov_channel_attribution(channel_transitions(spark, data_dir))


def conversion_maturity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative conversion by lead age and channel, accounting for right-censored leads that can still convert."""
    layers = Layers.read(spark, data_dir)
    return maturity.conversion_maturity_curve(layers.mart, layers.window_days)


def lead_propensity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a conversion propensity model, then score every lead that has a date."""
    layers = Layers.read(spark, data_dir)
    examples = scores.build_lead_examples(layers.mart, layers.window_days)
    return train_and_score(scores.LEAD_PROPENSITY, examples, output_dir)


def cancellation_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a cancellation risk model, then score every attributed contract that has a date."""
    examples = scores.build_contract_examples(Layers.read(spark, data_dir).mart)
    return train_and_score(scores.CANCELLATION_RISK, examples, output_dir)
