"""Lead conversion propensity and contract cancellation risk models.

A time-based split mirrors production use: ``train`` before the split date, ``test`` from that date on, and
``open`` where the outcome is not yet known. Features are point-in-time correct to avoid leakage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    log2,
    weekday,
    when,
)

from touchline.functions.dates import days_between
from touchline.functions.numbers import ratio, total
from touchline.functions.text import email_domain
from touchline.models.scorecard import Scorecard, fit_scorecard
from touchline.operators.cohorts import data_cutoff, is_complete
from touchline.operators.consensus import DIMENSIONS
from touchline.operators.timeline import RangeAggregate, with_range_aggregates
from touchline.settings import WINDOW_DAYS
from touchline.sources.scratch import materialize

TEST_START_DATE = date(2025, 4, 1)


@dataclass(frozen=True)
class PredictionTask:
    """The key, outcome and feature columns that define a prediction task."""

    key: str
    outcome: str
    features: tuple[str, ...]

    def fit(self, examples: DataFrame) -> Scorecard:
        return fit_scorecard(
            examples.filter("data_split = 'train'"), self.features, self.outcome
        )

    def scores(self, examples: DataFrame, model: Scorecard) -> DataFrame:
        return model.with_score(examples).select(
            self.key, "data_split", self.outcome, "score"
        )

    def test_errors(self, examples: DataFrame, model: Scorecard) -> DataFrame:
        """Return one row with the test MSE of the model and of a baseline predicting each channel's training rate."""
        is_train = col("data_split") == "train"
        is_test = col("data_split") == "test"
        label = col(self.outcome)
        channel_stats = (
            model.with_score(examples)
            .groupBy("source")
            .agg(
                coalesce(
                    ratio(count_if(is_train & label), count_if(is_train)),
                    lit(model.base_rate),
                ).alias("rate"),
                count_if(is_test & label).alias("hits"),
                count_if(is_test & ~label).alias("misses"),
                F.sum(when(is_test, (col("score") - label.cast("double")) ** 2)).alias(
                    "model_error"
                ),
            )
        )
        num_test_rows = total(col("hits") + col("misses"))
        baseline_error = expr("sum(hits * pow(1 - rate, 2) + misses * pow(rate, 2))")
        return channel_stats.agg(
            num_test_rows.alias("test_rows"),
            ratio(F.sum("model_error"), num_test_rows).alias("model_mse"),
            ratio(baseline_error, num_test_rows).alias("baseline_mse"),
        )


LEAD_PROPENSITY = PredictionTask(
    "lead_id",
    "converted",
    (
        "source",
        "vertical",
        "region",
        "domain",
        "on_weekend",
        "earlier_leads",
        "days_since_last",
    ),
)
CANCELLATION_RISK = PredictionTask(
    "conversion_id",
    "cancelled",
    ("source", "vertical", "premium_band", "weeks_to_sign", "is_only_touch"),
)


def build_lead_examples(
    mart: DataFrame, window_days: int = WINDOW_DAYS, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Build one ``LEAD_PROPENSITY`` example per dated lead, from its fields and earlier leads with the same email."""
    outcome_aggs = bool_or("is_last_touch").alias("converted"), F.max(
        "signed_date"
    ).alias("signed_date")
    lead_cols = ("lead_id", "email", "lead_date", *DIMENSIONS)
    lead_rows = materialize(
        mart.select(*lead_cols, "is_converted", "is_last_touch", "signed_date")
    )
    # Only converted leads can have multiple rows, so only they need deduplication.
    converted_leads = materialize(
        lead_rows.filter("is_converted").groupBy(*lead_cols).agg(*outcome_aggs)
    )
    all_leads = converted_leads.union(
        lead_rows.filter("NOT is_converted").select(
            *lead_cols, "is_last_touch", "signed_date"
        )
    )
    leads = all_leads.filter("lead_date IS NOT NULL")
    history_aggs = {
        "leads_before": RangeAggregate.count(end=-1),
        "last_day_before": RangeAggregate(F.max, col("lead_date"), end=-1),
    }
    is_outcome_known = is_complete("lead_date", data_cutoff(all_leads), window_days)
    return with_range_aggregates(
        leads, "lead_date", leads, "lead_date", ["email"], history_aggs
    ).select(
        "lead_id",
        _assign_data_split(is_outcome_known, "lead_date", test_from),
        "converted",
        "source",
        "vertical",
        "region",
        email_domain("email").alias("domain"),
        (weekday("lead_date") >= 5).alias("on_weekend"),
        _log_bucket(col("leads_before")).alias("earlier_leads"),
        _log_bucket(days_between("last_day_before", "lead_date")).alias(
            "days_since_last"
        ),
    )


def build_contract_examples(
    mart: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Build one ``CANCELLATION_RISK`` example per dated, attributed contract, from its fields and its last touch.

    Uses the absolute premium to avoid target leakage, because a negative premium is a result of cancellation.
    """
    status = col("contract_status")
    cancelled = when(status.isin("active", "cancelled"), status == "cancelled")
    return mart.filter("is_last_touch AND signed_date IS NOT NULL").select(
        "conversion_id",
        _assign_data_split(cancelled.isNotNull(), "signed_date", test_from),
        cancelled.alias("cancelled"),
        "source",
        "vertical",
        _log_bucket(F.abs("premium"), steps_per_doubling=2).alias("premium_band"),
        floor(col("days_to_sign") / 7).alias("weeks_to_sign"),
        col("is_first_touch").alias("is_only_touch"),
    )


def _assign_data_split(is_outcome_known: Column, day: str, test_from: date) -> Column:
    train_or_test = when(col(day) < lit(test_from), "train").otherwise("test")
    return when(is_outcome_known, train_or_test).otherwise("open").alias("data_split")


def _log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Bucket a value on a log scale. Zero maps to null, so it shares a level with missing values."""
    return floor(log2(value) * steps_per_doubling)
