"""A logistic scorecard with one weight per level of each categorical feature, stored in a readable, queryable table.

Features are fitted stagewise, each to the residuals of the previous stages, so the first feature estimates the
outcome rate of each of its levels. Rates are shrunk according to how much of their variance is sampling noise, so
rare levels get small weights and uninformative features get none. Levels stay in DataFrames, so there is no limit
on cardinality.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, log1p

from touchline.functions.numbers import total
from touchline.operators.reshape import with_literal_columns, union_tables
from touchline.operators.skew import skew_safe_join
from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import materialize
from touchline.sources.tables import create_control_table, read_parquet_dirs

WEIGHTS_SCHEMA = "feature string, level string, weight double"

# Features after the first need a chi-square statistic this many standard deviations above its mean under the null.
_SIGNIFICANCE = 2
# Round weights so that the floating-point summation order across tasks cannot change a score.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class Scorecard:
    """A model that adds the ``weights`` of a row's levels to the log-odds of the base rate. Unseen levels add 0."""

    base_rate: float
    features: Sequence[str]
    weights: DataFrame

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the outcome. ``df`` must contain the feature columns."""
        scored = df.withColumn("score", lit(self.base_rate))
        for feature in self.features:
            scored = _apply_weights(
                scored, feature, self.weights.filter(col("feature") == feature)
            )
        return scored

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        metadata = json.dumps(
            {"base_rate": self.base_rate, "features": list(self.features)}, indent=2
        )
        HadoopFileSystem(self.weights.sparkSession, path).create_text(
            f"{path}/scorecard.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/scorecard.json")
        )
        return cls(
            **metadata,
            weights=read_parquet_dirs(spark, [f"{path}/weights"], WEIGHTS_SCHEMA),
        )


def fit_scorecard(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Scorecard:
    """Fit a scorecard to the boolean ``label_col``.

    Unless both classes are present, the scorecard predicts the training base rate, or 0 for empty input.
    Rows are pre-aggregated by feature values, so each stage scans the counts instead of the training data.
    """
    counts = materialize(
        train_df.groupBy(*features).agg(
            count("*").alias("rows"), count_if(label_col).alias("hits")
        )
    )
    num_rows, num_positives = counts.agg(total("rows"), total("hits")).first()
    base_rate = num_positives / num_rows if num_rows else 0.0

    scored = counts.withColumn("score", lit(base_rate))
    weights_by_feature = {}
    for stage, feature in enumerate(features if 0 < num_positives < num_rows else ()):
        if (
            weights := _fit_level_weights(
                scored, feature, _SIGNIFICANCE if stage else 0
            )
        ) is not None:
            scored, weights_by_feature[feature] = _apply_weights(
                scored, feature, weights
            ), with_literal_columns(weights, feature=feature)
    empty_weights = create_control_table(train_df.sparkSession, [], WEIGHTS_SCHEMA)
    return Scorecard(
        base_rate,
        list(weights_by_feature),
        union_tables([empty_weights, *weights_by_feature.values()]),
    )


def _fit_level_weights(
    scored_counts: DataFrame, feature: str, significance: float
) -> DataFrame | None:
    """Compute each level's ``weight``: the log odds ratio of its shrunken rate to its currently predicted rate."""
    sum_exprs = {
        "rows": "rows",
        "hits": "hits",
        "expected": "rows * score",
        "variance": "rows * score * (1 - score)",
    }
    aggregates = (F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    level_stats = materialize(
        scored_counts.groupBy(_feature_level(feature)).agg(*aggregates)
    )
    chi_square_expr = F.expr("sum(try_divide(pow(hits - expected, 2), variance))")
    num_levels, num_rows, chi_square = level_stats.agg(
        count("*"), F.sum("rows"), chi_square_expr
    ).first()
    excess_dispersion = chi_square - (num_levels - 1)
    if num_levels in (1, num_rows) or excess_dispersion <= significance * math.sqrt(
        2 * (num_levels - 1)
    ):
        return None

    # Beta-binomial estimate of the prior's effective sample size.
    prior_size = max((num_rows - num_levels) / excess_dispersion - 1, 0.5)
    expected_rate = col("expected") / col("rows")
    shrunken_rate = (col("hits") + prior_size * expected_rate) / (
        col("rows") + prior_size
    )
    return level_stats.select(
        "level",
        F.round(_logit(shrunken_rate) - _logit(expected_rate), _WEIGHT_DECIMALS).alias(
            "weight"
        ),
    )


def _apply_weights(scored: DataFrame, feature: str, weights: DataFrame) -> DataFrame:
    weighted = skew_safe_join(
        scored.select("*", _feature_level(feature)),
        weights.select("level", "weight"),
        ["level"],
    )
    score = F.expr("1 / (1 + (1 / score - 1) * exp(-coalesce(weight, 0)))")
    return weighted.withColumn("score", score).drop("level", "weight")


def _feature_level(feature: str) -> Column:
    return col(feature).cast("string").alias("level")


def _logit(rate: Column) -> Column:
    return log(rate) - log1p(-rate)
