"""Training job: fit a scorecard, save it with its test error, and score every row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from touchline.models.scorecard import Scorecard
from touchline.models.scores import PredictionTask
from touchline.sources.scratch import materialize, store
from touchline.sources.versions import get_latest_output_dir, new_output

log = logging.getLogger(__name__)


def train_and_score(
    task: PredictionTask, examples: DataFrame, output_dir: str | None
) -> DataFrame:
    """Train a scorecard, save it with the ``test_errors`` table as the latest output, and return all scores."""
    examples, spark = materialize(examples), examples.sparkSession
    with new_output(spark, output_dir) as folder:
        task.fit(examples).save(folder)
        model = Scorecard.load(spark, folder)
        test_errors = store(task.test_errors(examples, model), f"{folder}/test_errors")
    log.info("predicting %s: %s", task.outcome, test_errors.first().asDict())
    return task.scores(examples, model)


def score_with_stored_model(
    task: PredictionTask, examples: DataFrame, output_dir: str
) -> DataFrame:
    """Score examples, such as those for new leads, with the most recently saved model."""
    spark = examples.sparkSession
    return task.scores(
        examples, Scorecard.load(spark, get_latest_output_dir(spark, output_dir))
    )
