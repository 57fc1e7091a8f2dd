"""Shared utilities for supervised jobs: time-based train/test splitting and scoring with the saved model."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from flawmill.functions.columns import first_matching_label
from flawmill.operators.frames import materialise_with_stats
from flawmill.sources import storage
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

# Models are trained on earlier years and tested from this year onwards, mirroring production use.
FIRST_TEST_YEAR = 2025


def split_by_year(year: Column, label: Column, first_test_year: int) -> Column:
    """Build the ``split`` column: 'unlabelled', 'test' or 'train'."""
    return first_matching_label(
        {"unlabelled": label.isNull(), "test": year >= first_test_year}, "train"
    ).alias("split")


def is_train() -> Column:
    """Return whether a row is in the training set."""
    return col("split") == "train"


def is_test() -> Column:
    """Return whether a row is in the held-out test set."""
    return col("split") == "test"


class Experiment:
    """A single training run, with its own directory for the model and its evaluation metrics."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.spark, self.name = workspace.spark, name
        self.folder = workspace.path(f"ml/{name}/{uuid.uuid4().hex[:12]}")

    def fit_and_score(self, estimator: Estimator, df: DataFrame) -> DataFrame:
        """Fit on the training set, save the model, and score all rows with the reloaded model."""
        model = estimator.fit(df.filter(is_train()))
        model.save(f"{self.folder}/model")
        return type(model).load(f"{self.folder}/model").transform(df)

    def report(self, **metrics: float | None) -> None:
        """Log the test metrics and save them alongside the model."""
        log.info("%s on the test rows: %s", self.name, metrics)
        storage.write_metadata(self.spark, self.folder, "quality.json", metrics)

    def evaluated(self, predictions: DataFrame, **row_metrics: Column) -> DataFrame:
        """Materialise and return the predictions, reporting the test-set mean of each per-row metric."""
        materialised = materialise_with_stats(
            predictions,
            **{
                name: avg(when(is_test(), value)) for name, value in row_metrics.items()
            },
        )
        self.report(**materialised.totals)
        return materialised.rows
