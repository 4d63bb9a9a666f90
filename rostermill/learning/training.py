"""Result type and persistence helper for training jobs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame

from rostermill.storage.outputs import run_concurrently, write_table


class TrainingResult(NamedTuple):
    """A model's ``predictions`` and a single-row ``quality`` DataFrame of holdout metrics."""

    predictions: DataFrame
    quality: DataFrame


def save_model_and_metrics(
    model: MLWritable, predictions_df: DataFrame, metrics_df: DataFrame, output_dir: str
) -> TrainingResult:
    """Write the model and its metrics under ``output_dir``, which must not already contain a model."""
    write_tasks = [
        partial(model.save, f"{output_dir}/model"),
        partial(write_table, metrics_df, f"{output_dir}/quality"),
    ]
    _, saved_metrics_df = run_concurrently(predictions_df.sparkSession, write_tasks)
    return TrainingResult(predictions_df, saved_metrics_df)
