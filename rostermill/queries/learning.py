"""Queries that train a model, save it with its evaluation metrics, and run inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostermill.learning import anomalies, column_mapping, record_matching
from rostermill.queries.tables import read_table, validate_staged_batches
from rostermill.reports import layouts
from rostermill.storage.scratch import new_scratch_folder


def learn_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the schema field of each sheet column from its values."""
    return column_mapping.train_and_predict(
        read_table(spark, folder, "sheet_headers"),
        read_table(spark, folder, "sheet_rows"),
        read_table(spark, folder, "column_labels"),
        new_scratch_folder(spark, "column-model"),
    ).predictions


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest header aliases that would let rejected sheets load, based on the predicted column mapping."""
    sheets = read_table(spark, folder, "sheet_headers")
    return layouts.suggest_aliases(sheets, learn_column_mapping(spark, folder))


def learn_record_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each labelled or unlabelled row pair refers to the same person."""
    result = record_matching.train_and_score(
        read_table(spark, folder, "match_labels"),
        read_table(spark, folder, "employee_rows"),
        new_scratch_folder(spark, "match-model"),
    )
    return result.predictions.drop("same_person")


def batch_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each batch's deviation from its source's baseline and identify the feature responsible."""
    return anomalies.fit_and_score(
        validate_staged_batches(spark, folder), new_scratch_folder(spark, "baselines")
    )
