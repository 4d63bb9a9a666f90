"""Train a record linkage model that predicts whether two differing records are the same person.

Each labelled pair is converted to exact-match, fuzzy-match and mismatch features, which are fed to
a logistic regression. A comparison with a missing value on either side yields a feature value of 0.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    right,
    split,
    struct,
)

from rostermill.functions.dates import parse_date
from rostermill.functions.text import (
    extract_digits,
    empty_to_null,
    normalize_id,
    email_local_part,
    strip_to_null,
    strip,
)
from rostermill.learning.training import TrainingResult, save_model_and_metrics
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.storage.scratch import materialize

PAIR_KEY = ["left_row_id", "right_row_id"]

_NAME_FIELDS = ("first_name", "last_name")
_TEXT_FIELDS = (*_NAME_FIELDS, "email", "job_title", "user_id", "sex")
_COMPARISON_FIELDS = (
    *_TEXT_FIELDS,
    "source_id",
    "id_number",
    "mailbox",
    "phone",
    "hire_date",
)

# SQL predicates over the left (``l``) and right (``r``) records. Each becomes one binary feature.
_FEATURE_EXPRESSIONS = (
    *(f"l.{name} {op} r.{name}" for name in _COMPARISON_FIELDS for op in ("=", "!=")),
    *(f"levenshtein(l.{name}, r.{name}, 2) >= 0" for name in _NAME_FIELDS),
    "l.first_name = r.first_name AND l.last_name = r.last_name",
    "l.first_name = r.last_name AND l.last_name = r.first_name",
    "left(l.first_name, 1) = left(r.first_name, 1)",
    "least(length(l.first_name), length(r.first_name)) <= 2",
    "l.source_id = r.source_id AND l.id_number = r.id_number",
    "l.source_id = r.source_id AND l.hire_date != r.hire_date",
    "l.source_id != r.source_id AND l.phone = r.phone",
    "l.source_id != r.source_id AND l.first_name = r.first_name AND l.last_name = r.last_name",
)


def train_and_score(
    labels_df: DataFrame, staged_df: DataFrame, output_dir: str
) -> TrainingResult:
    """Train on the labelled pairs, save the model and its metrics, and score every pair."""
    features_df = materialize(extract_pair_features(labels_df, staged_df))
    model = train(features_df)
    scored_df = score(model, features_df)
    return save_model_and_metrics(
        model, scored_df, evaluate_holdout(scored_df), output_dir
    )


def extract_pair_features(pairs_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the ``evidence`` feature array to each distinct pair whose records both exist."""
    row_ids_df = pairs_df.select(explode(array(*PAIR_KEY)).alias("row_id")).distinct()
    profile = struct(
        "source_id",
        *(lower(strip_to_null(name)).alias(name) for name in _TEXT_FIELDS),
        empty_to_null(normalize_id(strip("employee_id"))).alias("id_number"),
        regexp_replace(
            lower(email_local_part(strip_to_null("email"))), "[0-9]+", ""
        ).alias("mailbox"),
        empty_to_null(
            right(extract_digits(split("phone_number", "[a-z]")[0]), lit(10))
        ).alias("phone"),
        parse_date(strip("hire_date")).alias("hire_date"),
    )
    profiles_df = materialize(
        staged_df.join(row_ids_df, "row_id", "left_semi").select("row_id", profile)
    )
    joined_df = pairs_df.distinct()
    for join_key, salt_key, side in zip(PAIR_KEY, reversed(PAIR_KEY), "lr"):
        joined_df = lookup_join_materialized(
            joined_df,
            profiles_df.toDF(join_key, side),
            [join_key],
            id_range_salt(salt_key),
        )
    features_sql = ", ".join(
        f"if({condition}, 1D, 0D)" for condition in _FEATURE_EXPRESSIONS
    )
    return joined_df.selectExpr(*pairs_df.columns, f"array({features_sql}) AS evidence")


def train(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a model on the pairs that have a non-null ``same_person`` label and are not ``held_out``."""
    examples_df = features_df.filter("NOT held_out AND same_person IS NOT NULL")
    # Add one all-zero negative example so that every score is 0 when there is no other training data.
    prior_df = features_df.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(_FEATURE_EXPRESSIONS)}), false"
    )
    train_df = examples_df.select("evidence", "same_person").union(prior_df)
    estimator = LogisticRegression(family="binomial", regParam=0.003, maxIter=20)
    return estimator.fit(
        _vectorize(train_df).withColumn("label", expr("double(same_person)"))
    )


def score(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace the ``evidence`` column with ``match_score`` (0 to 1) and ``predicted_same``."""
    match_probability = F.round(vector_to_array(col("probability"))[1], 6)
    return (
        model.transform(_vectorize(features_df))
        .select(
            *features_df.drop("evidence").columns,
            match_probability.alias("match_score"),
        )
        .withColumn("predicted_same", col("match_score") >= 0.5)
    )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Return one row with the count of labelled holdout ``pairs`` and their accuracy, precision and recall."""
    return scored_df.filter("held_out AND same_person IS NOT NULL").selectExpr(
        "count(*) AS pairs",
        "avg(int(predicted_same = same_person)) AS accuracy",
        "avg(int(same_person)) FILTER (WHERE predicted_same) AS precision",
        "avg(int(predicted_same)) FILTER (WHERE same_person) AS recall",
    )


def _vectorize(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(col("evidence")))
