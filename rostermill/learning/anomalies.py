"""Detect anomalous batches by comparing them with per-source baselines.

Each batch is summarized by features such as its row count, uppercase-name rate and date format.
Each feature gets a robust z-score: its distance from the source's median, scaled by its usual spread
and the sampling variance at that batch size. Medians keep outliers from skewing their own baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from rostermill.employees import BATCH_KEY
from rostermill.operators.checks import ERRORS_COLUMN, parsed_name
from rostermill.operators.columns import melt
from rostermill.operators.dedup import COPIES_COLUMN
from rostermill.operators.validation import Validation, counter_aggs
from rostermill.plans.gate import evaluate_quality_gate
from rostermill.storage.outputs import write_table
from rostermill.storage.scratch import materialize

ANOMALY_THRESHOLD = 4.0

# Minimum number of batches a source needs for a meaningful baseline.
MIN_BATCHES = 3

# Predicates on deduplicated rows. Each feature is the fraction of a batch's rows that match.
_RATE_FEATURES = {
    "invalid_share": f"size({ERRORS_COLUMN}) > 0",
    "repeated_share": f"{COPIES_COLUMN} > 1",
    "no_phone_share": "coalesce(phone_number, '') = ''",
    "upper_case_name_share": r"last_name RLIKE r'\p{Lu}{3}'",
    "lower_case_name_share": r"first_name RLIKE r'^\p{Ll}'",
    "year_first_date_share": "hire_date RLIKE '^[0-9]{4}'",
    "slashed_date_share": "contains(hire_date, '/')",
}

# Numeric expressions on deduplicated rows, scaled so that 1 is a large change. Each feature is the batch mean.
_MEAN_FEATURES = {
    "name_length_gap": "length(last_name) - length(first_name)",
    "log_email_length": "ln(length(email))",
    "log_title_length": "ln(length(job_title))",
    "log_id_length": "ln(length(employee_id))",
    "hire_decade": f"year({parsed_name('hire_date')}) / 10",
}

# Columns that normally have high cardinality. Each feature is the ratio of distinct values to rows.
_CARDINALITY_FIELDS = ("employee_id", "email", "hire_date")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Prevents a tiny shift in a very large, very stable batch from being flagged as an anomaly.
_MIN_SPREAD = 0.02

_BATCH_SIZE_COLUMNS = (*BATCH_KEY, "valid_rows", "invalid_rows")


def fit_and_score(validation: Validation, baseline_path: str) -> DataFrame:
    """Fit and save per-source baselines, then score the same batches against them."""
    features_df = materialize(compute_batch_features(validation))
    return score_batches(
        features_df, write_table(fit_baselines(features_df), baseline_path)
    )


def compute_batch_features(validation: Validation) -> DataFrame:
    """Return one row per batch and feature (``trait``), with its ``value`` and sampling variance (``noise``)."""

    def feature_struct(value_sql: str, variance_sql: str) -> Column:
        return expr(f"struct({value_sql} AS value, {variance_sql} AS noise)")

    def rate_feature(count_sql: str) -> Column:
        smoothed_rate = f"({count_sql} + 2) / (count(*) + 4)"
        return feature_struct(
            f"{count_sql} / count(*)",
            f"{smoothed_rate} * (1 - {smoothed_rate}) / count(*)",
        )

    def mean_feature(name: str) -> Column:
        return feature_struct(
            f"avg({name})", f"try_divide(var_pop({name}) + 1, count({name}))"
        )

    def cardinality_feature(name: str) -> Column:
        return rate_feature(
            f"least(hll_sketch_estimate(hll_sketch_agg({name})), count(*))"
        )

    feature_aggs = {
        "log_rows": feature_struct("ln(count(*))", "1 / count(*)"),
        **{name: rate_feature(f"count_if({name})") for name in _RATE_FEATURES},
        **{name: mean_feature(name) for name in _MEAN_FEATURES},
        **{
            f"distinct_{name}_share": cardinality_feature(name)
            for name in _CARDINALITY_FIELDS
        },
    }
    row_exprs = [
        f"{expression} AS {name}"
        for name, expression in (_RATE_FEATURES | _MEAN_FEATURES).items()
    ]
    aggregated_df = (
        validation.rows.selectExpr("*", *row_exprs)
        .groupBy(*BATCH_KEY)
        .agg(*counter_aggs(), *(agg.alias(name) for name, agg in feature_aggs.items()))
    )
    melted_df = melt(aggregated_df, _BATCH_SIZE_COLUMNS, list(feature_aggs), "trait")
    return melted_df.select(*_BATCH_SIZE_COLUMNS, "trait", "value.*").dropna()


def fit_baselines(features_df: DataFrame) -> DataFrame:
    """Compute the median (``usual``), robust ``spread`` and number of ``batches`` per source and feature."""
    return (
        features_df.groupBy("source_id", "trait")
        .agg(
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("q"),
            count("*").alias("batches"),
        )
        .selectExpr(
            "source_id",
            "trait",
            "batches",
            "q[1] AS usual",
            # Use the quartile closer to the median, since the other may be the outlier batch itself.
            f"2 * least(q[2] - q[1], q[1] - q[0]) / {_IQR_PER_STDDEV} AS spread",
        )
    )


def score_batches(
    features_df: DataFrame,
    baselines_df: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each batch's ``anomaly_score`` (its largest z-score) and the feature (``trait``) behind it.

    Batches from a source with too little history score 0 and have a null ``trait``. ``passes_gate``
    shows whether the quality gate's fixed thresholds would release the batch, even if anomalous.
    """
    eligible_baselines_df = baselines_df.filter(col("batches") >= MIN_BATCHES)
    z_score_sql = (
        f"abs(value - usual) / sqrt(pow(spread, 2) + noise + pow({_MIN_SPREAD}, 2))"
    )
    score_struct_sql = f"struct(round({z_score_sql}, 6) AS score, trait, value, usual)"
    scored_df = (
        features_df.join(eligible_baselines_df, ["source_id", "trait"], "left")
        .groupBy(*_BATCH_SIZE_COLUMNS)
        .agg(expr(f"max({score_struct_sql}) FILTER (WHERE usual IS NOT NULL) AS worst"))
    )
    return evaluate_quality_gate(scored_df).selectExpr(
        *BATCH_KEY,
        "coalesce(worst.score, 0) AS anomaly_score",
        f"coalesce(worst.score, 0) >= {threshold} AS is_unusual",
        "decision = 'released' AS passes_gate",
        "worst.trait",
        "round(worst.value, 6) AS trait_value",
        "round(worst.usual, 6) AS usual_value",
    )
