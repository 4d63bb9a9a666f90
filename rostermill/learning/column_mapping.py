"""Predict the schema field of a sheet column from its values, for headers that match no alias.

Each column is represented by features that are frequent among its cells, such as character pattern,
suffix or decade, and classified with multinomial logistic regression. Header text is not used.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
)

from rostermill.employees import FIELDS
from rostermill.functions.text import strip
from rostermill.learning.training import TrainingResult, save_model_and_metrics
from rostermill.operators.columns import compute_once
from rostermill.storage.scratch import materialize

CLASSES = ("other", *FIELDS)
COLUMN_KEY = ["sheet_id", "col_no"]

# Feature hashing bounds the number of features per column, regardless of its row count.
_NUM_HASH_FEATURES = 1 << 12

# A feature is emitted once for each threshold that its relative frequency in the column reaches.
_FREQUENCY_THRESHOLDS = (0.04, 0.25, 0.7)


def train_and_predict(
    sheets_df: DataFrame, rows_df: DataFrame, labels_df: DataFrame, output_path: str
) -> TrainingResult:
    """Train on the labelled columns, save the model and its accuracy, and predict every column."""
    features_df = materialize(extract_column_features(rows_df))
    model = train(features_df, labels_df)
    predictions_df = predict(model, sheets_df, features_df)
    return save_model_and_metrics(
        model, predictions_df, evaluate_holdout(predictions_df, labels_df), output_path
    )


def extract_column_features(rows_df: DataFrame) -> DataFrame:
    """Extract the features (``traits``) of each non-empty column, keyed by ``sheet_id`` and ``col_no``."""
    cells_df = rows_df.select("sheet_id", posexplode("cells").alias("col_no", "cell"))
    values_df = compute_once(cells_df, "value", strip("cell")).filter("value != ''")
    # Each cell also emits one null feature, whose count is the column's total cell count.
    hashed_features = [
        pmod(F.hash(lit(name), expr), lit(_NUM_HASH_FEATURES))
        for name, expr in _feature_expressions().items()
    ]
    counts_df = (
        values_df.select(*COLUMN_KEY, "value", _parse_small_integer().alias("number"))
        .withColumn("trait", explode(array(lit(None), *hashed_features)))
        .groupBy(*COLUMN_KEY, "trait")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("min(number) AS low"),
            F.expr("max(number) AS high"),
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("max(cells) FILTER (WHERE trait IS NULL) AS total"),
            F.expr(
                "collect_list(struct(trait, cells)) FILTER (WHERE trait IS NOT NULL) AS seen"
            ),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
    )
    frequent_features_sql = ", ".join(
        f"transform(filter(seen, t -> t.cells >= {threshold} * total), t -> '{threshold} ' || t.trait)"
        for threshold in _FREQUENCY_THRESHOLDS
    )
    # Individual row numbers look like IDs, but the column starts at 0 or 1 and ends near the row count.
    row_number_feature_sql = (
        "concat_ws(' ', 'numbers', least(low, 2), high - low < total)"
    )
    return counts_df.selectExpr(
        *COLUMN_KEY,
        f"concat({frequent_features_sql}, array({row_number_feature_sql})) AS traits",
    )


def train(features_df: DataFrame, labels_df: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on columns that have a valid ``field_name`` label and are not ``held_out``."""
    training_df = features_df.join(
        _select_labeled(labels_df, held_out=False), COLUMN_KEY
    ).select(
        "traits", array_position(lit(list(CLASSES)), col("field_name")) - 1, lit(1.0)
    )
    # Add one blank example per class so that every class is represented and "other" is the default.
    prior_df = features_df.sparkSession.range(0, len(CLASSES), 1, 1).selectExpr(
        "array('') AS traits", "id AS label", "if(id = 0, 1D, 0.01D) AS weight"
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, maxIter=15
    )
    return estimator.fit(_vectorize(materialize(prior_df.union(training_df))))


def predict(
    model: LogisticRegressionModel, sheets_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return ``predicted_field`` and ``confidence`` for each header; both are null for an empty column."""
    scored_df = model.transform(_vectorize(features_df)).select(
        *COLUMN_KEY,
        get(lit(list(CLASSES)), col("prediction").cast("int")).alias("predicted_field"),
        F.round(array_max(vector_to_array(col("probability"))), 6).alias("confidence"),
    )
    headers_df = sheets_df.select(
        "sheet_id", posexplode("headers").alias("col_no", "header")
    )
    return headers_df.select(*COLUMN_KEY).join(scored_df, COLUMN_KEY, "left")


def evaluate_holdout(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled, non-empty holdout ``columns`` and their ``accuracy``."""
    holdout_df = predictions_df.filter("predicted_field IS NOT NULL").join(
        _select_labeled(labels_df, True), COLUMN_KEY
    )
    return holdout_df.selectExpr(
        "count(*) AS columns", "avg(int(predicted_field = field_name)) AS accuracy"
    )


def _select_labeled(labels_df: DataFrame, held_out: bool) -> DataFrame:
    split_df = labels_df.filter(
        (col("held_out") == held_out) & col("field_name").isin(*CLASSES)
    )
    return split_df.select(*COLUMN_KEY, "field_name").distinct()


def _vectorize(features_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(features_df)


def _parse_small_integer() -> Column:
    return when(col("value").rlike(r"\A[0-9]{1,15}\z"), col("value").try_cast("bigint"))


def _feature_expressions() -> dict[str, Column]:
    value_shape = col("value")
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]+", "9"),
    ):
        value_shape = regexp_replace(value_shape, pattern, replacement)
    decade_pattern = r"(?<![0-9])((?:18|19|20)[0-9])[0-9](?![0-9])"
    return {
        "outline": value_shape,
        "length": F.expr("least(length(value), 30)"),
        "ending": F.expr("lower(right(value, 2))"),
        "decade": regexp_extract("value", decade_pattern, 1),
        "marks": F.expr(
            "struct(contains(value, '@'), contains(value, ' '), value < 'A')"
        ),
    }
