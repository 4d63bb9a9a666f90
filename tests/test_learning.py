"""Test the models for held-out accuracy, label leakage and consistent predictions after save and load."""

import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import concat, expr, lit

from rostermill.employees import EMPLOYEES, FIELDS
from rostermill.learning import anomalies, column_mapping, record_matching
from rostermill.plans.tables import validate_batches
from rostermill.queries import learning
from rostermill.queries.sheets import ADDITIONAL_ALIASES
from rostermill.queries.tables import TEXT_COLUMNS, read_table
from rostermill.reports.layouts import suggest_aliases
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.staff import staged, make_staged_df


@pytest.fixture
def table(spark, sample_tables):
    return lambda name: read_table(spark, sample_tables.folder, name)


def test_column_model_predicts_fields_from_values(spark, sample_tables):
    rows = learning.learn_column_mapping(spark, sample_tables.folder).collect()
    predicted = {(row.sheet_id, row.col_no): row.predicted_field for row in rows}
    non_empty_columns = {
        (row["sheet_id"], col_no)
        for row in sample_tables.rows("sheet_rows")
        for col_no, cell in enumerate(row["cells"] or [])
        if cell and cell.strip()
    }
    assert len(rows) == sum(
        len(s["headers"] or []) for s in sample_tables.rows("sheet_headers")
    )
    assert all(
        (field is not None) == (column in non_empty_columns)
        for column, field in predicted.items()
    )
    assert all(
        0 <= row.confidence <= 1 if row.predicted_field else row.confidence is None
        for row in rows
    )
    correct = [
        predicted[label["sheet_id"], label["col_no"]] == label["field_name"]
        for label in sample_tables.run(
            "SELECT DISTINCT * FROM column_labels WHERE held_out"
        )
        if label["field_name"] and predicted.get((label["sheet_id"], label["col_no"]))
    ]
    assert len(correct) >= 100 and sum(correct) >= 0.9 * len(correct)


def test_saved_column_model_ignores_held_out_labels(table, tmp_path):
    sheets_df, rows_df, labels_df = map(
        table, ("sheet_headers", "sheet_rows", "column_labels")
    )
    baseline = column_mapping.train_and_predict(
        sheets_df, rows_df, labels_df, f"{tmp_path}/a"
    )
    mislabeled_df = labels_df.withColumn(
        "field_name", expr("if(held_out, 'email', field_name)")
    )
    retrained = column_mapping.train_and_predict(
        sheets_df, rows_df, mislabeled_df, f"{tmp_path}/b"
    )
    assert baseline.quality.first().accuracy > 0.9 > retrained.quality.first().accuracy
    loaded_model = LogisticRegressionModel.load(f"{tmp_path}/b/model")
    predictions_df = column_mapping.predict(
        loaded_model, sheets_df, column_mapping.extract_column_features(rows_df)
    )
    assert_rows_equal(predictions_df, collect_tuples(baseline.predictions))


def test_column_model_predicts_other_without_training_labels(table, tmp_path):
    labels_df = table("column_labels").filter("held_out")
    sheets_df = table("sheet_headers")
    rows_df = table("sheet_rows")
    result = column_mapping.train_and_predict(
        sheets_df, rows_df, labels_df, str(tmp_path)
    )
    assert {row.predicted_field for row in result.predictions.collect()} == {
        "other",
        None,
    }


def test_suggested_aliases_match_manual_aliases(spark, sample_tables):
    suggested = {
        row[0]: row[1]
        for row in learning.suggest_aliases(spark, sample_tables.folder).collect()
    }
    manual_aliases = EMPLOYEES.with_aliases(ADDITIONAL_ALIASES).alias_targets
    common_headers = suggested.keys() & manual_aliases.keys()
    assert len(common_headers) >= 3 and all(
        suggested[header] == manual_aliases[header] for header in common_headers
    )
    assert (
        not {"sex", "notes", "dept", *(f"column{number}" for number in range(9))}
        & suggested.keys()
    )


def test_header_with_conflicting_predictions_is_not_suggested_as_alias(spark):
    sheets_df = spark.createDataFrame(
        [(n, ["Surname", "Info", "Column3"]) for n in range(10)],
        ["sheet_id", "headers"],
    )
    fields_by_sheet = [
        ["last_name", "email" if n < 8 else "phone_number", "hire_date"]
        for n in range(10)
    ]
    columns = [
        (n, *column)
        for n, fields in enumerate(fields_by_sheet)
        for column in enumerate(fields)
    ]
    predictions_df = spark.createDataFrame(
        columns, ["sheet_id", "col_no", "predicted_field"]
    )
    assert suggest_aliases(sheets_df, predictions_df).collect() == [
        ("surname", "last_name", 10, 1.0)
    ]


def test_id_with_underscores_is_compared_by_numeric_value(spark):
    ids = ["1_000", "1_000", "1000", "1", "1_999"]
    rows_df = make_staged_df(
        spark, *(staged(n, 5, employee_id=text) for n, text in enumerate(ids))
    )
    pairs_df = spark.createDataFrame(
        [(0, n) for n in range(1, 5)], record_matching.PAIR_KEY
    )
    identical, no_underscore, prefix_only, different = (
        row.evidence
        for row in sorted(
            record_matching.extract_pair_features(pairs_df, rows_df).collect()
        )
    )
    assert identical == no_underscore != prefix_only == different


def test_match_model_is_accurate_on_held_out_pairs(spark, sample_tables):
    rows = learning.learn_record_matching(spark, sample_tables.folder).collect()
    labels = sample_tables.run("""SELECT DISTINCT * FROM match_labels
           WHERE left_row_id IN (SELECT row_id FROM employee_rows)
             AND right_row_id IN (SELECT row_id FROM employee_rows)""")
    predicted = {
        (row.left_row_id, row.right_row_id): row.predicted_same for row in rows
    }
    assert len(rows) == len(labels)
    assert all(
        0 <= row.match_score <= 1 and row.predicted_same == (row.match_score >= 0.5)
        for row in rows
    )
    correct = [
        predicted[label["left_row_id"], label["right_row_id"]] == label["same_person"]
        for label in labels
        if label["held_out"] and label["same_person"] is not None
    ]
    assert len(correct) >= 100 and sum(correct) >= 0.9 * len(correct)


def test_saved_match_model_ignores_held_out_labels_and_whitespace_padding(
    table, tmp_path
):
    labels_df = table("match_labels")
    rows_df = table("employee_rows")
    baseline = record_matching.train_and_score(labels_df, rows_df, f"{tmp_path}/a")
    metrics = baseline.quality.first()
    assert metrics.precision > 0.85 and metrics.recall > 0.85
    mislabeled_df = labels_df.withColumn("same_person", expr("same_person != held_out"))
    padded_df = rows_df.withColumns(
        {name: concat(lit("\t"), name, lit(" ")) for name in TEXT_COLUMNS}
    )
    record_matching.train_and_score(mislabeled_df, padded_df, f"{tmp_path}/b")
    loaded_model = LogisticRegressionModel.load(f"{tmp_path}/b/model")
    predictions_df = record_matching.score(
        loaded_model, record_matching.extract_pair_features(labels_df, padded_df)
    )
    assert_rows_equal(predictions_df, collect_tuples(baseline.predictions))


def test_match_scores_are_zero_without_training_labels(table, tmp_path):
    labels_df = table("match_labels").filter("held_out")
    result = record_matching.train_and_score(
        labels_df, table("employee_rows"), str(tmp_path)
    )
    assert {row.match_score for row in result.predictions.collect()} == {0.0}


def test_every_batch_gets_an_anomaly_score(spark, tables):
    scores_df = learning.batch_anomaly_scores(spark, tables.folder)
    batches = tables.run("SELECT DISTINCT source_id, batch_no FROM employee_rows")
    assert_rows_equal(
        scores_df.filter("anomaly_score BETWEEN 0 AND 1e6").select(
            "source_id", "batch_no"
        ),
        batches,
    )


def test_valid_batches_deviating_from_source_baseline_are_flagged(spark, tmp_path):
    rng, rows = random.Random(2), []
    for source in range(12):
        for batch in range(1, 7):
            anomaly_type = source if batch == 4 else None
            for number in rng.sample(
                range(100, 999), 600 if anomaly_type == 0 else rng.randint(55, 65)
            ):
                is_uppercase = anomaly_type == 1 or source == 11
                day, year = (
                    (1, 2010)
                    if anomaly_type == 2
                    else (rng.randint(1, 28), rng.randint(2000, 2020))
                )
                # Synthetic employee records that all pass validation.
                employee = (
                    str(number),
                    "Ada",
                    "LUND" if is_uppercase else "Lund",
                    f"person{number}@firm.example",
                    "Clerk",
                    None if anomaly_type == 3 or rng.random() < 0.1 else "555-010-0000",
                    f"{day}/1/{year}" if anomaly_type == 4 else f"{year}-01-{day}",
                )
                rows.append((len(rows), source, batch, *employee))
    staged_df = spark.createDataFrame(
        rows, ["row_id", "source_id", "batch_no", *FIELDS]
    )
    scores_df = anomalies.fit_and_score(validate_batches(staged_df), str(tmp_path))
    assert_rows_equal(
        scores_df.filter("is_unusual").select("source_id", "batch_no"),
        [(n, 4) for n in range(5)],
    )
