"""Reports on header drift and on how the headers of delivered sheets map to the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull

from rostermill.employees import EMPLOYEES
from rostermill.operators.conform import with_layout
from rostermill.operators.ordering import with_previous_row
from rostermill.schema import RecordSchema


def detect_header_drift(
    sheets: DataFrame, schema: RecordSchema = EMPLOYEES
) -> DataFrame:
    """Return the sheets whose normalised headers differ from those of their source's previous sheet.

    A change is ``breaking`` if it turns an accepted layout into a rejected one.
    """
    layouts = with_layout(sheets, schema).selectExpr(
        "sheet_id",
        "source_id",
        "received_at",
        "normalized",
        "size(missing) > 0 AS refused",
    )
    return (
        with_previous_row(layouts, ["source_id"], ["received_at", "sheet_id"])
        .filter("normalized != previous.normalized")
        .selectExpr(
            "sheet_id",
            "source_id",
            "previous.sheet_id AS previous_sheet_id",
            "array_join(array_except(normalized, previous.normalized), '|') AS added",
            "array_join(array_except(previous.normalized, normalized), '|') AS removed",
            "refused AND NOT previous.refused AS breaking",
        )
    )


def find_unmapped_headers(
    sheets: DataFrame, rows: DataFrame, schema: RecordSchema = EMPLOYEES
) -> DataFrame:
    """Return the headers that map to no field, with counts of the rejected sheets and rows they occur in."""
    return (
        with_layout(sheets, schema)
        .selectExpr(
            "sheet_id",
            "source_id",
            "extra_columns.name AS names",
            "size(missing) > 0 AS refused",
        )
        .join(rows.groupBy("sheet_id").count(), "sheet_id", "left")
        .withColumn("header_name", explode("names"))
        .groupBy("header_name")
        .agg(
            expr("count(*) AS sheets"),
            expr("count(DISTINCT source_id) AS sources"),
            expr("count_if(refused) AS refused_sheets"),
            expr("sum(if(refused, coalesce(count, 0), 0)) AS refused_rows"),
        )
    )


def suggest_aliases(
    sheets: DataFrame,
    predictions: DataFrame,
    schema: RecordSchema = EMPLOYEES,
    min_agreement: float = 0.95,
) -> DataFrame:
    """Suggest unmapped headers as aliases when their columns are predicted to hold a missing field.

    ``predictions`` has a ``predicted_field`` per ``sheet_id`` and ``col_no``. Because an alias
    applies to every sheet, the prediction must hold in at least ``min_agreement`` of the rejected
    sheets in which the column has values. Positional headers such as ``column2`` are never suggested.
    """
    unmapped_columns = (
        with_layout(sheets, schema)
        .filter("size(missing) > 0")
        .selectExpr(
            "sheet_id", "missing", "inline(extra_columns) AS (header_name, col_no)"
        )
        .filter(~col("header_name").rlike("^(col|column|field|unnamed)?_?[0-9]+$"))
    )
    candidate_field = expr(
        "if(array_contains(missing, predicted_field), predicted_field, NULL)"
    )
    agreement = col("sheets") / F.sum("sheets").over(Window.partitionBy("header_name"))
    return (
        unmapped_columns.join(
            predictions.filter("predicted_field IS NOT NULL"), ["sheet_id", "col_no"]
        )
        .groupBy("header_name", candidate_field.alias("field_name"))
        .agg(count("*").alias("sheets"))
        .withColumn("agreement", agreement)
        .filter(isnotnull("field_name") & (col("agreement") >= min_agreement))
    )
