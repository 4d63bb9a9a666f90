"""Small helpers for working with the columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not re-evaluate it.

    Catalyst pushes a filter below ``withColumn`` by inlining the column's expression once per
    reference. It cannot inline generator output, so the expression is wrapped in ``explode``.
    """
    return df.select("*", explode(array(expr)).alias(name))


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into one row per cell, with the keys, the column name and its ``value``."""
    struct_exprs = ", ".join(
        f"named_struct('{name}', '{c}', 'value', `{c}`)" for c in columns
    )
    return df.selectExpr(*keys, f"inline(array({struct_exprs}))")
