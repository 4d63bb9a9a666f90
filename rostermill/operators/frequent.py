"""Find the frequent values (heavy hitters) of string columns without shuffling the rare ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from rostermill.operators.columns import melt
from rostermill.session import get_partition_count


def frequent_values(df: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Return each ``value`` that accounts for at least ``share`` of the non-null cells of a ``column_name``.

    ``rows`` overestimates the true count by less than ``tolerance`` times the number of cells, so values
    within that margin below ``share`` may also appear. Each task builds a frequent-items sketch, and
    the sketches are merged in two stages so that no single task receives them all.
    """
    # A sketch with M counters has a maximum error of 3.5 / M times the total count.
    num_counters = math.ceil(3.5 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    merge_group = spark_partition_id() % math.isqrt(
        get_partition_count(df.sparkSession)
    )
    return (
        melt(df, [], df.columns)
        .filter("value IS NOT NULL")
        .withColumn("lane", merge_group)
        .groupBy("column_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            expr("count(*) AS cells"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            expr("sum(cells) AS cells"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {min(top_k, num_counters)})) AS (value, rows)",
        )
        .filter(col("rows") >= col("cells") * share)
        .select("column_name", "value", "rows")
    )
