"""Reports on duplicate deliveries and overdue sources."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, date_from_unix_date, expr, lit, when

from rostermill.operators.lookup import id_range_salt, lookup_join
from rostermill.storage.scratch import materialize


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return each non-empty file that duplicates an earlier payload, with the original file's ID.

    Payloads are read once and compared by their SHA-256 digest, so they are never shuffled.
    """
    digests = materialize(
        files.filter("length(payload) > 0").selectExpr(
            "file_id",
            "source_id",
            "received_at",
            "unhex(sha2(payload, 256)) AS digest",
            "bigint(length(payload)) AS payload_bytes",
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            expr("min(struct(received_at, file_id, source_id)) AS original"),
            expr("count(*) AS files"),
        )
        .filter("files > 1")
    )
    return (
        lookup_join(digests, originals, ["digest"], id_range_salt("file_id"))
        .filter("file_id != original.file_id")
        .selectExpr(
            "file_id",
            "original.file_id AS original_file_id",
            "payload_bytes",
            "source_id = original.source_id AS same_source",
        )
    )


def find_overdue_sources(
    sources: DataFrame, deliveries: Iterable[DataFrame], gap_multiplier: float = 2
) -> DataFrame:
    """Return each source's delivery cadence and freshness status.

    A source is overdue if the days since its last delivery exceed ``gap_multiplier`` times its
    median gap between deliveries. ``deliveries`` need a ``source_id`` and a ``received_at``; a
    source's deliveries on the same day count as one. The reference date is the latest delivery date
    across all sources. A source with too few delivery days has the ``status`` ``never`` or ``once``.
    """
    delivery_day_dfs = (
        df.selectExpr("source_id", "unix_date(date(received_at)) AS day")
        for df in deliveries
    )
    # The collected set is bounded: at most one entry per calendar day, regardless of delivery volume.
    days_by_source = materialize(
        reduce(DataFrame.union, delivery_day_dfs)
        .groupBy("source_id")
        .agg(expr("sort_array(collect_set(day)) AS days"))
    )
    as_of_day = lit(days_by_source.agg(F.max(array_max("days"))).first()[0]).cast("int")
    gaps_expr = (
        "sort_array(transform(slice(days, 2, size(days)), (day, at) -> day - days[at]))"
    )
    median_expr = "(get(gaps, int((size(gaps) - 1) div 2)) + get(gaps, int(size(gaps) div 2))) / 2"
    status = (
        when(col("delivery_days") == 0, "never")
        .when(col("delivery_days") == 1, "once")
        .when(col("silent_days") > gap_multiplier * col("usual_gap_days"), "overdue")
        .otherwise("on_time")
    )
    return (
        sources.select("source_id")
        .join(days_by_source.withColumn("gaps", expr(gaps_expr)), "source_id", "left")
        .select(
            "source_id",
            expr("bigint(nvl2(days, size(days), 0)) AS delivery_days"),
            date_from_unix_date(array_max("days")).alias("last_day"),
            (as_of_day - array_max("days")).alias("silent_days"),
            expr(median_expr).alias("usual_gap_days"),
        )
        .withColumn("status", status)
    )
