"""Fuzzy matching for near-duplicates that exact deduplication misses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, lower, struct

from rostermill.employees import EMPLOYEE_KEY
from rostermill.functions.text import extract_digits, email_local_part
from rostermill.operators.buckets import expand_group_pairs
from rostermill.operators.dedup import latest
from rostermill.operators.edit_distance import close_pairs
from rostermill.operators.lookup import id_range_salt, lookup_join_materialized
from rostermill.operators.set_similarity import find_overlapping_sets, similar_texts
from rostermill.storage.scratch import materialize


def get_latest_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the key, ``row_id`` and given columns of each employee's last record in their latest batch."""
    projected = records.select(*EMPLOYEE_KEY, "batch_no", "row_id", *columns)
    return latest(projected, EMPLOYEE_KEY, ["batch_no", "row_id"]).drop("batch_no")


def find_near_duplicate_people(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all employee pairs with the same source and hire date and names within ``max_edits`` edits."""
    people = get_latest_records(records, "hire_date", "first_name", "last_name").select(
        "row_id",
        struct("source_id", "hire_date").alias("block"),
        lower(concat_ws(" ", "first_name", "last_name")).alias("text"),
    )
    pairs = _join_similar_rows(
        people, partial(close_pairs, max_edits=max_edits), ["block", "0 AS distance"]
    )
    return pairs.select("left_row_id", "right_row_id", "block.source_id", "distance")


def find_similar_people(records: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return employee pairs from any source with a similar name, email local part and phone digits."""
    phone_digits = coalesce(extract_digits("phone_number"), lit(""))
    match_text = lower(
        concat_ws(
            " ", "first_name", "last_name", email_local_part("email"), phone_digits
        )
    )
    people = get_latest_records(
        records, "first_name", "last_name", "email", "phone_number"
    )
    texts = people.select("row_id", match_text.alias("text"))
    return _join_similar_rows(
        texts, partial(similar_texts, threshold=threshold), ["1D AS similarity"]
    )


def find_overlapping_sources(records: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return source pairs whose email sets have an estimated Jaccard similarity of at least ``threshold``."""
    members = records.selectExpr("source_id AS id", "lower(email) AS member")
    pairs = find_overlapping_sets(members, threshold)
    return pairs.toDF("left_source_id", "right_source_id", "estimated_overlap")


def _join_similar_rows(
    df: DataFrame,
    similarity_join: Callable[[DataFrame], DataFrame],
    exact_match_exprs: Sequence[str],
) -> DataFrame:
    """Run a similarity join on the distinct values of ``df``, then expand the matches to row pairs.

    ``exact_match_exprs`` are SQL expressions for the join's other output columns when two rows are equal.
    """
    df = materialize(df)
    value_columns = df.drop("row_id").columns
    groups = materialize(
        df.groupBy(*value_columns).agg(
            expr("min(row_id) AS id"), expr("count(*) AS size")
        )
    )
    duplicate_groups = groups.filter("size > 1").drop("size")
    exact_matches = duplicate_groups.selectExpr(
        "id AS left_id", "id AS right_id", *exact_match_exprs
    )
    members = lookup_join_materialized(
        df, duplicate_groups, value_columns, id_range_salt("row_id"), "left"
    ).selectExpr("coalesce(id, row_id) AS id", "row_id")
    return expand_group_pairs(
        similarity_join(groups.drop("size")).unionByName(exact_matches), members
    )
