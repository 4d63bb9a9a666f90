"""Cluster employee records by person across sources, and merge each cluster into a golden record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lower,
    struct,
    when,
)

from rostermill.employees import DETAIL_FIELDS, EMPLOYEE_KEY
from rostermill.functions.text import extract_digits
from rostermill.operators.buckets import collect_bucket_members
from rostermill.operators.components import connected_components
from rostermill.operators.lookup import id_range_salt, lookup_join
from rostermill.people.duplicates import get_latest_records
from rostermill.storage.outputs import write_tables
from rostermill.storage.scratch import cached, materialize

# Contacts shared by more employees than this are placeholders or switchboards, so matching ignores them.
MAX_CONTACT_HOLDERS = 10

_MIN_PHONE_DIGITS = 7
_LINK_COLUMNS = ("row_id", *EMPLOYEE_KEY, "cluster_id", "cluster_size")


def build_person_clusters(
    records: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Cluster employees that are transitively linked by shared emails or phone numbers."""
    people = get_latest_records(records, "email", "phone_number")
    return with_clusters(people, max_holders).select(*_LINK_COLUMNS)


def with_clusters(
    people: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Add ``cluster_id`` (the minimum ``row_id`` in the cluster) and ``cluster_size``."""
    people = materialize(people)
    phone_digits = extract_digits("phone_number")
    contacts = array(
        lower("email"), when(length(phone_digits) >= _MIN_PHONE_DIGITS, phone_digits)
    )
    bucket_entries = people.select(
        explode(contacts).alias("bucket"), col("row_id").alias("id")
    )
    edges = (
        collect_bucket_members(bucket_entries.filter("bucket IS NOT NULL"), max_holders)
        .selectExpr(
            "array_min(members.id) AS left_id", "explode(members.id) AS right_id"
        )
        .filter("left_id != right_id")
    )
    components = connected_components(edges).withColumnRenamed("node", "row_id")
    clusters = components.groupBy("component").agg(
        expr("min(row_id) AS lowest"), expr("count(*) AS size")
    )
    members = lookup_join(components, clusters, ["component"], id_range_salt("row_id"))
    return people.join(members, "row_id", "left").selectExpr(
        *people.columns,
        "coalesce(lowest, row_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def merge_clusters(members: DataFrame) -> DataFrame:
    """Return one record per cluster, with its latest details, latest non-null phone and earliest hire date."""
    recency = struct("received_at", "row_id")
    return (
        members.groupBy("cluster_id", "source_id")
        .agg(
            F.max(
                struct(recency, "first_name", "last_name", "email", "job_title")
            ).alias("best"),
            F.max(
                when(isnotnull("phone_number"), struct(recency, "phone_number"))
            ).alias("phone"),
            F.min("hire_date").alias("hire_date"),
            count("*").alias("members"),
        )
        .groupBy("cluster_id")
        .agg(
            *(
                F.max("best")[name].alias(name)
                for name in ("first_name", "last_name", "email", "job_title")
            ),
            F.max("phone")["phone_number"].alias("phone_number"),
            F.min("hire_date").alias("first_hire_date"),
            F.sum("members").alias("members"),
            count("*").alias("sources"),
        )
    )


def write_golden_records(records: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the merged records to ``people`` and the employee-to-cluster mapping to ``links``."""
    with cached(
        with_clusters(get_latest_records(records, "received_at", *DETAIL_FIELDS))
    ) as members:
        return write_tables(
            output_dir,
            people=merge_clusters(members),
            links=members.select(*_LINK_COLUMNS),
        )
