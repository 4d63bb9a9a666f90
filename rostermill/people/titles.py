"""Map misspelt job titles to their most frequent spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from rostermill.operators.components import connected_components
from rostermill.operators.edit_distance import close_pairs
from rostermill.operators.lookup import id_range_salt, lookup_join
from rostermill.storage.scratch import materialize


def group_title_variants(records: DataFrame) -> DataFrame:
    """Cluster lowercased titles transitively at edit distance 1 and map each to the most frequent variant."""
    titles = materialize(
        records.groupBy(lower("job_title").alias("text")).agg(
            expr("min(row_id) AS id"), expr("count(*) AS title_rows")
        )
    )
    edges = close_pairs(titles.selectExpr("id", "0 AS block", "text"), max_edits=1)
    clustered_titles = titles.join(
        connected_components(edges).withColumnRenamed("node", "id"), "id", "left"
    )
    clusters = (
        clustered_titles.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            expr("min(struct(-title_rows, text)).text AS usual"),
            expr("count(*) AS size"),
        )
    )
    return lookup_join(
        clustered_titles, clusters, ["component"], id_range_salt("id"), "left"
    ).selectExpr(
        "text AS title",
        "title_rows",
        "coalesce(usual, text) AS usual_title",
        "coalesce(size, 1) AS group_titles",
    )
