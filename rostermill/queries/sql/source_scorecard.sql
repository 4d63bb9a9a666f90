-- uses: run_summary
WITH totals AS (
    SELECT source_id, source_name, sector, count(batch_no) AS batches,
           coalesce(sum(COLUMNS('_rows$')), 0)::BIGINT
    FROM feed_sources LEFT JOIN run_summary USING (source_id)
    GROUP BY source_id, source_name, sector
), shares AS (
    SELECT *, valid_rows / nullif(valid_rows + invalid_rows, 0) AS valid_share FROM totals
)
SELECT *, CASE WHEN valid_share IS NOT NULL
          THEN rank() OVER (PARTITION BY sector ORDER BY valid_share DESC NULLS LAST)
          END::INT AS sector_rank
FROM shares
