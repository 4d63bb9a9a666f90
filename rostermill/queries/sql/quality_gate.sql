-- uses: run_summary
SELECT source_id, batch_no, valid_rows, invalid_rows,
       lag(valid_rows + invalid_rows) OVER (PARTITION BY source_id ORDER BY batch_no) AS previous_rows,
       CASE WHEN invalid_rows * 5 > valid_rows + invalid_rows THEN 'too_many_invalid'
            WHEN (valid_rows + invalid_rows) * 2 < previous_rows THEN 'shrunk'
            ELSE 'released' END AS decision,
       if(decision = 'released', valid_rows, 0) AS released_rows
FROM run_summary
