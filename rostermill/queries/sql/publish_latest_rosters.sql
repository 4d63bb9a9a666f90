-- uses: clean_staged_batches, newest_batches
SELECT * FROM clean_staged_batches SEMI JOIN newest_batches USING (source_id, batch_no)
