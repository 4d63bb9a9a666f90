-- uses: typed_staged_rows, surviving_rows
SELECT * FROM typed_staged_rows WHERE row_id IN (SELECT row_id FROM surviving_rows WHERE is_valid)
