-- uses: new_index_rows
SELECT * FROM new_index_rows WHERE reject_reason IS NULL
