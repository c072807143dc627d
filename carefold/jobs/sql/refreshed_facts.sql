-- uses: loaded_rows
SELECT * FROM loaded_rows
UNION ALL BY NAME
SELECT * FROM old_index ANTI JOIN loaded_rows USING (table_name, location_uuid)
