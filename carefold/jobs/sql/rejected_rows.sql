-- uses: new_index_rows
SELECT TIMESTAMP '2022-04-01 06:00:00' AS process_date, table_name, location_uuid, patient_uuid, uuid, reject_reason
FROM new_index_rows WHERE reject_reason IS NOT NULL
