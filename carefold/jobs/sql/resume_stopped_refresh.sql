-- uses: refreshed_facts, refresh_patients, loaded_rows, transfer_log
WITH phones AS (
    SELECT * FROM loaded_rows WHERE table_name = 'person_attribute'
), superseded AS (
    SELECT patient_uuid FROM phones UNION SELECT uuid FROM refresh_patients SEMI JOIN phones USING (location_uuid)
), stored_rows AS (
    SELECT table_name, location_uuid FROM refreshed_facts WHERE table_name NOT IN ('patient', 'person_attribute')
    UNION ALL SELECT 'patient', location_uuid FROM refresh_patients
    UNION ALL SELECT table_name, NULL FROM phones
    UNION ALL
    SELECT table_name, NULL
    FROM old_index ANTI JOIN superseded USING (patient_uuid) WHERE table_name = 'person_attribute'
), counted AS (
    SELECT table_name, coalesce(location_uuid, '') AS location_uuid, count(*) AS row_count
    FROM stored_rows GROUP BY 1, 2
)
SELECT *, (
    SELECT count(*) FROM transfer_log l
    WHERE l.process_status = 'Finished' AND l.table_name = c.table_name
      AND (l.location_uuid = c.location_uuid OR c.table_name = 'person_attribute')
) AS finished_entries
FROM counted c
