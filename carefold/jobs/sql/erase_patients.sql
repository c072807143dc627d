-- Rows before and after everyone with a death record is erased, and after the next whole refresh.
-- uses: death_records, loaded_rows, conform_patients
WITH request AS (
    SELECT uuid AS whose FROM person SEMI JOIN death_records USING (source_db, person_id)
), inherited AS (
    SELECT table_name, if(table_name = 'person_attribute', NULL, location_uuid) AS location_uuid,
           if(table_name = 'patient', uuid, patient_uuid) AS whose
    FROM old_index
    WHERE table_name IN ('patient', 'drug_pickup', 'patient_visit', 'viral_load', 'patient_program', 'person_attribute')
), kept AS (
    SELECT * FROM inherited ANTI JOIN request USING (whose)
), loaded AS (
    SELECT *
    FROM (
        SELECT table_name, location_uuid, patient_uuid AS whose FROM loaded_rows
        UNION ALL SELECT 'patient', location_uuid, uuid FROM conform_patients
    ) ANTI JOIN request USING (whose)
), at_facilities AS (
    SELECT *
    FROM (SELECT * FROM loaded UNION ALL SELECT * FROM kept ANTI JOIN loaded USING (table_name, location_uuid))
    WHERE table_name <> 'person_attribute'
), new_phones AS (
    SELECT * FROM loaded WHERE table_name = 'person_attribute'
), superseded AS (
    SELECT whose FROM new_phones
    UNION SELECT whose FROM at_facilities SEMI JOIN new_phones USING (location_uuid) WHERE table_name = 'patient'
), moments AS (
    SELECT 'start' AS moment, table_name, location_uuid FROM inherited
    UNION ALL SELECT 'erased', table_name, location_uuid FROM kept
    UNION ALL SELECT 'end', table_name, location_uuid FROM at_facilities
    UNION ALL SELECT 'end', table_name, NULL FROM new_phones
    UNION ALL
    SELECT 'end', table_name, NULL FROM kept ANTI JOIN superseded USING (whose) WHERE table_name = 'person_attribute'
)
SELECT table_name, coalesce(location_uuid, '') AS location_uuid,
       count(*) FILTER (moment = 'start') - count(*) FILTER (moment = 'erased') AS erased_rows,
       count(*) FILTER (moment = 'erased') AS kept_rows, count(*) FILTER (moment = 'end') AS final_rows
FROM moments
GROUP BY 1, 2
