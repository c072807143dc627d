-- The inherited index, the refreshed one, and that with two facilities returned to their inherited rows.
-- uses: loaded_rows, conform_patients, default_locations
WITH inherited AS (
    SELECT table_name, if(table_name = 'person_attribute', NULL, location_uuid) AS location_uuid,
           if(table_name = 'patient', uuid, patient_uuid) AS whose
    FROM old_index
    WHERE table_name IN ('patient', 'drug_pickup', 'patient_visit', 'viral_load', 'patient_program', 'person_attribute')
), loaded AS (
    SELECT table_name, location_uuid, patient_uuid AS whose FROM loaded_rows
    UNION ALL SELECT 'patient', location_uuid, uuid FROM conform_patients
), at_facilities AS (
    SELECT *
    FROM (SELECT * FROM loaded UNION ALL SELECT * FROM inherited ANTI JOIN loaded USING (table_name, location_uuid))
    WHERE table_name <> 'person_attribute'
), new_phones AS (
    SELECT * FROM loaded WHERE table_name = 'person_attribute'
), superseded AS (
    SELECT whose FROM new_phones
    UNION SELECT whose FROM at_facilities SEMI JOIN new_phones USING (location_uuid) WHERE table_name = 'patient'
), refreshed AS (
    SELECT * FROM at_facilities
    UNION ALL SELECT table_name, NULL, whose FROM new_phones
    UNION ALL SELECT * FROM inherited ANTI JOIN superseded USING (whose) WHERE table_name = 'person_attribute'
), both_versions AS (
    SELECT 0 AS version, * FROM inherited UNION ALL SELECT 1, * FROM refreshed
), chosen AS (
    SELECT location_uuid FROM default_locations WHERE source_db IN ('tazimbra', 'dolmarife_adultos')
), their_patients AS (
    SELECT whose FROM both_versions SEMI JOIN chosen USING (location_uuid) WHERE table_name = 'patient'
), marked AS (
    SELECT *, coalesce(
        if(table_name = 'person_attribute', whose IN (FROM their_patients), location_uuid IN (FROM chosen)), FALSE
    ) AS goes_back
    FROM both_versions
)
SELECT version, table_name, coalesce(location_uuid, '') AS location_uuid, count(*) AS row_count,
       count(DISTINCT whose) AS people
FROM (
    SELECT * FROM both_versions
    UNION ALL SELECT 2, table_name, location_uuid, whose FROM marked WHERE goes_back = (version = 0)
)
GROUP BY 1, 2, 3
