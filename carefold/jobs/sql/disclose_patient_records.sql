-- The inherited rows of everyone with a death record. The inherited patient table lacks most columns.
-- uses: death_records, conform_patients
SELECT *
FROM (
    SELECT * REPLACE (if(table_name = 'patient', uuid, patient_uuid) AS patient_uuid) FROM old_index
    UNION ALL BY NAME SELECT * FROM conform_patients WHERE FALSE
)
WHERE table_name IN ('patient', 'drug_pickup', 'patient_visit', 'viral_load', 'patient_program', 'person_attribute')
  AND patient_uuid IN (SELECT uuid FROM person SEMI JOIN death_records USING (source_db, person_id))
