-- uses: live_phones, default_locations
SELECT source_db, person_id, uuid AS patient_uuid, 'telefone' AS person_attribute_type, value, location_uuid
FROM live_phones JOIN person USING (source_db, person_id) JOIN default_locations USING (source_db)
WHERE voided = 0
