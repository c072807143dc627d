SELECT uuid, viral_load_value, viral_load_type, data_cv, origem_result, location_uuid, patient_uuid
FROM old_index
WHERE table_name = 'viral_load' AND patient_uuid IN (
    SELECT p.uuid FROM person p JOIN encounter e ON e.source_db = p.source_db AND e.patient_id = p.person_id
    WHERE e.voided = 0 AND year(e.encounter_datetime) = 2022 AND month(e.encounter_datetime) = 3
)
