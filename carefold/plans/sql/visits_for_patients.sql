SELECT date_visit, next_scheduled, uuid, patient_uuid, location_uuid
FROM old_index
WHERE table_name = 'patient_visit' AND patient_uuid IN (
    SELECT p.uuid FROM person p JOIN patient_program g ON g.source_db = p.source_db AND g.patient_id = p.person_id
    WHERE g.voided = 0 AND g.program_id = 2 AND g.date_completed IS NOT NULL
)
