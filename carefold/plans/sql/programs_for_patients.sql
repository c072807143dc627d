SELECT estado, data_admissao, data_fim_tratamento, patient_uuid, location_uuid, uuid
FROM old_index
WHERE table_name = 'patient_program' AND patient_uuid IN (
    SELECT p.uuid
    FROM patient_program g
    JOIN patient_state t USING (source_db, patient_program_id)
    JOIN person p ON p.source_db = g.source_db AND p.person_id = g.patient_id
    WHERE g.voided = 0 AND t.voided = 0 AND t.state BETWEEN 7 AND 10
)
