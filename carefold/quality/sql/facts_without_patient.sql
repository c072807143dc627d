SELECT table_name, location_uuid, count(*) AS stored_rows, count(*) FILTER (NOT known) AS orphaned_rows,
       count(DISTINCT patient_uuid) FILTER (NOT known) AS unknown_patients
FROM (
    SELECT *, EXISTS (SELECT 1 FROM old_index p WHERE p.table_name = 'patient' AND p.uuid = f.patient_uuid) AS known
    FROM old_index f WHERE table_name IN ('drug_pickup', 'patient_visit', 'viral_load', 'patient_program')
)
GROUP BY table_name, location_uuid
