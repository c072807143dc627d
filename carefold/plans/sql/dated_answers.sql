-- Answers in dated encounters of live people, which is what the fact extracts draw on.
-- uses: home_answers
SELECT a.*, a.encounter_datetime::DATE AS day, p.uuid AS patient_uuid
FROM home_answers a
JOIN person p ON p.source_db = a.source_db AND p.person_id = a.patient_id
WHERE p.voided = 0 AND a.encounter_datetime IS NOT NULL
