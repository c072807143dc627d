-- uses: dated_answers
SELECT source_db, obs_id, patient_id, day AS date_visit, value_datetime::DATE AS next_scheduled,
       uuid, patient_uuid, location_uuid
FROM dated_answers
WHERE concept_id = 1410 AND encounter_type IN (6, 9)
