-- uses: dated_answers
SELECT source_db, obs_id, patient_id, day AS pickup_date, value_datetime::DATE AS next_scheduled,
       uuid, patient_uuid, location_uuid
FROM dated_answers
WHERE concept_id = 5096 AND encounter_type = 18
