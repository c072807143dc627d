-- uses: home_answers
SELECT source_db, patient_id, encounter_datetime AS booked_at, value_datetime::DATE AS due
FROM home_answers
WHERE encounter_type IN (6, 9, 18) AND concept_id IN (1410, 5096) AND value_datetime IS NOT NULL
