WITH people AS (SELECT source_db, person_id AS patient_id, birthdate FROM person)
SELECT source_db, rule, count(*) AS failures
FROM (
    SELECT source_db, 'encounter_without_person' AS rule FROM encounter ANTI JOIN people USING (source_db, patient_id)
    UNION ALL
    SELECT source_db, 'obs_without_encounter'
    FROM obs ANTI JOIN encounter USING (source_db, encounter_id) WHERE encounter_id IS NOT NULL
    UNION ALL
    SELECT source_db, 'obs_person_mismatch'
    FROM obs JOIN encounter USING (source_db, encounter_id) WHERE person_id <> patient_id
    UNION ALL
    SELECT source_db, 'live_obs_in_voided_encounter'
    FROM obs JOIN encounter USING (source_db, encounter_id) WHERE obs.voided = 0 AND encounter.voided = 1
    UNION ALL
    SELECT source_db, 'state_without_enrolment'
    FROM patient_state ANTI JOIN patient_program USING (source_db, patient_program_id)
    UNION ALL
    SELECT source_db, 'state_ends_before_start' FROM patient_state WHERE end_date < start_date
    UNION ALL
    SELECT source_db, 'encounter_before_birth'
    FROM encounter JOIN people USING (source_db, patient_id) WHERE encounter_datetime::DATE < birthdate
    UNION ALL
    SELECT source_db, 'encounter_after_entry' FROM encounter WHERE encounter_datetime::DATE > date_created::DATE
)
GROUP BY source_db, rule
