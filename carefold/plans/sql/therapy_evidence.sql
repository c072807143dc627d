-- uses: default_locations, home_answers
SELECT e.*
FROM (
    SELECT source_db, patient_id, 'regimen' AS kind, encounter_datetime AS shown_at
    FROM home_answers
    WHERE encounter_type IN (6, 9, 18) AND concept_id = 1255 AND value_coded = 1256
    UNION ALL
    SELECT source_db, patient_id, 'recorded_date', value_datetime
    FROM home_answers
    WHERE encounter_type IN (6, 9, 18, 53) AND concept_id = 1190
    UNION ALL
    SELECT source_db, patient_id, 'enrolment', date_enrolled
    FROM patient_program JOIN default_locations USING (source_db, location_id)
    WHERE voided = 0 AND program_id = 2
    UNION ALL
    SELECT source_db, patient_id, 'pickup', encounter_datetime
    FROM encounter JOIN default_locations USING (source_db, location_id)
    WHERE voided = 0 AND encounter_type = 18
) e
JOIN person p ON p.source_db = e.source_db AND p.person_id = e.patient_id
WHERE p.patient_voided = 0
