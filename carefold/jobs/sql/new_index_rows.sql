-- The new rows of the five fact loads, a fact once per entry of its patient at the same instant.
-- uses: drug_pickups, clinical_visits, viral_loads, ordered_program_history, phone_attributes, dated_answers
WITH entries AS (
    SELECT 'drug_pickup' AS table_name, source_db, patient_id, encounter_datetime
    FROM encounter WHERE voided = 0 AND encounter_type = 18
    UNION ALL
    SELECT CASE WHEN concept_id = 1410 AND encounter_type IN (6, 9) THEN 'patient_visit'
                WHEN concept_id IN (856, 1305) AND encounter_type IN (6, 9, 13, 53) THEN 'viral_load' END,
           source_db, patient_id, encounter_datetime
    FROM encounter e JOIN obs o USING (source_db, encounter_id) WHERE e.voided = 0 AND o.voided = 0
), facts AS (
    SELECT 'drug_pickup' AS table_name, * FROM drug_pickups
    UNION ALL BY NAME SELECT 'patient_visit' AS table_name, * FROM clinical_visits
    UNION ALL BY NAME SELECT 'viral_load' AS table_name, * FROM viral_loads
), new_rows AS (
    SELECT f.*
    FROM facts f
    JOIN (SELECT source_db, obs_id, encounter_datetime FROM dated_answers) USING (source_db, obs_id)
    JOIN entries USING (table_name, source_db, patient_id, encounter_datetime)
    UNION ALL BY NAME SELECT 'patient_program' AS table_name, * FROM ordered_program_history
    UNION ALL BY NAME SELECT 'person_attribute' AS table_name, * FROM phone_attributes
)
SELECT *, CASE WHEN patient_uuid IS NULL THEN 'missing patient_uuid'
               WHEN uuid IS NULL AND table_name <> 'person_attribute' THEN 'missing uuid' END AS reject_reason
FROM new_rows
