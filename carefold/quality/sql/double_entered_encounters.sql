WITH answers AS (
    SELECT source_db, encounter_id,
           list_sort(list(DISTINCT row(concept_id, value_coded, value_datetime, value_numeric))) AS content
    FROM obs WHERE voided = 0 GROUP BY source_db, encounter_id
)
SELECT source_db, encounter_id, patient_id,
       min(encounter_id) OVER copies AS original_id, count(*) OVER copies AS group_size
FROM encounter LEFT JOIN answers USING (source_db, encounter_id)
WHERE voided = 0 AND encounter_type IS NOT NULL AND encounter_datetime IS NOT NULL
WINDOW copies AS (PARTITION BY source_db, patient_id, encounter_type, encounter_datetime, content)
QUALIFY encounter_id > original_id
