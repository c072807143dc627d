-- uses: new_index_rows
SELECT *, CASE WHEN new_rows = 0 THEN 'kept' WHEN stored_rows = 0 THEN 'added'
               WHEN new_rows < stored_rows THEN 'shrinks' ELSE 'replaced' END AS effect
FROM (
    SELECT table_name, location_uuid, count(*) FILTER (source_db IS NULL) AS stored_rows,
           count(source_db) - count(reject_reason) AS new_rows, count(reject_reason) AS rejected_rows
    FROM (SELECT * FROM new_index_rows UNION ALL BY NAME SELECT * FROM old_index)
    WHERE table_name IN ('drug_pickup', 'patient_visit', 'viral_load', 'patient_program')
    GROUP BY table_name, location_uuid
)
