-- uses: monthly_statuses
SELECT source_db, patient_id, cut_off AS valid_from,
       lead(cut_off) OVER (PARTITION BY source_db, patient_id ORDER BY cut_off) AS valid_to, estado
FROM (
    SELECT * FROM monthly_statuses
    QUALIFY estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY source_db, patient_id ORDER BY cut_off)
)
