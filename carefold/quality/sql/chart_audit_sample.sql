-- uses: retention_status
SELECT *, stratum_size / ((stratum_size + 19) // 20) AS weight
FROM (
    SELECT source_db, patient_id, estado,
           row_number() OVER (
               PARTITION BY source_db, estado ORDER BY sha256('2022Q1:' || source_db || ':' || patient_id), patient_id
           ) AS draw_order,
           count(*) OVER (PARTITION BY source_db, estado) AS stratum_size
    FROM retention_status
)
WHERE draw_order <= (stratum_size + 19) // 20
