-- uses: retention_status, patient_masters
SELECT master_db, master_id, count(*) OVER one_person AS records, min(r.data_inicio) OVER one_person AS data_inicio,
       source_db AS current_db, patient_id AS current_id, last_scheduled, estado
FROM retention_status r JOIN patient_masters USING (source_db, patient_id)
WINDOW one_person AS (PARTITION BY master_db, master_id)
QUALIFY row_number() OVER (one_person ORDER BY last_scheduled DESC NULLS LAST, source_db, patient_id) = 1
