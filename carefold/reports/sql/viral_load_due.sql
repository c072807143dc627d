-- uses: retention_status, latest_viral_load
SELECT source_db, patient_id,
       CASE suppressed WHEN TRUE THEN 'routine' WHEN FALSE THEN 'repeat_after_high' ELSE 'never_tested' END AS reason,
       CASE suppressed WHEN TRUE THEN data_cv + 365 WHEN FALSE THEN data_cv + 90 ELSE data_inicio + 180 END AS due_date,
       data_cv AS last_test, last_scheduled AS next_appointment
FROM retention_status LEFT JOIN latest_viral_load USING (source_db, patient_id)
WHERE estado = 'ACTIVO EM TARV' AND due_date <= DATE '2022-04-01'
