-- uses: monthly_statuses, retention_status
SELECT source_db, patient_id,
       CASE WHEN b.estado IS NULL THEN 'new' WHEN b.estado = 'ACTIVO EM TARV' THEN 'lost'
            ELSE 'returned' END AS movement,
       b.estado AS estado_before, a.estado AS estado_after, last_scheduled
FROM retention_status a
LEFT JOIN (SELECT * FROM monthly_statuses WHERE cut_off = DATE '2022-01-01') b USING (source_db, patient_id)
WHERE a.estado IS DISTINCT FROM b.estado
