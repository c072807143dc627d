-- uses: consolidated_roster, retention_status
SELECT source_db, patient_id,
       row_number() OVER (PARTITION BY source_db ORDER BY days_overdue NULLS LAST, patient_id) AS call_order,
       days_overdue, nid, nome_completo, telefone, bairro, ponto_referencia
FROM consolidated_roster JOIN retention_status USING (source_db, patient_id, estado)
WHERE estado = 'ABANDONO NAO NOTIFICADO' AND death = 0 AND state IS NULL
