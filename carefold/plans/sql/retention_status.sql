-- uses: art_cohort, appointments
SELECT c.source_db, c.patient_id, c.data_inicio, max(a.due) AS last_scheduled,
       (DATE '2022-04-01' - max(a.due))::INTEGER AS days_overdue,
       if(DATE '2022-04-01' - max(a.due) <= 28, 'ACTIVO EM TARV', 'ABANDONO NAO NOTIFICADO') AS estado
FROM art_cohort c
LEFT JOIN appointments a
  ON a.source_db = c.source_db AND a.patient_id = c.patient_id AND a.booked_at <= TIMESTAMP '2022-04-01 00:00:00'
GROUP BY c.source_db, c.patient_id, c.data_inicio
