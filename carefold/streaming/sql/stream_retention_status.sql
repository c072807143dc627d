-- uses: appointments
SELECT a.source_db, a.patient_id, count(*) AS appointments, max(due) AS last_scheduled,
       if(max(due) + 28 >= DATE '2022-04-01', 'ACTIVO EM TARV', 'ABANDONO NAO NOTIFICADO') AS estado
FROM appointments a JOIN person p ON p.source_db = a.source_db AND p.person_id = a.patient_id
WHERE p.patient_voided = 0 AND booked_at <= TIMESTAMP '2022-04-01 00:00:00'
GROUP BY a.source_db, a.patient_id
