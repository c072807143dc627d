-- Each patient's status at every monthly cut-off at which they are in the cohort.
-- uses: therapy_evidence, appointments
WITH members AS (
    SELECT DISTINCT source_db, patient_id, moment
    FROM (
        SELECT *, unnest(generate_series(DATE '2019-02-01', DATE '2022-04-01', INTERVAL 1 MONTH)) AS moment
        FROM therapy_evidence
    )
    WHERE shown_at <= moment
)
SELECT m.source_db, m.patient_id, moment::DATE AS cut_off,
       if(moment::DATE - max(a.due) <= 28, 'ACTIVO EM TARV', 'ABANDONO NAO NOTIFICADO') AS estado
FROM members m
LEFT JOIN appointments a ON a.source_db = m.source_db AND a.patient_id = m.patient_id AND a.booked_at <= m.moment
GROUP BY m.source_db, m.patient_id, moment
