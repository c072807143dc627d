-- uses: therapy_evidence
SELECT source_db, patient_id,
       min(shown_at) FILTER (kind = 'regimen') AS by_regimen,
       min(shown_at) FILTER (kind = 'recorded_date') AS by_recorded_date,
       min(shown_at) FILTER (kind = 'enrolment') AS by_enrolment,
       min(shown_at) FILTER (kind = 'pickup') AS by_pickup,
       min(shown_at)::DATE AS data_inicio
FROM therapy_evidence
WHERE shown_at <= TIMESTAMP '2022-04-01 00:00:00'
GROUP BY source_db, patient_id
