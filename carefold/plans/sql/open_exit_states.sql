-- uses: enrolment_states
SELECT source_db, patient_id, state_label AS state, start_date,
       count(*) OVER (PARTITION BY source_db, patient_id) AS open_exits
FROM enrolment_states s
WHERE s.state BETWEEN 7 AND 10 AND end_date IS NULL AND start_date <= DATE '2022-04-01'
QUALIFY row_number() OVER (PARTITION BY source_db, patient_id ORDER BY start_date DESC, s.state DESC) = 1
