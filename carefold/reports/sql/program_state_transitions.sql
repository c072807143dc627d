-- uses: enrolment_states
WITH steps AS (
    SELECT DISTINCT source_db, patient_id, patient_program_id, state, start_date
    FROM enrolment_states WHERE person_voided = 0 AND state IS NOT NULL AND start_date IS NOT NULL
), moves AS (
    SELECT *, lag(state) OVER enrolment AS from_state, start_date - lag(start_date) OVER enrolment AS gap
    FROM steps WINDOW enrolment AS (PARTITION BY source_db, patient_program_id ORDER BY start_date, state)
)
SELECT source_db, from_state, state AS to_state, count(*) AS transitions,
       count(DISTINCT patient_id) AS patients, avg(gap) AS mean_days
FROM moves WHERE from_state IS NOT NULL GROUP BY source_db, from_state, state
