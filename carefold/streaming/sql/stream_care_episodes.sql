WITH contacts AS (
    SELECT source_db, patient_id, encounter_datetime::DATE AS day,
           day - lag(day) OVER (PARTITION BY source_db, patient_id ORDER BY day) AS gap
    FROM encounter WHERE voided = 0 AND encounter_type IN (6, 9, 18) AND encounter_datetime IS NOT NULL
)
SELECT source_db, patient_id, min(day) AS first_day, max(day) AS last_day, count(*) AS encounters
FROM (
    SELECT *, count(*) FILTER (gap > 210) OVER (PARTITION BY source_db, patient_id ORDER BY day) AS episode
    FROM contacts
)
GROUP BY source_db, patient_id, episode
