SELECT source_db, encounter_datetime::DATE AS activity_date, encounter_type, count(*) AS encounters,
       count(*) FILTER (date_created::DATE - encounter_datetime::DATE > 28) AS entered_late,
       max(date_created) AS last_entry
FROM encounter
WHERE voided = 0 AND encounter_datetime IS NOT NULL AND encounter_type IS NOT NULL
GROUP BY 1, 2, 3
