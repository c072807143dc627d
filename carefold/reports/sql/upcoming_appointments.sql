-- uses: care_contacts, default_locations
WITH standing AS (
    SELECT source_db, patient_id, kind, next_scheduled AS due_date
    FROM care_contacts WHERE day < DATE '2022-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY source_db, patient_id, kind ORDER BY day DESC, next_scheduled DESC NULLS LAST
    ) = 1
), diary AS (
    SELECT *, DATE '2022-04-01' + unnest(range(30))::INTEGER AS due_date
    FROM (SELECT source_db, unnest(['pickup', 'visit']) AS kind FROM default_locations)
)
SELECT source_db, kind, due_date, count(patient_id) AS patients
FROM diary LEFT JOIN standing USING (source_db, kind, due_date)
GROUP BY source_db, kind, due_date
