-- uses: care_contacts
WITH contact_days AS (
    SELECT source_db, patient_id, day, max(next_scheduled) AS due
    FROM care_contacts WHERE day < DATE '2022-04-01' GROUP BY source_db, patient_id, day
), spells AS (
    SELECT source_db, patient_id, a.day AS last_contact,
           greatest(a.day, max(b.due) FILTER (b.day <= a.day)) AS expected_on,
           min(b.day) FILTER (b.day > a.day) AS returned_on
    FROM contact_days a JOIN contact_days b USING (source_db, patient_id)
    GROUP BY source_db, patient_id, a.day
)
SELECT *, (coalesce(returned_on, DATE '2022-04-01') - expected_on)::INTEGER AS days_away
FROM spells WHERE days_away > 28
