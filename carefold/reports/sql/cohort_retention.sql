-- uses: art_cohort, appointments
WITH milestones AS (
    SELECT *, data_inicio + to_months(months_after) AS moment
    FROM (SELECT source_db, patient_id, data_inicio, unnest([6, 12, 24]) AS months_after FROM art_cohort)
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM appointments a
        WHERE a.source_db = m.source_db AND a.patient_id = m.patient_id
          AND a.booked_at <= m.moment AND m.moment::DATE - a.due <= 28
    ) AS in_care
    FROM milestones m WHERE moment <= TIMESTAMP '2022-04-01 00:00:00'
)
SELECT source_db, year(data_inicio)::INTEGER AS start_year, months_after, count(*) AS patients,
       count(*) FILTER (in_care) AS retained, count(*) FILTER (in_care) / count(*) AS retained_share
FROM judged GROUP BY 1, 2, 3
