-- uses: test_days, clinical_visits
WITH followed AS (
    SELECT h.source_db, h.patient_id, h.data_cv AS high_date, min(t.data_cv) AS followup_date,
           CASE arg_min(t.high, t.data_cv) WHEN TRUE THEN 'still_high' WHEN FALSE THEN 'resuppressed'
                ELSE 'no_followup' END AS outcome
    FROM test_days h
    LEFT JOIN test_days t
      ON t.source_db = h.source_db AND t.patient_id = h.patient_id
     AND t.data_cv BETWEEN h.data_cv + 60 AND h.data_cv + 365
    WHERE h.high
    GROUP BY h.source_db, h.patient_id, h.data_cv
)
SELECT *, CASE WHEN followup_date IS NOT NULL THEN (
    SELECT count(DISTINCT date_visit) FROM clinical_visits v
    WHERE v.source_db = f.source_db AND v.patient_id = f.patient_id
      AND v.date_visit > f.high_date AND v.date_visit < f.followup_date
) END AS visits_between
FROM followed f
