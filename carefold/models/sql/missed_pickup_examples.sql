-- uses: pickup_punctuality
SELECT source_db, patient_id, pickup_date, outcome = 'missed' AS missed
FROM pickup_punctuality
WHERE outcome IN ('on_time', 'late', 'missed') AND pickup_date BETWEEN DATE '2021-10-01' AND DATE '2022-03-31'
