-- uses: pickup_punctuality
SELECT source_db, patient_id, avg((outcome = 'late')::INTEGER) AS late_share,
       avg((outcome = 'missed')::INTEGER) AS missed_share, avg((due_date - pickup_date > 45)::INTEGER) AS long_share
FROM pickup_punctuality
WHERE outcome IN ('on_time', 'late', 'missed')
GROUP BY source_db, patient_id
