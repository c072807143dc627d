-- uses: pickup_punctuality
WITH RECURSIVE supplies AS (
    SELECT source_db, patient_id, pickup_date, (due_date - pickup_date)::INTEGER AS supply_days,
           row_number() OVER (PARTITION BY source_db, patient_id ORDER BY pickup_date) AS place
    FROM pickup_punctuality WHERE due_date - pickup_date BETWEEN 1 AND 366
), walk AS (
    SELECT *, pickup_date AS previous, pickup_date + supply_days AS runout_date FROM supplies WHERE place = 1
    UNION ALL
    SELECT s.*, w.runout_date, greatest(s.pickup_date, w.runout_date) + s.supply_days
    FROM walk w JOIN supplies s ON s.source_db = w.source_db AND s.patient_id = w.patient_id AND s.place = w.place + 1
)
SELECT source_db, patient_id, pickup_date, supply_days,
       greatest(previous - pickup_date, 0)::INTEGER AS carried_days,
       greatest(pickup_date - previous, 0)::INTEGER AS days_without, runout_date
FROM walk
