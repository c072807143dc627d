-- uses: drug_pickups
WITH pickup_days AS (
    SELECT source_db, patient_id, pickup_date, max(next_scheduled) AS due_date,
           lead(pickup_date) OVER (PARTITION BY source_db, patient_id ORDER BY pickup_date) AS next_pickup
    FROM drug_pickups WHERE pickup_date <= DATE '2022-06-30'
    GROUP BY source_db, patient_id, pickup_date
)
SELECT *, (next_pickup - due_date)::INTEGER AS days_late,
       CASE WHEN due_date IS NULL THEN 'no_appointment'
            WHEN next_pickup IS NULL THEN if(DATE '2022-06-30' - due_date > 28, 'missed', 'pending')
            WHEN next_pickup <= due_date THEN 'on_time'
            WHEN next_pickup <= due_date + 28 THEN 'late'
            ELSE 'missed' END AS outcome
FROM pickup_days
