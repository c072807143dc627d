-- uses: drug_pickups
WITH supplied AS (
    SELECT DISTINCT source_db, patient_id,
           unnest(range(pickup_date, least(next_scheduled, DATE '2022-04-01'), INTERVAL 1 DAY))::DATE AS day,
           1 AS covered
    FROM drug_pickups WHERE next_scheduled > pickup_date
), calendar AS (
    SELECT source_db, patient_id,
           unnest(range(greatest(min(pickup_date), DATE '2021-04-01'), DATE '2022-04-01', INTERVAL 1 DAY))::DATE AS day
    FROM drug_pickups GROUP BY source_db, patient_id
), runs AS (
    SELECT source_db, patient_id, count(*) AS length, count(covered) AS covered
    FROM (
        SELECT *, count(covered) OVER (PARTITION BY source_db, patient_id ORDER BY day) AS run
        FROM calendar LEFT JOIN supplied USING (source_db, patient_id, day)
    )
    GROUP BY source_db, patient_id, run
)
SELECT source_db, patient_id, sum(length)::INTEGER AS period_days, sum(covered)::INTEGER AS covered_days,
       sum(covered) / sum(length) AS covered_share, max(length - covered)::INTEGER AS longest_gap
FROM runs GROUP BY source_db, patient_id
