-- uses: default_locations, drug_pickups
SELECT source_db, month_start,
       count(DISTINCT (patient_id, pickup_date)) FILTER (date_trunc('month', pickup_date) = month_start) AS actual
FROM (SELECT source_db, unnest(['2022-01-01', '2022-02-01', '2022-03-01'])::DATE AS month_start FROM default_locations)
LEFT JOIN drug_pickups USING (source_db)
GROUP BY source_db, month_start
