-- uses: pickup_punctuality
SELECT source_db, date_trunc('quarter', pickup_date)::DATE AS quarter_start, count(*) AS pickups,
       count(*) FILTER (supply BETWEEN 1 AND 45) AS monthly,
       count(*) FILTER (supply BETWEEN 46 AND 135) AS quarterly,
       count(*) FILTER (supply BETWEEN 136 AND 366) AS longer,
       count(*) FILTER (supply IS NULL OR supply NOT BETWEEN 1 AND 366) AS not_known,
       median(supply::DOUBLE) FILTER (supply BETWEEN 1 AND 366) AS median_days
FROM (SELECT *, due_date - pickup_date AS supply FROM pickup_punctuality)
GROUP BY 1, 2
