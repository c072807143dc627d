-- uses: drug_pickups, patient_masters
WITH stops AS (
    SELECT DISTINCT master_db, master_id, pickup_date, location_uuid
    FROM drug_pickups JOIN patient_masters USING (source_db, patient_id)
), steps AS (
    SELECT master_db, master_id, location_uuid AS from_location, lead(location_uuid) OVER journey AS to_location,
           lead(pickup_date) OVER journey - pickup_date AS gap
    FROM stops WINDOW journey AS (PARTITION BY master_db, master_id ORDER BY pickup_date, location_uuid)
)
SELECT from_location, to_location, count(*) AS moves, count(DISTINCT (master_db, master_id)) AS people,
       avg(gap) AS mean_gap_days
FROM steps WHERE from_location <> to_location GROUP BY from_location, to_location
