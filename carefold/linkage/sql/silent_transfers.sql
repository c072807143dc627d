-- uses: consolidated_roster, retention_status, drug_pickups, patient_masters
WITH candidates AS (
    SELECT source_db, patient_id, last_scheduled, location_uuid, master_db, master_id
    FROM consolidated_roster
    JOIN retention_status USING (source_db, patient_id, estado)
    JOIN patient_masters USING (source_db, patient_id)
    WHERE estado <> 'ACTIVO EM TARV' AND death = 0 AND coalesce(state, 'ABANDONO') = 'ABANDONO'
), sightings AS (
    SELECT * FROM drug_pickups JOIN patient_masters USING (source_db, patient_id)
)
SELECT c.source_db, c.patient_id, c.last_scheduled,
       s.source_db AS found_db, s.patient_id AS found_id, s.pickup_date AS found_on
FROM candidates c JOIN sightings s USING (master_db, master_id)
WHERE s.location_uuid <> c.location_uuid AND s.pickup_date BETWEEN c.last_scheduled - 28 AND DATE '2022-03-31'
QUALIFY row_number() OVER (PARTITION BY c.source_db, c.patient_id ORDER BY s.pickup_date, s.source_db, s.patient_id) = 1
