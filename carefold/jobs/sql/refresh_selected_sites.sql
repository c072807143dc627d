-- uses: loaded_rows, default_locations
WITH loaded AS (
    SELECT * FROM loaded_rows
    WHERE table_name = 'patient_visit' AND location_uuid IN (
        SELECT location_uuid FROM default_locations
        WHERE source_db IN ('tazimbra', 'dolmarife_adultos', 'fulmezia', 'zundalira')
    )
)
SELECT date_visit, next_scheduled, patient_uuid, location_uuid, uuid FROM loaded
UNION ALL
SELECT date_visit, next_scheduled, patient_uuid, location_uuid, uuid
FROM old_index ANTI JOIN loaded USING (location_uuid) WHERE table_name = 'patient_visit'
