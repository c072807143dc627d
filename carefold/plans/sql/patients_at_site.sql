-- uses: default_locations
SELECT patientid, uuid, full_name, gender, identifier, birth_date, location_uuid
FROM old_index
WHERE table_name = 'patient' AND location_uuid IN (
    SELECT location_uuid FROM default_locations
    WHERE source_db IN ('hospital_quelvora', 'dolmarife_adultos', 'dolmarife_infantil')
)
