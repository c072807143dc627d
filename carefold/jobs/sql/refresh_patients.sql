-- uses: conform_patients
SELECT * FROM conform_patients
UNION ALL BY NAME
SELECT location_uuid, uuid, patientid, full_name, gender, identifier, birth_date
FROM old_index ANTI JOIN conform_patients USING (location_uuid)
WHERE table_name = 'patient'
