-- The transfer log of a whole refresh, without its measured times.
-- uses: loaded_rows, conform_patients, default_locations
SELECT TIMESTAMP '2022-04-01 06:00:00' AS process_date,
       MAP {'patient': 'Fetch Patients', 'drug_pickup': 'Fetch drug info',
            'patient_visit': 'Fetch Seguimento info', 'viral_load': 'Fetch Viral load info',
            'patient_program': 'Fetch patient program info',
            'person_attribute': 'Fetch patient attribute info'}[table_name] AS process_type,
       record_count, process_status, '' AS error_message, table_name, location_uuid
FROM (
    SELECT table_name, location_uuid, 'Finished' AS process_status, count(*) AS record_count
    FROM loaded_rows GROUP BY table_name, location_uuid
    UNION ALL SELECT 'patient', location_uuid, 'Finished', count(*) FROM conform_patients GROUP BY location_uuid
    UNION ALL SELECT DISTINCT 'patient', location_uuid, 'Initiated', 0 FROM default_locations
)
