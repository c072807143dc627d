-- A row's size is that of its texts and bytes, 8 bytes for each id, time or number, and 4 for each code or date.
-- uses: new_index_rows, consolidated_roster, default_locations
WITH sizes AS (
    SELECT source_db, 'person' AS source, 20 + strlen(concat(uuid, gender)) AS size FROM person
    UNION ALL
    SELECT source_db, 'person_name', 20 + strlen(concat(hex(given_name), hex(middle_name), hex(family_name))) // 2
    FROM person_name
    UNION ALL
    SELECT source_db, 'person_address', 20 + strlen(concat(county_district, address1, address2, address5, address6))
    FROM person_address
    UNION ALL SELECT source_db, 'patient_identifier', 20 + strlen(concat(identifier)) FROM patient_identifier
    UNION ALL SELECT source_db, 'person_attribute', 16 + strlen(concat(value)) FROM person_attribute
    UNION ALL SELECT source_db, 'encounter', 64 FROM encounter
    UNION ALL SELECT source_db, 'obs', 84 + strlen(concat(uuid)) FROM obs
    UNION ALL SELECT source_db, 'patient_program', 48 + strlen(concat(uuid)) FROM patient_program
    UNION ALL SELECT source_db, 'patient_state', 24 FROM patient_state
), jobs (table_name, sources) AS (
    VALUES ('patient', ['person', 'person_name', 'person_address', 'patient_identifier', 'person_attribute',
                        'encounter', 'obs', 'patient_program', 'patient_state']),
           ('drug_pickup', ['person', 'encounter', 'obs']),
           ('patient_visit', ['person', 'encounter', 'obs']),
           ('viral_load', ['person', 'encounter', 'obs']),
           ('patient_program', ['person', 'patient_program', 'patient_state']),
           ('person_attribute', ['person', 'person_attribute'])
), inputs AS (
    SELECT source_db, table_name, count(*) AS source_rows, sum(size)::BIGINT AS source_bytes
    FROM sizes JOIN (SELECT table_name, unnest(sources) AS source FROM jobs) USING (source) GROUP BY ALL
), outputs AS (
    SELECT source_db, table_name, count(*) - count(reject_reason) AS loaded_rows, count(reject_reason) AS rejected_rows
    FROM new_index_rows GROUP BY ALL
    UNION ALL SELECT source_db, 'patient', count(*), 0 FROM consolidated_roster GROUP BY source_db
)
SELECT source_db, table_name, location_uuid, TIMESTAMP '2022-04-01 06:00:00' AS process_date,
       coalesce(source_rows, 0) AS source_rows, coalesce(source_bytes, 0) AS source_bytes,
       coalesce(loaded_rows, 0) AS loaded_rows, coalesce(rejected_rows, 0) AS rejected_rows
FROM default_locations CROSS JOIN jobs
LEFT JOIN inputs USING (source_db, table_name)
LEFT JOIN outputs USING (source_db, table_name)
