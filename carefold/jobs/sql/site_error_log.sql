-- uses: default_locations, art_cohort
SELECT source_db, TIMESTAMP '2022-04-01 06:00:00' AS process_date, process_type, 0::BIGINT AS record_count,
       'Failed' AS process_status, error_message, table_name, location_uuid
FROM (
    SELECT source_db, 'Get Database Conection' AS process_type, 'The database has delivered nothing' AS error_message,
           source_db AS table_name, source_db AS location_uuid
    FROM site_db ANTI JOIN site_metadata USING (source_db)
    UNION ALL
    SELECT source_db, 'get location info', 'Unable to get location info from table Location, aborting',
           'location', source_db
    FROM site_db SEMI JOIN site_metadata USING (source_db) ANTI JOIN default_locations USING (source_db)
    UNION ALL
    SELECT source_db, 'Load Patient Data', 'Unknown', 'patient', location_uuid
    FROM default_locations ANTI JOIN art_cohort USING (source_db)
)
