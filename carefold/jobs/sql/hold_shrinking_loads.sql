-- uses: new_index_rows, conform_patients, default_locations
WITH counted AS (
    SELECT location_uuid, table_name, if(reject_reason IS NULL, 'new', 'rejected') AS side FROM new_index_rows
    UNION ALL SELECT location_uuid, 'patient', 'new' FROM conform_patients
    UNION ALL SELECT location_uuid, table_name, 'stored' FROM old_index
), judged AS (
    SELECT DISTINCT location_uuid,
           unnest(['patient', 'drug_pickup', 'patient_visit', 'viral_load', 'patient_program']) AS table_name
    FROM default_locations
), loads AS (
    SELECT location_uuid, table_name, count(*) FILTER (side = 'stored') AS stored_rows,
           count(*) FILTER (side = 'new') AS new_rows, count(*) FILTER (side = 'rejected') AS rejected_rows,
           10 * new_rows < 9 * stored_rows AS shrunk
    FROM judged LEFT JOIN counted USING (location_uuid, table_name)
    GROUP BY location_uuid, table_name
)
SELECT *, bool_or(shrunk) OVER (PARTITION BY location_uuid) AS held, if(held, stored_rows, new_rows) AS final_rows
FROM loads
