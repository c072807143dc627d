-- uses: drug_pickups, clinical_visits, viral_loads
WITH both_sides AS (
    SELECT table_name, location_uuid, uuid, source_db IS NULL AS in_index,
           row(patient_uuid, pickup_date, date_visit, data_cv, nullif(next_scheduled, DATE '2000-01-01'),
               viral_load_value, viral_load_type, nullif(origem_result, '2000/01/01')) AS content
    FROM (
        SELECT 'drug_pickup' AS table_name, * FROM drug_pickups
        UNION ALL BY NAME SELECT 'patient_visit' AS table_name, * FROM clinical_visits
        UNION ALL BY NAME SELECT 'viral_load' AS table_name, * FROM viral_loads
        UNION ALL BY NAME SELECT * FROM old_index WHERE table_name IN ('drug_pickup', 'patient_visit', 'viral_load')
    )
    WHERE location_uuid IS NOT NULL AND uuid IS NOT NULL
), facts AS (
    SELECT table_name, location_uuid, count(*) FILTER (in_index) AS stored_rows,
           list_sort(list(DISTINCT content) FILTER (NOT in_index)) AS at_source,
           list_sort(list(DISTINCT content) FILTER (in_index)) AS as_stored
    FROM both_sides GROUP BY table_name, location_uuid, uuid
)
SELECT table_name, location_uuid,
       count(*) FILTER (as_stored IS NULL) AS only_source, count(*) FILTER (at_source IS NULL) AS only_index,
       count(at_source) FILTER (stored_rows > 0 AND at_source IS DISTINCT FROM as_stored) AS changed,
       count(*) FILTER (at_source IS NOT DISTINCT FROM as_stored) AS unchanged,
       count(*) FILTER (stored_rows > 1) AS repeated_in_index
FROM facts GROUP BY table_name, location_uuid
