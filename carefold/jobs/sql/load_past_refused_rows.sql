-- uses: new_index_rows
SELECT pickup_date, next_scheduled, patient_uuid, location_uuid, uuid,
       coalesce(reject_reason, if(row_number() OVER rivals = 1, 'loaded', 'duplicate uuid')) AS outcome
FROM new_index_rows
WHERE table_name = 'drug_pickup'
WINDOW rivals AS (PARTITION BY uuid, reject_reason ORDER BY source_db, obs_id)
