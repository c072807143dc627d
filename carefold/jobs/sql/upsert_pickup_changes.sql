-- uses: default_locations, drug_pickups
WITH changes AS (
    SELECT e.source_db, o.obs_id, o.uuid, s.location_uuid, o.date_created
    FROM encounter e
    JOIN default_locations s USING (source_db, location_id)
    JOIN obs o ON o.source_db = e.source_db AND o.encounter_id = e.encounter_id
    WHERE o.concept_id = 5096 AND o.uuid IS NOT NULL AND e.encounter_type = 18
      AND list_max([o.date_created, o.date_voided, e.date_created, e.date_voided]) >= TIMESTAMP '2019-10-01 00:00:00'
)
SELECT pickup_date, next_scheduled, patient_uuid, location_uuid, uuid
FROM drug_pickups JOIN changes USING (source_db, obs_id, uuid, location_uuid)
WHERE patient_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_uuid, uuid ORDER BY date_created DESC, source_db DESC, obs_id DESC) = 1
UNION ALL
SELECT pickup_date, next_scheduled, patient_uuid, location_uuid, uuid
FROM old_index ANTI JOIN changes USING (location_uuid, uuid) WHERE table_name = 'drug_pickup'
