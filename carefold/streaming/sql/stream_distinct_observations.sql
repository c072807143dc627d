SELECT source_db, obs_id, uuid, person_id, concept_id, obs_datetime, date_created
FROM obs WHERE voided = 0
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY date_created, source_db, obs_id) = 1
