-- Live observations with their live encounter, if that took place at the site's home.
-- uses: default_locations
SELECT e.source_db, e.patient_id, e.encounter_type, e.encounter_datetime, e.form_id, s.location_uuid,
       o.obs_id, o.uuid, o.concept_id, o.value_coded, o.value_datetime, o.value_numeric
FROM encounter e
JOIN default_locations s USING (source_db, location_id)
JOIN obs o ON o.source_db = e.source_db AND o.encounter_id = e.encounter_id
WHERE e.voided = 0 AND o.voided = 0
