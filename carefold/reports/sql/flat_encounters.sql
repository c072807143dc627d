SELECT e.source_db, e.encounter_id, e.patient_id, e.encounter_type, e.encounter_datetime, f.name AS form_name,
       count(obs_id) AS observations,
       arg_max(value_datetime, obs_id) FILTER (concept_id = 1410) AS next_visit,
       arg_max(value_datetime, obs_id) FILTER (concept_id = 5096) AS next_pickup,
       arg_max(value_datetime, obs_id) FILTER (concept_id = 1190) AS recorded_start,
       arg_max(value_coded, obs_id) FILTER (concept_id = 1255) AS plan_code,
       arg_max(value_coded, obs_id) FILTER (concept_id = 1305) AS viral_load_code,
       arg_max(value_numeric, obs_id) FILTER (concept_id = 856) AS viral_load_copies
FROM encounter e
LEFT JOIN obs o ON o.source_db = e.source_db AND o.encounter_id = e.encounter_id AND o.voided = 0
LEFT JOIN site_metadata f ON f.source_db = e.source_db AND f.kind = 'form' AND f.entry_id = e.form_id
WHERE e.voided = 0
GROUP BY ALL
