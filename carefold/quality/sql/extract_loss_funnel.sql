-- uses: default_locations
WITH datasets (concept_id, dataset, encounter_types) AS (
    VALUES (5096, 'drug_pickups', [18]), (1410, 'clinical_visits', [6, 9]),
           (856, 'viral_loads', [6, 9, 13, 53]), (1305, 'viral_loads', [6, 9, 13, 53])
)
SELECT o.source_db, d.dataset,
       CASE WHEN s.source_db IS NULL THEN 'no_site'
            WHEN coalesce(o.voided, 1) <> 0 THEN 'obs_voided'
            WHEN e.encounter_id IS NULL THEN 'no_encounter'
            WHEN coalesce(e.voided, 1) <> 0 THEN 'encounter_voided'
            WHEN list_contains(d.encounter_types, e.encounter_type) IS NOT TRUE THEN 'wrong_type'
            WHEN (e.location_id = s.location_id) IS NOT TRUE THEN 'not_at_home'
            WHEN e.encounter_datetime IS NULL THEN 'no_time'
            WHEN p.person_id IS NULL THEN 'no_person'
            WHEN coalesce(p.voided, 1) <> 0 THEN 'person_voided'
            ELSE 'extracted' END AS outcome,
       count(*) AS observations
FROM obs o
JOIN datasets d USING (concept_id)
LEFT JOIN default_locations s ON s.source_db = o.source_db
LEFT JOIN encounter e ON e.source_db = o.source_db AND e.encounter_id = o.encounter_id
LEFT JOIN person p ON p.source_db = e.source_db AND p.person_id = e.patient_id
GROUP BY 1, 2, 3
