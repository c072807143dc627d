SELECT o.source_db, o.person_id, m.name AS cause_of_death, o.obs_datetime::DATE AS death_date,
       count(*) OVER (PARTITION BY o.source_db, o.person_id) AS records
FROM obs o
JOIN site_metadata m ON m.source_db = o.source_db AND m.entry_id = o.value_coded_name_id
WHERE o.voided = 0 AND o.concept_id = 5002 AND m.kind = 'concept_name' AND lower(m.locale) = 'pt'
QUALIFY row_number() OVER (
    PARTITION BY o.source_db, o.person_id ORDER BY o.obs_datetime DESC NULLS LAST, m.name NULLS LAST
) = 1
