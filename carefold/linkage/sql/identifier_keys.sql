-- uses: linkage_records
SELECT DISTINCT r.*, upper(regexp_replace(i.identifier, '[^a-zA-Z0-9]', '', 'g')) AS id_key
FROM linkage_records r
JOIN patient_identifier i ON i.source_db = r.source_db AND i.patient_id = r.person_id
WHERE i.voided = 0 AND regexp_matches(id_key, '[1-9]')
