-- uses: linkage_records, identifier_keys, live_phones
WITH RECURSIVE tokens AS (
    SELECT source_db, person_id, ['uuid', uuid] AS token FROM linkage_records WHERE uuid IS NOT NULL
    UNION
    SELECT source_db, person_id, ['card', id_key, birthdate::VARCHAR] FROM identifier_keys WHERE birthdate IS NOT NULL
    UNION
    SELECT source_db, person_id, ['phone', digits, birthdate::VARCHAR]
    FROM (SELECT *, right(regexp_replace(value, '[^0-9]', '', 'g'), 9) AS digits FROM live_phones)
    JOIN linkage_records USING (source_db, person_id)
    WHERE birthdate IS NOT NULL AND length(digits) = 9 AND digits <> '000000000'
), links AS (
    SELECT DISTINCT a.source_db, a.person_id, b.source_db AS to_db, b.person_id AS to_id
    FROM tokens a JOIN tokens b USING (token)
), reached AS (
    SELECT source_db, person_id, source_db AS to_db, person_id AS to_id FROM linkage_records
    UNION
    SELECT r.source_db, r.person_id, l.to_db, l.to_id
    FROM reached r JOIN links l ON l.source_db = r.to_db AND l.person_id = r.to_id
)
SELECT source_db, person_id, first(to_db ORDER BY to_db, to_id) AS master_db,
       first(to_id ORDER BY to_db, to_id) AS master_id, count(*) AS cluster_size
FROM reached GROUP BY source_db, person_id
