-- uses: linkage_records, person_names
WITH folded AS (
    SELECT source_db, person_id, birthdate,
           lower(regexp_replace(strip_accents(COLUMNS('given_name|family_name')), '[^a-zA-Z]', '', 'g'))
    FROM linkage_records JOIN person_names USING (source_db, person_id)
), named AS (
    SELECT *, given_name || ' ' || family_name AS name FROM folded WHERE given_name <> '' AND family_name <> ''
)
SELECT a.source_db AS db_a, a.person_id AS id_a, b.source_db AS db_b, b.person_id AS id_b, birthdate,
       levenshtein(a.name, b.name)::INTEGER AS distance
FROM named a JOIN named b USING (birthdate)
WHERE (a.source_db, a.person_id) < (b.source_db, b.person_id) AND distance <= 2
