WITH first_names AS (
    SELECT source_db, person_id,
           list_transform([given_name, middle_name, family_name], lambda raw: coalesce(
               try(decode(raw)),
               array_to_string([chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(raw), '..')], '')
           )) AS parts
    FROM person_name
    WHERE voided = 0
    QUALIFY row_number() OVER (PARTITION BY source_db, person_id ORDER BY person_name_id) = 1
)
SELECT source_db, person_id, parts[1] AS given_name, parts[2] AS middle_name, parts[3] AS family_name,
       concat(parts[1], ' ', parts[2], ' ', parts[3]) AS full_name
FROM person LEFT JOIN first_names USING (source_db, person_id)
