SELECT source_db, person_id, value
FROM person_attribute
WHERE voided = 0 AND person_attribute_type_id = 9 AND replace(value, ' ', '') <> ''
