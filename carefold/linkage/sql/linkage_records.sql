SELECT source_db, person_id, uuid, birthdate FROM person WHERE voided = 0 AND patient_voided = 0
