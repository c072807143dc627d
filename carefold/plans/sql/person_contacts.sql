-- uses: live_phones
WITH cards AS (
    SELECT DISTINCT ON (source_db, patient_id) source_db, patient_id AS person_id, identifier || ' ' AS nid
    FROM patient_identifier WHERE voided = 0 ORDER BY patient_identifier_id
), addresses AS (
    SELECT DISTINCT ON (source_db, person_id) * FROM person_address WHERE voided = 0 ORDER BY person_address_id
), numbers AS (
    SELECT source_db, person_id, min(value) AS telefone FROM live_phones GROUP BY source_db, person_id
)
SELECT source_db, person_id, nid, county_district AS distrito, address2 AS padministrativo,
       address6 AS localidade, address5 AS bairro, address1 AS ponto_referencia, telefone
FROM person
LEFT JOIN cards USING (source_db, person_id)
LEFT JOIN addresses USING (source_db, person_id)
LEFT JOIN numbers USING (source_db, person_id)
