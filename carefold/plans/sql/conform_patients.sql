-- uses: consolidated_roster
SELECT patient_id AS patientid, uuid, given_name, middle_name, family_name, nome_completo AS full_name,
       birthdate AS birth_date, gender, idade_actual, state AS programa_tarv, estado AS activo_33_dia,
       death AS dead, death_date, cause_of_death, nid AS identifier, distrito, bairro, ponto_referencia,
       '' AS consentimento, data_inicio AS data_inicio_tarv, location_uuid
FROM consolidated_roster
