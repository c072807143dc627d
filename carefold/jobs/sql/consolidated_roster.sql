-- uses: retention_status, person_names, person_contacts, open_exit_states, death_records, default_locations
SELECT source_db, patient_id, nid, full_name AS nome_completo, given_name, middle_name, gender, family_name,
       birthdate, round((DATE '2022-04-01' - birthdate) / 365)::INTEGER AS idade_actual, data_inicio,
       distrito, padministrativo, localidade, bairro, ponto_referencia, telefone, estado, state,
       (cause_of_death IS NOT NULL)::INTEGER AS death, cause_of_death, death_date, uuid, location_uuid
FROM (SELECT *, patient_id AS person_id FROM retention_status)
JOIN person USING (source_db, person_id)
JOIN person_names USING (source_db, person_id)
JOIN person_contacts USING (source_db, person_id)
JOIN default_locations USING (source_db)
LEFT JOIN open_exit_states USING (source_db, patient_id)
LEFT JOIN death_records USING (source_db, person_id)
