-- uses: enrolment_states
SELECT source_db, patient_id,
       rank() OVER (PARTITION BY source_db ORDER BY patient_id, date_enrolled::DATE DESC NULLS LAST) AS sort_rank,
       state_label AS estado, date_enrolled::DATE AS data_admissao, end_date AS data_saida,
       date_completed::DATE AS data_fim_tratamento, uuid, patient_uuid, location_uuid
FROM enrolment_states
WHERE person_voided = 0
