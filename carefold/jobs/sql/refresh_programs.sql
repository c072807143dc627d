-- uses: refreshed_facts
SELECT estado, data_admissao, data_saida, data_fim_tratamento, patient_uuid, location_uuid, uuid
FROM refreshed_facts WHERE table_name = 'patient_program'
