SELECT table_name, location_uuid, patient_uuid, uuid, pickup_date, date_visit,
       nullif(next_scheduled, DATE '2000-01-01') AS next_scheduled, estado,
       nullif(data_admissao, DATE '2000-01-01') AS data_admissao,
       nullif(data_saida, DATE '2000-01-01') AS data_saida,
       nullif(data_fim_tratamento, DATE '2000-01-01') AS data_fim_tratamento
FROM old_index WHERE table_name IN ('drug_pickup', 'patient_visit', 'patient_program')
