-- uses: drug_pickups, clinical_visits, viral_loads, ordered_program_history
SELECT table_name, location_uuid, patient_uuid, uuid, pickup_date, date_visit, next_scheduled, data_cv,
       viral_load_value, viral_load_type, origem_result, estado, data_admissao, data_saida, data_fim_tratamento
FROM (
    SELECT 'drug_pickup' AS table_name, coalesce(COLUMNS('uuid'), '2000/01/01'),
           coalesce(strftime(COLUMNS('pickup_date|next_scheduled'), '%Y/%m/%d'), '2000/01/01')
    FROM drug_pickups
    UNION ALL BY NAME
    SELECT 'patient_visit' AS table_name, coalesce(COLUMNS('uuid'), '2000/01/01'),
           coalesce(strftime(COLUMNS('date_visit|next_scheduled'), '%Y/%m/%d'), '2000/01/01')
    FROM clinical_visits
    UNION ALL BY NAME
    SELECT 'viral_load' AS table_name, coalesce(COLUMNS('uuid|viral_load|origem'), '2000/01/01'),
           coalesce(strftime(COLUMNS('data_'), '%Y/%m/%d'), '2000/01/01')
    FROM viral_loads
    UNION ALL BY NAME
    SELECT 'patient_program' AS table_name, coalesce(COLUMNS('uuid|estado'), '2000/01/01'),
           coalesce(strftime(COLUMNS('data_'), '%Y/%m/%d'), '2000/01/01')
    FROM ordered_program_history
)
