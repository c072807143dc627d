-- What a refresh of the four fact tables adds to the inherited index and removes from it.
-- uses: refreshed_facts
WITH signed AS (
    SELECT *, 1 AS sign FROM refreshed_facts UNION ALL BY NAME SELECT *, -1 AS sign FROM old_index
)
SELECT table_name, location_uuid, patient_uuid, uuid, pickup_date, date_visit, next_scheduled, data_cv,
       viral_load_value, viral_load_type, origem_result, estado, data_admissao, data_saida, data_fim_tratamento,
       sum(sign)::BIGINT AS copies_added
FROM signed
WHERE table_name IN ('drug_pickup', 'patient_visit', 'viral_load', 'patient_program')
GROUP BY ALL
HAVING copies_added <> 0
