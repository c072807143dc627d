-- uses: refreshed_facts
SELECT uuid, viral_load_value, viral_load_type, data_cv, origem_result, location_uuid, patient_uuid
FROM refreshed_facts WHERE table_name = 'viral_load'
