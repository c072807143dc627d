-- uses: refreshed_facts
SELECT pickup_date, next_scheduled, patient_uuid, location_uuid, uuid
FROM refreshed_facts WHERE table_name = 'drug_pickup'
