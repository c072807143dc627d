-- uses: refreshed_facts
SELECT date_visit, next_scheduled, patient_uuid, location_uuid, uuid
FROM refreshed_facts WHERE table_name = 'patient_visit'
