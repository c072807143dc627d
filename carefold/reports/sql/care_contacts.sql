-- uses: drug_pickups, clinical_visits
SELECT source_db, patient_id, patient_uuid, location_uuid, 'pickup' AS kind, pickup_date AS day, next_scheduled
FROM drug_pickups
UNION ALL
SELECT source_db, patient_id, patient_uuid, location_uuid, 'visit', date_visit, next_scheduled
FROM clinical_visits
