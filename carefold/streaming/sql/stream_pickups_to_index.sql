-- uses: drug_pickups
SELECT * EXCLUDE (patient_id) FROM drug_pickups WHERE uuid IS NOT NULL AND patient_uuid IS NOT NULL
