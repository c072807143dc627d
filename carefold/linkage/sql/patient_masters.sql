-- uses: link_patient_records
SELECT source_db, person_id AS patient_id, master_db, master_id FROM link_patient_records
