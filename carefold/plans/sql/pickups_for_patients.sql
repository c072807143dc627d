SELECT pickup_date, next_scheduled, patient_uuid, location_uuid, uuid
FROM old_index
WHERE table_name = 'drug_pickup' AND patient_uuid IN (
    SELECT p.uuid FROM person p JOIN obs o USING (source_db, person_id)
    WHERE o.voided = 0 AND o.concept_id = 856 AND o.value_numeric >= 1000
)
