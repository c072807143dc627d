-- uses: phone_attributes
WITH loaded AS (
    SELECT * FROM phone_attributes WHERE patient_uuid IS NOT NULL
), superseded AS (
    SELECT patient_uuid FROM loaded
    UNION SELECT uuid FROM old_index SEMI JOIN loaded USING (location_uuid) WHERE table_name = 'patient'
)
SELECT patient_uuid, person_attribute_type, value FROM loaded
UNION ALL
SELECT patient_uuid, person_attribute_type, value
FROM old_index ANTI JOIN superseded USING (patient_uuid) WHERE table_name = 'person_attribute'
