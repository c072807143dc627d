-- uses: care_contacts, viral_loads
SELECT patient_uuid, count(*) FILTER (kind = 'pickup') AS pickups, count(*) FILTER (kind = 'visit') AS visits,
       count(*) FILTER (kind = 'viral_load') AS tests, min(day) AS first_seen, max(day) AS last_seen,
       list_sort(list(DISTINCT location_uuid)) AS locations,
       list(struct_pack(day, kind, location_uuid) ORDER BY day DESC, kind, location_uuid)[1:10] AS recent
FROM (
    SELECT patient_uuid, day, kind, location_uuid FROM care_contacts
    UNION SELECT patient_uuid, data_cv, 'viral_load', location_uuid FROM viral_loads
)
WHERE patient_uuid IS NOT NULL
GROUP BY patient_uuid
