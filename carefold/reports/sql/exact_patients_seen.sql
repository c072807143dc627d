-- uses: care_contacts
SELECT coalesce(facility, 'ALL') AS location_uuid, coalesce(month_text, 'ALL') AS period,
       count(*) AS contacts, count(DISTINCT patient_uuid) AS patients
FROM (SELECT location_uuid AS facility, strftime(day, '%Y-%m') AS month_text, patient_uuid FROM care_contacts)
WHERE patient_uuid IS NOT NULL
GROUP BY CUBE (facility, month_text)
