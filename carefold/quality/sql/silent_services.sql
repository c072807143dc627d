WITH expected AS (
    SELECT source_db, unnest(['clinic', 'clinic', 'laboratory', 'pharmacy']) AS service,
           unnest([6, 9, 13, 18]) AS encounter_type
    FROM site_db
), entered AS (
    SELECT * FROM encounter WHERE date_created < TIMESTAMP '2022-04-01 00:00:00'
)
SELECT source_db, service, max(date_created) AS last_entry,
       (DATE '2022-04-01' - last_entry::DATE)::INTEGER AS days_silent, (days_silent <= 28) IS NOT TRUE AS is_silent
FROM expected LEFT JOIN entered USING (source_db, encounter_type)
GROUP BY source_db, service
