SELECT d.source_db, m.entry_id AS location_id, m.uuid AS location_uuid, m.name, m.description
FROM site_db d
JOIN site_metadata m USING (source_db)
WHERE m.kind = 'location' AND m.uuid IS NOT NULL
  AND lower(strip_accents(rtrim(m.name, ' '))) = lower(strip_accents(rtrim(d.default_location, ' ')))
QUALIFY row_number() OVER (PARTITION BY d.source_db ORDER BY m.entry_id) = 1
