-- uses: default_locations
SELECT location_id, location_uuid AS uuid, name, description, source_db AS db_name FROM default_locations
