-- uses: viral_loads
SELECT v.*, o.value_numeric, coalesce(o.value_numeric >= 1000, FALSE) AS high
FROM viral_loads v JOIN obs o USING (source_db, obs_id)
WHERE o.value_numeric >= 0 OR (o.value_numeric IS NULL AND v.viral_load_value <> '')
