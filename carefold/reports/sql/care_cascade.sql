-- uses: retention_status, latest_viral_load, default_locations
SELECT *, tested / nullif(active, 0) AS coverage, suppressed / nullif(tested, 0) AS suppression
FROM (
    SELECT coalesce(s.location_uuid, 'ALL') AS location_uuid, count(*) AS started,
           count(*) FILTER (estado = 'ACTIVO EM TARV') AS active,
           count(*) FILTER (estado = 'ACTIVO EM TARV' AND data_cv >= DATE '2021-04-01') AS tested,
           count(*) FILTER (estado = 'ACTIVO EM TARV' AND data_cv >= DATE '2021-04-01' AND v.suppressed) AS suppressed
    FROM retention_status
    JOIN default_locations s USING (source_db)
    LEFT JOIN latest_viral_load v USING (source_db, patient_id)
    GROUP BY ROLLUP (s.location_uuid)
)
