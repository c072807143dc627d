-- uses: monthly_statuses
SELECT source_db, cut_off, count(*) AS patients, count(*) FILTER (estado = 'ACTIVO EM TARV') AS active
FROM monthly_statuses GROUP BY source_db, cut_off
