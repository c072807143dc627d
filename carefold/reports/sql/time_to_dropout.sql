-- uses: consolidated_roster, retention_status
WITH followed AS (
    SELECT source_db,
           greatest(if(estado = 'ACTIVO EM TARV', DATE '2022-04-01', last_scheduled) - data_inicio, 0) AS span,
           estado <> 'ACTIVO EM TARV' AND death = 0 AND coalesce(state, 'ABANDONO') = 'ABANDONO' AS dropped
    FROM consolidated_roster JOIN retention_status USING (source_db, patient_id, estado, data_inicio)
), steps AS (
    SELECT *, (SELECT count(*) FROM followed f WHERE f.source_db = d.source_db AND f.span >= d.span) AS at_risk
    FROM (SELECT source_db, span, count(*) AS dropouts FROM followed WHERE dropped GROUP BY source_db, span) d
)
SELECT source_db, span::INTEGER AS duration_days, at_risk, dropouts,
       product(1 - dropouts / at_risk) OVER (PARTITION BY source_db ORDER BY span) AS survival
FROM steps
