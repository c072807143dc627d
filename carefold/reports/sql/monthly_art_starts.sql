-- uses: default_locations, art_cohort
WITH months AS (
    SELECT source_db,
           unnest(generate_series(DATE '2019-01-01', DATE '2022-03-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM default_locations
)
SELECT source_db, month_start,
       count(*) FILTER (data_inicio BETWEEN month_start AND last_day(month_start)) AS starts,
       count(*) FILTER (data_inicio <= last_day(month_start)) AS cumulative
FROM months LEFT JOIN art_cohort USING (source_db)
GROUP BY source_db, month_start
