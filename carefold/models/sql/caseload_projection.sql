-- uses: monthly_statuses
WITH RECURSIVE steps AS (
    SELECT source_db, cut_off, estado = 'ACTIVO EM TARV' AS ends_active,
           lag(estado) OVER (PARTITION BY source_db, patient_id ORDER BY cut_off) = 'ACTIVO EM TARV' AS starts_active
    FROM monthly_statuses QUALIFY cut_off > DATE '2021-04-01'
), rates AS (
    SELECT source_db,
           coalesce(avg((NOT ends_active)::INTEGER) FILTER (starts_active), 0) AS p,
           coalesce(avg(ends_active::INTEGER) FILTER (NOT starts_active), 0) AS q,
           count(*) FILTER (starts_active IS NULL AND ends_active) / 12 AS a,
           count(*) FILTER (starts_active IS NULL AND NOT ends_active) / 12 AS b,
           count(*) FILTER (cut_off = DATE '2022-04-01' AND ends_active) AS active_now,
           count(*) FILTER (cut_off = DATE '2022-04-01' AND NOT ends_active) AS lost_now
    FROM steps GROUP BY source_db
), future AS (
    SELECT source_db, 0 AS months_ahead, active_now::DOUBLE AS active, lost_now::DOUBLE AS lost FROM rates
    UNION ALL
    SELECT source_db, months_ahead + 1, active * (1 - p) + lost * q + a, lost * (1 - q) + active * p + b
    FROM future JOIN rates USING (source_db) WHERE months_ahead < 24
)
SELECT * FROM future WHERE months_ahead > 0
