-- uses: consolidated_roster
WITH patients AS (
    SELECT location_uuid AS facility, estado = 'ACTIVO EM TARV' AS in_care, death, state,
           if(upper(trim(gender, ' ')) IN ('F', 'M'), upper(trim(gender, ' ')), 'unknown') AS letter,
           CASE WHEN idade_actual BETWEEN 0 AND 14 THEN '0-14' WHEN idade_actual BETWEEN 15 AND 24 THEN '15-24'
                WHEN idade_actual BETWEEN 25 AND 49 THEN '25-49' WHEN idade_actual >= 50 THEN '50+'
                ELSE 'unknown' END AS band
    FROM consolidated_roster
)
SELECT coalesce(facility, 'ALL') AS location_uuid, coalesce(letter, 'ALL') AS sex, coalesce(band, 'ALL') AS age_band,
       count(*) AS patients, count(*) FILTER (in_care) AS active, count(*) FILTER (death = 1) AS dead,
       count(*) FILTER (NOT in_care AND death = 0 AND state IS NULL) AS unexplained,
       count(*) FILTER (in_care) / count(*) AS active_share
FROM patients
GROUP BY CUBE (facility, letter, band)
HAVING count(*) > 0
