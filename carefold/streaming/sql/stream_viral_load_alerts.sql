WITH fresh AS (
    SELECT * FROM obs
    WHERE voided = 0 AND concept_id = 856 AND obs_datetime IS NOT NULL AND value_numeric >= 0
    QUALIFY obs_datetime = max(obs_datetime) OVER (PARTITION BY source_db, person_id ORDER BY date_created, obs_id)
)
SELECT source_db, obs_id, person_id, if(value_numeric >= 1000, 'turned_high', 'resuppressed') AS alert,
       obs_datetime, value_numeric AS copies,
       lag(value_numeric) OVER (PARTITION BY source_db, person_id ORDER BY date_created, obs_id) AS previous_copies
FROM fresh
QUALIFY (copies >= 1000) <> (coalesce(previous_copies, 0) >= 1000)
