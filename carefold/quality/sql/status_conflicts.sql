-- uses: consolidated_roster, drug_pickups
WITH checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM drug_pickups p
        WHERE p.source_db = r.source_db AND p.patient_id = r.patient_id AND p.pickup_date > r.death_date
    ) AS collects_after_death
    FROM consolidated_roster r
)
SELECT * FROM (
    SELECT source_db, patient_id,
           unnest([
               if(death = 1 AND estado = 'ACTIVO EM TARV', 'dead_but_active', NULL),
               if(state IS NOT NULL AND estado = 'ACTIVO EM TARV', 'exited_but_active', NULL),
               if(death = 1 AND state IS DISTINCT FROM 'OBITOU', 'death_without_state', NULL),
               if(death = 0 AND state = 'OBITOU', 'state_without_death', NULL),
               if(collects_after_death, 'pickup_after_death', NULL)
           ]) AS conflict,
           estado, state, death_date
    FROM checked
)
WHERE conflict IS NOT NULL
