-- Live states of live patients' live treatment enrolments at home.
-- uses: default_locations
SELECT g.source_db, g.patient_id, g.patient_program_id, g.uuid, g.date_enrolled, g.date_completed,
       t.state, t.start_date, t.end_date, p.uuid AS patient_uuid, p.voided AS person_voided, s.location_uuid,
       MAP {6: 'ACTIVO NO PROGRAMA', 7: 'TRANSFERIDO PARA', 8: 'SUSPENSO', 9: 'ABANDONO', 10: 'OBITOU',
            29: 'TRANSFERIDO DE'}[t.state] AS state_label
FROM patient_program g
JOIN default_locations s USING (source_db, location_id)
JOIN patient_state t ON t.source_db = g.source_db AND t.patient_program_id = g.patient_program_id
JOIN person p ON p.source_db = g.source_db AND p.person_id = g.patient_id
WHERE g.voided = 0 AND g.program_id = 2 AND t.voided = 0 AND p.patient_voided = 0
