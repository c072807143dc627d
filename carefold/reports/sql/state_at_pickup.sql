-- uses: drug_pickups, enrolment_states
SELECT p.source_db, p.obs_id, p.patient_id, p.pickup_date, s.state AS state_code, s.start_date AS state_since
FROM drug_pickups p
LEFT JOIN (SELECT * FROM enrolment_states WHERE state IS NOT NULL) s
  ON s.source_db = p.source_db AND s.patient_id = p.patient_id
 AND s.start_date <= p.pickup_date AND p.pickup_date < coalesce(s.end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY p.source_db, p.obs_id ORDER BY s.start_date DESC, s.state DESC) = 1
