-- uses: dated_answers
SELECT a.source_db, obs_id, patient_id, day AS data_cv,
       coalesce(
           rtrim(rtrim(value_numeric::VARCHAR::DECIMAL(38, 6)::VARCHAR, '0'), '.'),
           MAP {1306: 'Nivel baixo de detencao', 23814: 'Indectetavel', 23905: 'Menor que 10 copias/ml',
                23906: 'Menor que 20 copias/ml', 23907: 'Menor que 40 copias/ml',
                23908: 'Menor que 400 copias/ml', 23904: 'Menor que 839 copias/ml'}[value_coded],
           ''
       ) AS viral_load_value,
       CASE WHEN value_coded IS NULL THEN 'Numerico' ELSE 'Qualitativa' END AS viral_load_type,
       f.name AS origem_result, a.uuid, patient_uuid, location_uuid
FROM dated_answers a
LEFT JOIN site_metadata f ON f.source_db = a.source_db AND f.kind = 'form' AND f.entry_id = a.form_id
WHERE concept_id IN (856, 1305) AND encounter_type IN (6, 9, 13, 53)
