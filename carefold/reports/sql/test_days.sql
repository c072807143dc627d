-- uses: usable_results
SELECT source_db, patient_id, data_cv, bool_or(high) AS high FROM usable_results GROUP BY source_db, patient_id, data_cv
