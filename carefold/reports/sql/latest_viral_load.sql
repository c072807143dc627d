-- uses: usable_results
SELECT source_db, patient_id, obs_id, data_cv, viral_load_value, NOT high AS suppressed,
       count(DISTINCT data_cv) OVER (PARTITION BY source_db, patient_id) AS test_days
FROM usable_results WHERE data_cv < DATE '2022-04-01'
QUALIFY row_number() OVER (
    PARTITION BY source_db, patient_id ORDER BY data_cv DESC, value_numeric DESC NULLS LAST, obs_id DESC
) = 1
