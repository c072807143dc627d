-- uses: drug_pickups, clinical_visits, viral_loads
SELECT *
FROM (
    SELECT 'drug_pickup' AS table_name, * RENAME (pickup_date AS fact_date) FROM drug_pickups
    UNION ALL BY NAME SELECT 'patient_visit' AS table_name, * RENAME (date_visit AS fact_date) FROM clinical_visits
    UNION ALL BY NAME SELECT 'viral_load' AS table_name, * RENAME (data_cv AS fact_date) FROM viral_loads
)
WHERE fact_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
