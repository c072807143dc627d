-- uses: art_cohort, death_records
SELECT *, deaths / sum(deaths) OVER (PARTITION BY death_year) AS year_share,
       (rank() OVER (PARTITION BY death_year ORDER BY deaths DESC))::INTEGER AS cause_rank
FROM (
    SELECT year(death_date)::INTEGER AS death_year, cause_of_death, count(*) AS deaths,
           count(*) FILTER (death_date - data_inicio BETWEEN 0 AND 180) AS early_deaths
    FROM art_cohort c JOIN death_records d ON d.source_db = c.source_db AND d.person_id = c.patient_id
    WHERE cause_of_death IS NOT NULL AND death_date IS NOT NULL
    GROUP BY 1, 2
)
