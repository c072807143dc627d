-- All the values from which each facility's and year's quantiles are estimated.
-- uses: usable_results
SELECT coalesce(r.location_uuid, 'ALL') AS location_uuid, year(data_cv) AS test_year, list(value_numeric) AS counts
FROM usable_results r WHERE value_numeric IS NOT NULL
GROUP BY year(data_cv), ROLLUP (r.location_uuid)
