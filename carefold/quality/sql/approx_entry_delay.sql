SELECT source_db, concept_id, count(*) AS observations, count(*) FILTER (delay > 28) AS over_28_days,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.9) AS p90, quantile_disc(delay, 0.99) AS p99
FROM (SELECT *, (date_created::DATE - obs_datetime::DATE)::INTEGER AS delay FROM obs)
WHERE delay IS NOT NULL
GROUP BY source_db, concept_id
