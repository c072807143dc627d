SELECT source_db, person_id, count(*) AS observations,
       (sum(count(*)) OVER (PARTITION BY source_db))::BIGINT AS database_rows
FROM obs GROUP BY source_db, person_id
QUALIFY observations * 50 >= database_rows
