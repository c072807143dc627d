-- uses: identifier_keys
SELECT id_key, count(*) AS records, count(DISTINCT source_db) AS databases, count(DISTINCT birthdate) AS birthdates
FROM identifier_keys GROUP BY id_key HAVING count(*) >= 2
