-- uses: consolidated_roster
SELECT source_db, patient_id, strftime(birthdate, '%d/%m/%Y') AS birthdate_text,
       strftime(data_inicio, '%d/%m/%Y') AS data_inicio_text, strftime(death_date, '%d/%m/%Y') AS death_date_text,
       repeat('1', death) AS death_text, birthdate AS birth_date, data_inicio AS data_inicio_tarv, death_date,
       death AS dead
FROM consolidated_roster
