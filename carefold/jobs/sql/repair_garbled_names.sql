SELECT location_uuid, patientid, uuid, coalesce(mended, full_name) AS full_name, mended IS NOT NULL AS repaired
FROM (
    SELECT *, CASE WHEN list_max(points) BETWEEN 128 AND 255
                   THEN try(decode(unhex(array_to_string([printf('%02x', code) FOR code IN points], '')))) END AS mended
    FROM (SELECT *, [unicode(letter) FOR letter IN string_split(full_name, '')] AS points FROM old_index)
    WHERE table_name = 'patient'
)
