"""Join and grouping keys of the source tables.

IDs are not unique across clinic databases, so every key includes ``source_db``. The ID comes first
because Spark's sorts compare a prefix of the first column before comparing whole rows. A consistent
column order lets joins, aggregations and windows reuse each other's shuffles.
"""

PATIENT_KEY = ["patient_id", "source_db"]
PERSON_KEY = ["person_id", "source_db"]
ENCOUNTER_KEY = ["encounter_id", "source_db"]
ENROLMENT_KEY = ["patient_program_id", "source_db"]
LOCATION_KEY = ["location_id", "source_db"]
