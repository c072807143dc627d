"""Bucketed snapshot of the source tables, for running many queries over the same data.

Nearly every query joins observations to encounters, which is its largest shuffle. Bucketing
on the join key incurs that shuffle only once, when the snapshot is written.
"""

from carefold.keys import ENCOUNTER_KEY, ENROLMENT_KEY, PERSON_KEY
from carefold.runtime.concurrency import map_concurrently
from carefold.sources.landed import CATALOG, Sources
from carefold.sources.schemas import LANDED_TABLES

# Other tables are copied unbucketed: they are small, or a catch-all patient (a hot key) could skew one bucket.
BUCKET_KEYS = {
    "encounter": ENCOUNTER_KEY,
    "obs": ENCOUNTER_KEY,
    "person": PERSON_KEY,
    "patient_program": ENROLMENT_KEY,
    "patient_state": ENROLMENT_KEY,
}


def bucket_sources(src: Sources, database: str, num_buckets: int) -> Sources:
    """Copy the sources into new tables in a catalog database and return a ``Sources`` that reads them.

    Each bucket becomes one task in downstream joins, so use about one bucket per 256 MB of observations.
    """
    src.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    def copy_table(table: str) -> None:
        keys = BUCKET_KEYS.get(table)
        # Repartition on the bucket keys first to write one file per bucket instead of one per bucket per task.
        writer = (
            src[table]
            .repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            if keys
            else src[table].write
        )
        writer.format("parquet").saveAsTable(f"{database}.{table}")

    map_concurrently(src.spark, copy_table, LANDED_TABLES)
    return Sources(src.spark, CATALOG + database)
