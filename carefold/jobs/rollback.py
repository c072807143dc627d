"""Roll back a bad load."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from carefold.operators.rows import union_by_name
from carefold.sinks import audit
from carefold.sinks.index import Index
from carefold.sinks.schemas import DATA_TABLES, FACILITY_TABLES, PERSON_COLUMNS
from carefold.sinks.versions import fingerprint

_PHONE_TABLE = "person_attribute"


def roll_back_facilities(
    index: Index, facilities: Collection[str], version: int, run_time: datetime
) -> None:
    """Publish a new version that restores the given facilities to their exact state at an earlier ``version``.

    No source data is read and no facility rows are copied: the new version references the old partition
    directories. The phone table has no facility column, so numbers are restored for the facilities' patients
    in either version. Merge watermarks are also restored, so the next merge reapplies the reverted changes.
    The operation is idempotent: repeating it publishes no new version.
    """
    snapshot, facilities = index.at(version), sorted(set(facilities))
    entry_name = audit.entry_name(
        run_time, "back-to", str(version), fingerprint(facilities)
    )
    with index.change(entry_name) as draft:
        rosters_df = union_by_name(
            view["patient"].read(facilities) for view in (snapshot, draft)
        )
        patients_df = rosters_df.selectExpr("uuid AS patient_uuid")
        draft[_PHONE_TABLE].synchronize(
            patients_df,
            snapshot.rows_of_people(patients_df, [_PHONE_TABLE])[_PHONE_TABLE],
        )
        for table in FACILITY_TABLES:
            draft[table].restore(snapshot[table], facilities)
        draft.change_marks.restore(snapshot.change_marks, facilities)
    message = f"Returned to version {version}"
    audit_df = audit.facility_rows(
        index.spark,
        run_time,
        audit.ROLLING_BACK,
        audit.ROLLED_BACK,
        facilities,
        message,
    )
    index.transfer_log.append(entry_name, audit_df)


def count_rows_per_version(snapshots: Mapping[int, Index]) -> DataFrame:
    """Count rows and distinct people per version, data table and non-empty facility. A null facility becomes ``""``."""

    def read_person_keys(index: Index, table: str) -> DataFrame:
        facility = coalesce(index[table].partition_by or lit(None), lit("")).alias(
            "location_uuid"
        )
        person = col(PERSON_COLUMNS[table]).alias("person")
        return (
            index[table].read().select(lit(table).alias("table_name"), facility, person)
        )

    keys_df = union_by_name(
        read_person_keys(index, table).withColumn("version", lit(version))
        for version, index in snapshots.items()
        for table in DATA_TABLES
    )
    aggregations = count("*").alias("row_count"), count_distinct("person").alias(
        "people"
    )
    return keys_df.groupBy("version", "table_name", "location_uuid").agg(*aggregations)
