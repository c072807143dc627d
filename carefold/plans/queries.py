"""Entry points that build the core datasets and index lookups from a directory of landed source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carefold import codes
from carefold.defaults import CUT_OFF, HOSPITALS
from carefold.functions.dates import add_months
from carefold.plans import cohort, facts, lookups, people, programs, roster
from carefold.sinks.index import Index, legacy_index_rows
from carefold.sources.landed import Sources


def art_cohort(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return each site's patients who started antiretroviral therapy, with the start date and its evidence."""
    return cohort.art_cohort(Sources(spark, source_dir), cut_off)


def retention_status(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = CUT_OFF,
    grace_days: int = codes.GRACE_DAYS,
) -> DataFrame:
    """Return each treated patient's retention status as of the cut-off."""
    return cohort.retention_status(Sources(spark, source_dir), cut_off, grace_days)


def person_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's first non-voided name, with mixed encodings repaired."""
    src = Sources(spark, source_dir)
    return people.with_names(src["person"], src).select(
        "source_db", "person_id", *people.NAME_PARTS, "full_name"
    )


def person_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one identifier, address and phone number per person."""
    src = Sources(spark, source_dir)
    return people.with_contacts(src["person"], src).select(
        "source_db", "person_id", "nid", *people.ADDRESS_FIELDS.values(), "telefone"
    )


def phone_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all phone numbers of non-voided people at each site."""
    return people.phone_attributes(Sources(spark, source_dir))


def death_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deceased person's recorded cause and date of death."""
    return people.death_records(Sources(spark, source_dir))


def open_exit_states(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return patients with an open programme state of transferred, suspended, abandoned or dead."""
    return programs.open_exit_states(Sources(spark, source_dir), cut_off)


def conform_patients(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return the rows that a patient refresh would publish, without writing anything."""
    return roster.conform_patients(
        roster.patient_roster(Sources(spark, source_dir), cut_off)
    )


def drug_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every pharmacy pickup with its next appointment date."""
    return facts.extract(Sources(spark, source_dir), facts.PICKUP)


def clinical_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every clinical follow-up visit with its next appointment date."""
    return facts.extract(Sources(spark, source_dir), facts.VISIT)


def viral_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every viral load result, quantitative or qualitative."""
    return facts.extract(Sources(spark, source_dir), facts.VIRAL_LOAD)


def period_facts(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF, months: int = 3
) -> DataFrame:
    """Return pickups, visits and viral loads in the ``months`` before the cut-off, for quarterly reporting."""
    return facts.period_extract(
        Sources(spark, source_dir), add_months(cut_off, -months), cut_off
    )


def ordered_program_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all treatment enrolment states, ranked by patient, then enrolment date descending."""
    return programs.order_program_history(
        programs.program_history(Sources(spark, source_dir))
    )


def patients_at_site(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    databases: Sequence[str] = HOSPITALS,
) -> DataFrame:
    """Return indexed patients at the facilities of ``databases``; other facilities are not read."""
    src = Sources(spark, source_dir, databases)
    index = Index(spark, index_dir)
    if index_dir is None:
        index.inherit(src["old_index"], ["patient"])
    return (
        index["patient"]
        .read(src.site_locations.values())
        .select(
            "patientid",
            "uuid",
            "full_name",
            "gender",
            "identifier",
            "birth_date",
            "location_uuid",
        )
    )


def _lookup_patient_rows(
    src: Sources, index_dir: str | None, table: str, request: DataFrame
) -> DataFrame:
    if index_dir is None:
        return lookups.rows_for_patients(
            table, legacy_index_rows(src["old_index"], table), request
        )
    return (
        Index(src.spark, index_dir)
        .rows_of_people(request, [table])[table]
        .select(lookups.OUTPUT_COLUMNS[table])
    )


def pickups_for_patients(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return indexed pickups for patients who have had a high viral load, to check their adherence."""
    src = Sources(spark, source_dir)
    return _lookup_patient_rows(
        src, index_dir, "drug_pickup", lookups.ever_unsuppressed(src)
    )


def visits_for_patients(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return indexed visits for patients with a completed enrolment."""
    src = Sources(spark, source_dir)
    return _lookup_patient_rows(
        src, index_dir, "patient_visit", lookups.with_completed_enrolment(src)
    )


def viral_loads_for_patients(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return indexed viral loads for patients with an encounter in the month before the cut-off."""
    src = Sources(spark, source_dir)
    return _lookup_patient_rows(
        src,
        index_dir,
        "viral_load",
        lookups.seen_between(src, add_months(cut_off, -1), cut_off),
    )


def programs_for_patients(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return indexed programme states for patients who have ever exited a programme."""
    src = Sources(spark, source_dir)
    return _lookup_patient_rows(
        src, index_dir, "patient_program", lookups.ever_exited(src)
    )
