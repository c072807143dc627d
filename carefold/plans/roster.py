"""The patient roster: one denormalized row per treated patient and site."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from carefold.functions.dates import age_years
from carefold.keys import PATIENT_KEY
from carefold.plans.cohort import treated_patients
from carefold.plans.people import (
    as_patient,
    as_person,
    death_records,
    with_contacts,
    with_names,
)
from carefold.plans.programs import open_exits
from carefold.sinks.schemas import INDEX_TABLES
from carefold.sources.landed import Sources

ROSTER_COLUMNS = [
    "source_db",
    "patient_id",
    "nid",
    "nome_completo",
    "given_name",
    "middle_name",
    "gender",
    "family_name",
    "birthdate",
    "idade_actual",
    "data_inicio",
    "distrito",
    "padministrativo",
    "localidade",
    "bairro",
    "ponto_referencia",
    "telefone",
    "estado",
    "state",
    "death",
    "cause_of_death",
    "death_date",
    "uuid",
    "location_uuid",
]

# Maps roster columns to their names in the index's patient table, where they differ.
INDEX_NAMES = {
    "patient_id": "patientid",
    "nome_completo": "full_name",
    "birthdate": "birth_date",
    "state": "programa_tarv",
    "estado": "activo_33_dia",
    "death": "dead",
    "nid": "identifier",
    "data_inicio": "data_inicio_tarv",
}


def patient_outcomes(src: Sources, cut_off: date) -> DataFrame:
    """Return treated patients with age, site, retention status, open exit ``state`` and death details.

    Reports that need no names or addresses use this to avoid reading four more tables.
    """
    deaths = as_patient(death_records(src)).drop("records")
    exits = open_exits(src, cut_off).select(*PATIENT_KEY, "state")
    patients = (
        treated_patients(src, cut_off)
        .join(deaths, PATIENT_KEY, "left")
        .join(exits, PATIENT_KEY, "left")
    )
    return src.tag_site(patients).withColumns(
        {
            "idade_actual": age_years(col("birthdate"), lit(cut_off)),
            "death": isnotnull("cause_of_death").cast("int"),
        }
    )


def with_personal_details(patients: DataFrame, src: Sources) -> DataFrame:
    """Add each patient's name, identifier, address and phone number."""
    enriched = with_contacts(with_names(as_person(patients), src), src)
    return as_patient(enriched).withColumnRenamed("full_name", "nome_completo")


def patient_roster(src: Sources, cut_off: date) -> DataFrame:
    """Build the roster for all sites. A patient treated at several sites has one row per site."""
    return with_personal_details(patient_outcomes(src, cut_off), src).select(
        ROSTER_COLUMNS
    )


def conform_patients(roster: DataFrame) -> DataFrame:
    """Conform the roster to the index's patient schema. Consent is not collected yet and is left blank."""
    renamed = roster.withColumnsRenamed(INDEX_NAMES).withColumn(
        "consentimento", lit("")
    )
    return renamed.select(INDEX_TABLES["patient"].names)
