"""Person demographics and contact details.

A person may have several names, addresses, identifiers, phone numbers or death records. These are
deduplicated deterministically to one row per person before joining, to avoid fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    min_by,
    struct,
    to_date,
)

from carefold import codes
from carefold.functions.text import decode_mixed, full_name, has_text
from carefold.keys import PERSON_KEY
from carefold.operators.rows import first_per_key, drop_soft_deleted
from carefold.sources.landed import Sources

NAME_PARTS = ["given_name", "middle_name", "family_name"]

# Maps the generic address columns to the fields that clinics store in them.
ADDRESS_FIELDS = {
    "county_district": "distrito",
    "address2": "padministrativo",
    "address6": "localidade",
    "address5": "bairro",
    "address1": "ponto_referencia",
}


def as_patient(df: DataFrame) -> DataFrame:
    """Rename ``person_id`` to ``patient_id``; both hold the same ID."""
    return df.withColumnRenamed("person_id", "patient_id")


def as_person(df: DataFrame) -> DataFrame:
    """Rename ``patient_id`` to ``person_id``."""
    return df.withColumnRenamed("patient_id", "person_id")


def live_people(src: Sources) -> DataFrame:
    """Return the patient key and ``patient_uuid`` of every non-voided person."""
    return drop_soft_deleted(src["person"]).selectExpr(
        "person_id AS patient_id", "source_db", "uuid AS patient_uuid"
    )


def live_patients(src: Sources) -> DataFrame:
    """Return the person rows of non-voided patients, regardless of the person's own voided flag."""
    return as_patient(src["person"].filter("patient_voided = 0"))


def with_names(people: DataFrame, src: Sources) -> DataFrame:
    """Add the decoded parts of each person's first non-voided name, and ``full_name``."""
    names = first_per_key(
        drop_soft_deleted(src["person_name"]), PERSON_KEY, "person_name_id", NAME_PARTS
    )
    return (
        people.join(names, PERSON_KEY, "left")
        .withColumns({part: decode_mixed(col(part)) for part in NAME_PARTS})
        .withColumn("full_name", full_name(*NAME_PARTS))
    )


def first_addresses(src: Sources) -> DataFrame:
    """Return each person's non-voided address with the lowest ID."""
    addresses = drop_soft_deleted(src["person_address"]).withColumnsRenamed(
        ADDRESS_FIELDS
    )
    return first_per_key(
        addresses, PERSON_KEY, "person_address_id", list(ADDRESS_FIELDS.values())
    )


def first_identifiers(src: Sources) -> DataFrame:
    """Return each person's first non-voided identifier as ``nid``, with a trailing space to match the index."""
    nid = concat(min_by("identifier", "patient_identifier_id"), lit(" "))
    return (
        as_person(drop_soft_deleted(src["patient_identifier"]))
        .groupBy(PERSON_KEY)
        .agg(nid.alias("nid"))
    )


def phones(src: Sources) -> DataFrame:
    """Return every non-voided, non-blank phone ``value``, including duplicates."""
    is_phone = col("person_attribute_type_id") == codes.PHONE_ATTRIBUTE
    return (
        drop_soft_deleted(src["person_attribute"])
        .filter(is_phone & has_text(col("value")))
        .select(*PERSON_KEY, "value")
    )


def first_phones(src: Sources) -> DataFrame:
    """Return each person's minimum phone value as ``telefone``."""
    return phones(src).groupBy(PERSON_KEY).agg(F.min("value").alias("telefone"))


def with_contacts(people: DataFrame, src: Sources) -> DataFrame:
    """Add one identifier, address and phone number per person, with nulls where missing."""
    return (
        people.join(first_identifiers(src), PERSON_KEY, "left")
        .join(first_addresses(src), PERSON_KEY, "left")
        .join(first_phones(src), PERSON_KEY, "left")
    )


def phone_attributes(src: Sources) -> DataFrame:
    """Return all phone numbers of each site's non-voided people, including non-patients, in the index format."""
    people = src.tag_site(drop_soft_deleted(src["person"]))
    return (
        phones(src)
        .join(people, PERSON_KEY)
        .select(
            "source_db",
            "person_id",
            col("uuid").alias("patient_uuid"),
            lit(codes.PHONE_LABEL).alias("person_attribute_type"),
            "value",
            "location_uuid",
        )
    )


def death_records(src: Sources) -> DataFrame:
    """Return each person's latest death record whose cause has a Portuguese name.

    Ties are broken by name in ascending order. Null timestamps and names rank last.
    """
    causes = (
        src.metadata("concept_name")
        .filter(lower("locale") == codes.CAUSE_LOCALE)
        .selectExpr("entry_id AS value_coded_name_id", "source_db", "name")
    )
    deaths = drop_soft_deleted(src["obs"]).filter(
        col("concept_id") == codes.CAUSE_OF_DEATH
    )
    deaths_by_timestamp = (
        deaths.join(causes, ["value_coded_name_id", "source_db"])
        .groupBy(*PERSON_KEY, "obs_datetime")
        .agg(F.min("name").alias("name"), count("*").alias("records"))
    )
    latest = F.max(struct("obs_datetime", "name"))
    return (
        deaths_by_timestamp.groupBy(PERSON_KEY)
        .agg(
            latest["name"].alias("cause_of_death"),
            to_date(latest["obs_datetime"]).alias("death_date"),
            F.sum("records").alias("records"),
        )
        .select("source_db", "person_id", "cause_of_death", "death_date", "records")
    )
