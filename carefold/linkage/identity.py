"""Deterministic record linkage: resolve master identities from UUIDs, card numbers and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    substring,
    upper,
)

from carefold.keys import PERSON_KEY
from carefold.operators.components import connected_components
from carefold.operators.rows import drop_soft_deleted
from carefold.operators.skew import find_rows_with_duplicate_keys
from carefold.plans.people import as_person, phones
from carefold.runtime.scratch import materialize
from carefold.sources.landed import Sources

MASTER_KEY = ["master_id", "master_db"]
PHONE_DIGITS = 9


def get_linkage_records(src: Sources) -> DataFrame:
    """Return the person rows eligible for linkage: those where neither the person nor the patient is voided."""
    return drop_soft_deleted(src["person"]).filter("patient_voided = 0")


def identifier_keys(src: Sources) -> DataFrame:
    """Normalize non-voided card numbers to an uppercase match ``key`` without separators.

    Values with no digit from 1 to 9, such as "0000" or "no card", are dropped as placeholders.
    """
    key = upper(regexp_replace("identifier", "[^A-Za-z0-9]+", ""))
    identifiers = as_person(drop_soft_deleted(src["patient_identifier"])).filter(
        col("identifier").rlike("[1-9]")
    )
    return identifiers.select(*PERSON_KEY, key.alias("key"))


def phone_keys(src: Sources) -> DataFrame:
    """Normalize non-voided phone numbers to a ``key`` of their last nine digits, dropping prefixes and free text."""
    key = substring(regexp_replace("value", "[^0-9]+", ""), -PHONE_DIGITS, PHONE_DIGITS)
    valid_phone_pattern = f"^(?!0+$).{{{PHONE_DIGITS}}}"
    return (
        phones(src)
        .select(*PERSON_KEY, key.alias("key"))
        .filter(col("key").rlike(valid_phone_pattern))
    )


def contact_keys(src: Sources) -> DataFrame:
    """Return the union of identifier and phone keys, with the key type in ``field``."""
    identifiers = identifier_keys(src).withColumn("field", lit("identifier"))
    return identifiers.union(phone_keys(src).withColumn("field", lit("phone")))


def shared_identifiers(src: Sources) -> DataFrame:
    """Return card numbers shared by multiple records, with counts of distinct databases and birthdates."""
    keyed_records = (
        identifier_keys(src).distinct().join(get_linkage_records(src), PERSON_KEY)
    )
    partial_counts = keyed_records.groupBy(
        col("key").alias("id_key"), "source_db", "birthdate"
    ).count()
    return (
        partial_counts.groupBy("id_key")
        .agg(
            F.sum("count").alias("records"),
            count_distinct("source_db").alias("databases"),
            count_distinct("birthdate").alias("birthdates"),
        )
        .filter("records > 1")
    )


def linked_records(src: Sources) -> DataFrame:
    """Return records linked to at least one other, with their cluster's master (lowest key) and size.

    Records are linked if they share a UUID, or a birthdate plus a card or phone number. The birthdate is
    required because card numbers get reissued and households share phones. Links are transitive.
    """
    people = get_linkage_records(src)
    node = struct("source_db", "person_id").alias("node")
    by_uuid = people.select(node, concat(lit("uuid:"), "uuid").alias("key"))
    by_contact = (
        contact_keys(src)
        .join(people, PERSON_KEY)
        .select(
            node,
            concat("key", lit(":"), "field", col("birthdate").cast("string")).alias(
                "key"
            ),
        )
    )
    components = materialize(
        connected_components(materialize(by_uuid.union(by_contact)))
    )
    clusters = find_rows_with_duplicate_keys(
        components, ["component"], "node", F.min("node").alias("master")
    )
    return materialize(
        clusters.selectExpr(
            "node.*",
            "master.source_db AS master_db",
            "master.person_id AS master_id",
            "group_size AS cluster_size",
        )
    )


def master_identities(src: Sources) -> DataFrame:
    """Map every record to its master identity. Records not in :func:`linked_records` are their own master."""
    return (
        get_linkage_records(src)
        .join(linked_records(src), PERSON_KEY, "left")
        .select(
            "source_db",
            "person_id",
            coalesce("master_db", "source_db").alias("master_db"),
            coalesce("master_id", "person_id").alias("master_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
