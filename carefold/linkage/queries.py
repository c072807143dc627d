"""Record linkage queries. Each reads from a directory of landed source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carefold.defaults import CUT_OFF
from carefold.linkage import identity, movement, names, scoring
from carefold.plans.cohort import retention_status
from carefold.sources.landed import Sources


def shared_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return card numbers shared by multiple records, ignoring case and separators."""
    return identity.shared_identifiers(Sources(spark, source_dir))


def link_patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign one master identity to all records of a person, following links transitively across sites."""
    return identity.master_identities(Sources(spark, source_dir))


def unduplicated_patients(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return one row per treated person, so transferred patients count once and not as lost to follow-up."""
    src = Sources(spark, source_dir)
    return movement.deduplicate_patients(
        retention_status(src, cut_off), identity.master_identities(src)
    )


def silent_transfers(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Find patients who appear lost to follow-up but continued medication pickups at another facility."""
    src = Sources(spark, source_dir)
    return movement.silent_transfers(src, identity.linked_records(src), cut_off)


def transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate patient transfers between facilities, inferred from the pickups of linked records."""
    src = Sources(spark, source_dir)
    return movement.transfer_flows(src, identity.linked_records(src))


def similar_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicates: record pairs with the same birthdate and a name edit distance of at most two."""
    return names.similar_name_pairs(Sources(spark, source_dir))


def record_match_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the match probability of candidate record pairs with an unsupervised model."""
    return scoring.match_scores(Sources(spark, source_dir))
