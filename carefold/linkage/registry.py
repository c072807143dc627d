"""Registry of person numbers, the stable surrogate keys for clusters of linked records.

A master identity can change whenever a record joins or leaves its cluster, so external systems
cannot reference it. The registry instead assigns each cluster a number that persists across runs:

- An existing number is owned by the cluster of the lowest-keyed remaining record that has it.
- A cluster keeps the lowest number that it owns. Its other numbers are retired and mapped to that one.
- Clusters that own no number get new sequential numbers, ordered by master key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct

from carefold.functions.text import first_matching_label
from carefold.keys import PERSON_KEY
from carefold.linkage.identity import MASTER_KEY
from carefold.operators.ranking import rank_within
from carefold.operators.rows import union_by_name
from carefold.operators.skew import fully_salted_join
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import Stage, staging
from carefold.sinks.tables import DEFAULT_PARTITION_COLUMN
from carefold.sinks.versioned import VersionedTable
from carefold.sources.schemas import Schema

NUMBERS_SCHEMA = Schema.of(
    source_db="string",
    person_id="bigint",
    person_number="bigint",
    previous_number="bigint",
    change="string",
)
RETIRED_SCHEMA = Schema.of(retired_number="bigint", person_number="bigint")


def _resolve_number_owners(records: DataFrame) -> DataFrame:
    """Map each ``previous_number`` still in use to the master of the lowest-keyed record that has it."""
    owner = min_by(struct(*MASTER_KEY), struct("source_db", "person_id")).alias(
        "claimant"
    )
    existing = records.filter("previous_number IS NOT NULL")
    return (
        existing.groupBy("previous_number")
        .agg(owner)
        .select("previous_number", "claimant.*")
    )


def _assign_cluster_numbers(
    records: DataFrame, owners: DataFrame, max_number: int, stage: Stage
) -> DataFrame:
    """Assign a ``person_number`` to each master, generating new numbers with a distributed rank."""
    retained = owners.groupBy(MASTER_KEY).agg(
        F.min("previous_number").alias("person_number")
    )
    masters = records.filter("source_db = master_db AND person_id = master_id").select(
        MASTER_KEY
    )
    unassigned = masters.join(retained, MASTER_KEY, "left_anti").withColumn(
        "whole", lit(0)
    )
    ranked = rank_within(unassigned, ["whole"], ["master_db", "master_id"], stage=stage)
    return union_by_name(
        [
            retained,
            ranked.select(
                *MASTER_KEY, (col("rank") + max_number).alias("person_number")
            ),
        ]
    )


def _with_change_type(records: DataFrame, successors: DataFrame) -> DataFrame:
    """Add a ``change`` column: new, kept, merged or split. New records may be the majority, so they skip the join."""
    number = col("person_number")
    is_new = isnull("previous_number")
    existing_records = fully_salted_join(
        records.filter(~is_new), successors, ["previous_number"], "person_id"
    )
    rules = {
        "kept": number == col("previous_number"),
        "merged": number == col("successor"),
        "split": lit(True),
    }
    new_records = records.filter(is_new).withColumn("change", lit("new"))
    return union_by_name(
        [
            existing_records.withColumn("change", first_matching_label(rules)),
            new_records,
        ]
    )
