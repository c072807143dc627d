"""Pharmacy pickups, clinical visits and viral load results.

A fact is an observation with a matching concept in a dated encounter of a matching type at the
site's home location. The observation, encounter and person must all be non-voided. Facts are not
filtered by cut-off date or cohort.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, to_date

from carefold import codes
from carefold.functions.clinical import result_type, result_value
from carefold.functions.dates import to_local_timestamp
from carefold.functions.text import code_to_label
from carefold.keys import ENCOUNTER_KEY, PATIENT_KEY
from carefold.operators.pruning import apply_bloom_filter, sparse_left_join
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.plans.people import live_people
from carefold.runtime.scratch import Stage, materialize
from carefold.sources.landed import Sources


@dataclass(frozen=True)
class FactKind:
    """The matching criteria, output names and columns for one kind of fact."""

    name: str
    concepts: tuple[int, ...]
    encounter_types: tuple[int, ...]
    dataset: str
    table: str
    day_column: str
    value_columns: tuple[str, ...]


PICKUP = FactKind(
    name="pickup",
    concepts=(codes.NEXT_PICKUP,),
    encounter_types=(codes.PHARMACY_ENCOUNTER,),
    dataset="drug_pickups",
    table="drug_pickup",
    day_column="pickup_date",
    value_columns=("next_scheduled",),
)
VISIT = FactKind(
    name="visit",
    concepts=(codes.NEXT_VISIT,),
    encounter_types=codes.CLINICAL_ENCOUNTERS,
    dataset="clinical_visits",
    table="patient_visit",
    day_column="date_visit",
    value_columns=("next_scheduled",),
)
VIRAL_LOAD = FactKind(
    name="viral_load",
    concepts=(codes.VIRAL_LOAD_COPIES, codes.VIRAL_LOAD_QUALITATIVE),
    encounter_types=(
        *codes.CLINICAL_ENCOUNTERS,
        codes.LABORATORY_ENCOUNTER,
        codes.SUMMARY_CARD_ENCOUNTER,
    ),
    dataset="viral_loads",
    table="viral_load",
    day_column="data_cv",
    value_columns=("viral_load_value", "viral_load_type", "origem_result"),
)
ALL_KINDS = (PICKUP, VISIT, VIRAL_LOAD)

_PATIENT_TIME_KEYS = [*PATIENT_KEY, "encounter_datetime"]


def has_concept(*kinds: FactKind) -> Column:
    """Return whether an observation's concept belongs to any of ``kinds``."""
    return col("concept_id").isin(
        [concept for kind in kinds for concept in kind.concepts]
    )


def has_type(*kinds: FactKind) -> Column:
    """Return whether an encounter's type belongs to any of ``kinds``."""
    return col("encounter_type").isin(
        sorted({code for kind in kinds for code in kind.encounter_types})
    )


def type_matches_concept(*kinds: FactKind) -> Column:
    """Return whether the concept and encounter type belong to the same fact kind."""
    return reduce(or_, (has_concept(kind) & has_type(kind) for kind in kinds))


def dated_encounters(encounter: DataFrame, *kinds: FactKind) -> DataFrame:
    """Select non-voided encounters that match ``kinds`` and have a timestamp."""
    dated = drop_soft_deleted(encounter).filter(
        has_type(*kinds) & isnotnull("encounter_datetime")
    )
    return dated.select(
        *ENCOUNTER_KEY,
        "patient_id",
        "encounter_type",
        "encounter_datetime",
        "location_id",
        "form_id",
    )


def fact_observations(obs: DataFrame, *kinds: FactKind) -> DataFrame:
    """Select non-voided observations that match ``kinds``, with the columns needed to build facts."""
    return (
        drop_soft_deleted(obs)
        .filter(has_concept(*kinds))
        .select(
            *ENCOUNTER_KEY,
            "obs_id",
            "uuid",
            "concept_id",
            "value_coded",
            "value_numeric",
            to_date("value_datetime").alias("next_scheduled"),
        )
    )


def encounter_facts(
    encounter: DataFrame, obs: DataFrame, *kinds: FactKind
) -> DataFrame:
    """Join observations of the given kinds to their encounters, without location or person filters.

    Adds ``kind``, the encounter's ``day`` and ``next_scheduled``. All kinds share a single join.
    """
    encounters = dated_encounters(encounter, *kinds)
    joined = (
        fact_observations(obs, *kinds)
        .join(encounters, ENCOUNTER_KEY)
        .filter(type_matches_concept(*kinds))
    )
    kind_by_concept = {
        concept: kind.name for kind in kinds for concept in kind.concepts
    }
    return joined.withColumns(
        {
            "kind": code_to_label(col("concept_id"), kind_by_concept),
            "day": to_date("encounter_datetime"),
        }
    )


def home_facts(src: Sources, *kinds: FactKind) -> DataFrame:
    """Return :func:`encounter_facts` at each site's home location, including those of voided people.

    Pass the result to :func:`with_patient_uuid` for row-level facts, or to
    :func:`aggregate_per_patient` to aggregate them.
    """
    return encounter_facts(src.at_home(src["encounter"]), src["obs"], *kinds)


def home_facts_between(
    src: Sources, start: date, end: date, *kinds: FactKind, stage: Stage = materialize
) -> DataFrame:
    """Return :func:`home_facts` from ``start`` (inclusive) to ``end`` (exclusive).

    A fact's date comes from its encounter, so observations cannot be filtered by date directly.
    A Bloom filter on the period's encounter keys drops nearly all other observations before the shuffle.
    """
    encounter_time = col("encounter_datetime")
    period_encounters = src.at_home(src["encounter"]).filter(
        (encounter_time >= to_local_timestamp(start))
        & (encounter_time < to_local_timestamp(end))
    )
    encounters = stage(drop_soft_deleted(period_encounters).filter(has_type(*kinds)))
    return encounter_facts(
        encounters,
        apply_bloom_filter(
            src["obs"], encounters.select(ENCOUNTER_KEY), is_serial=True
        ),
        *kinds,
    )


def with_patient_uuid(src: Sources, facts: DataFrame) -> DataFrame:
    """Filter facts to non-voided people and add ``patient_uuid`` and the site's ``location_uuid``."""
    return src.tag_site(
        src.join_by_patient(facts, live_people(src), spread_by="obs_id")
    )


def aggregate_per_patient(
    src: Sources,
    facts: DataFrame,
    group_cols: list[str | Column],
    *aggregations: Column,
) -> DataFrame:
    """Aggregate facts by non-voided person and ``group_cols``, and add ``patient_uuid``.

    Aggregating first reduces a catch-all patient (a hot key) to one row per day or month, which
    prevents skew in the person join and in any later window partitioned by patient.
    """
    return (
        facts.groupBy(*PATIENT_KEY, *group_cols)
        .agg(*aggregations)
        .join(live_people(src), PATIENT_KEY)
    )


def with_form_name(src: Sources, df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's form name as ``output_col``, or null if the form is unknown."""
    forms = src.metadata("form").selectExpr(
        "entry_id AS form_id", "source_db", f"name AS {output_col}"
    )
    return df.join(forms, ["form_id", "source_db"], "left")


def with_results(src: Sources, facts: DataFrame) -> DataFrame:
    """Add the viral load value and type as strings, and the source form's name."""
    numeric = col("value_numeric")
    coded = col("value_coded")
    return with_form_name(src, facts, "origem_result").withColumns(
        {
            "viral_load_value": result_value(numeric, coded),
            "viral_load_type": result_type(coded),
        }
    )


def as_extract(
    src: Sources, facts: DataFrame, kind: FactKind, *extra_cols: str
) -> DataFrame:
    """Convert home-location facts of one kind to an extract with the index's column names."""
    enriched = with_patient_uuid(src, facts)
    if kind is VIRAL_LOAD:
        enriched = with_results(src, enriched)
    return enriched.withColumnRenamed("day", kind.day_column).select(
        "source_db",
        "obs_id",
        "patient_id",
        kind.day_column,
        *kind.value_columns,
        "uuid",
        "patient_uuid",
        "location_uuid",
        *extra_cols,
    )


def extract(src: Sources, kind: FactKind) -> DataFrame:
    """Return the full history of one fact kind, with exactly one row per observation."""
    return as_extract(src, home_facts(src, kind), kind)


def period_extract(src: Sources, start: date, end: date) -> DataFrame:
    """Union every kind's :func:`extract` rows for one period, labelled by ``table_name``."""
    period_facts = materialize(home_facts_between(src, start, end, *ALL_KINDS))
    return union_by_name(
        as_extract(src, period_facts.filter(has_concept(kind)), kind)
        .withColumnRenamed(kind.day_column, "fact_date")
        .withColumn("table_name", lit(kind.table))
        for kind in ALL_KINDS
    ).select(
        "table_name",
        "source_db",
        "obs_id",
        "patient_id",
        "fact_date",
        "next_scheduled",
        "uuid",
        "patient_uuid",
        "location_uuid",
        *VIRAL_LOAD.value_columns,
    )


class SharedFacts:
    """Thread-safe cache of :func:`encounter_facts`, materialized once and reused across jobs."""

    def __init__(self, kinds: Sequence[FactKind], stage: Stage = materialize) -> None:
        self._kinds, self.stage = kinds, stage
        self._stored: dict[str, DataFrame] = {}
        self._once = Lock()

    def of(self, src: Sources, kind: FactKind) -> DataFrame:
        """Return the facts of one configured kind across all locations in the databases of ``src``."""
        cache_key = repr((src.root, src.databases))
        with self._once:
            if cache_key not in self._stored:
                self._stored[cache_key] = self.stage(
                    encounter_facts(src["encounter"], src["obs"], *self._kinds)
                )
        return self._stored[cache_key].filter(has_concept(kind))


def extract_with_copies(
    src: Sources, kind: FactKind, shared: SharedFacts | None = None
) -> DataFrame:
    """Return :func:`extract` with ``copies``, the number of times each row appears in the index.

    The index repeats a fact once per record with the same patient and timestamp, at any location:
    pharmacy encounters for a pickup, and observations of the same kind otherwise.
    These records are counted to avoid a join fan-out, and rows are only duplicated on write.
    A catch-all patient's paper forms are all timestamped at midnight, so facts with the same join
    key are split to avoid skew. Facts with a unique patient and timestamp skip this shuffle.
    """
    shared = shared or SharedFacts([kind])
    all_location_facts = shared.of(src, kind)
    records_to_count = (
        dated_encounters(src["encounter"], kind)
        if kind is PICKUP
        else all_location_facts
    )
    duplicate_counts = (
        records_to_count.groupBy(_PATIENT_TIME_KEYS)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    facts = sparse_left_join(
        src.at_home(all_location_facts),
        shared.stage(duplicate_counts),
        _PATIENT_TIME_KEYS,
        "obs_id",
    )
    return as_extract(src, facts.fillna({"copies": 1}), kind, "copies")
