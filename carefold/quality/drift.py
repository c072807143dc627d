"""Drift detection between the stored index and the sites' current source data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from carefold import codes
from carefold.functions.text import first_matching_label, code_to_label
from carefold.jobs.refresh import build_extracts
from carefold.jobs.repairs import sentinel_to_null
from carefold.operators.rows import union_by_name
from carefold.operators.totals import sum_if
from carefold.plans.facts import (
    ALL_KINDS,
    VIRAL_LOAD,
    has_concept,
    home_facts,
    with_patient_uuid,
    with_results,
)
from carefold.sinks.audit import reject_reason
from carefold.sources.landed import Sources

_FACT_KEY = ["uuid", "location_uuid", "table_name"]
_CONTENT_COLUMNS = ["patient_uuid", "day", "next_scheduled", *VIRAL_LOAD.value_columns]


def _source_facts(src: Sources) -> DataFrame:
    facts = with_results(src, with_patient_uuid(src, home_facts(src, *ALL_KINDS)))
    is_viral_load = has_concept(VIRAL_LOAD)
    return facts.withColumns(
        {
            "table_name": code_to_label(
                col("kind"), {kind.name: kind.table for kind in ALL_KINDS}
            ),
            "next_scheduled": when(~is_viral_load, col("next_scheduled")),
            **{
                name: when(is_viral_load, col(name))
                for name in VIRAL_LOAD.value_columns
            },
        }
    ).select(*_FACT_KEY, *_CONTENT_COLUMNS, lit(0).alias("stored"))


def reconcile(src: Sources, index_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, stale, changed, unchanged and duplicated facts per fact table and facility.

    ``index_tables`` maps table names to their index rows. Both sides are unioned and grouped instead
    of joined, to avoid fan-out when a UUID is duplicated on both. Sentinel values are treated as null.
    """
    index_dfs = [
        index_tables[kind.table]
        .withColumnRenamed(kind.day_column, "day")
        .withColumns({"table_name": lit(kind.table), "stored": lit(1)})
        for kind in ALL_KINDS
    ]
    combined = (
        sentinel_to_null(
            union_by_name([_source_facts(src), *index_dfs]), ["next_scheduled"]
        )
        .withColumn("origem_result", nullif("origem_result", lit(codes.SENTINEL_TEXT)))
        .filter("uuid IS NOT NULL AND location_uuid IS NOT NULL")
    )
    versions = combined.groupBy(*_FACT_KEY, *_CONTENT_COLUMNS).agg(
        (F.min("stored") == 0).alias("in_source"), F.sum("stored").alias("stored")
    )
    in_source = col("in_source")
    in_index = col("stored") > 0
    facts = versions.groupBy(_FACT_KEY).agg(
        bool_and(in_source & in_index).alias("agrees"),
        bool_or(in_source).alias("in_source"),
        F.sum("stored").alias("stored"),
    )
    return facts.groupBy("table_name", "location_uuid").agg(
        count_if(~in_index).alias("only_source"),
        count_if(~in_source).alias("only_index"),
        count_if(in_source & in_index & ~col("agrees")).alias("changed"),
        count_if("agrees").alias("unchanged"),
        count_if(col("stored") > 1).alias("repeated_in_index"),
    )


def refresh_preview(src: Sources, index_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dry-run a refresh of the given fact tables and report the effect on each facility's row counts.

    A refresh does not check that a site's data is complete, so ``shrinks`` signals a truncated
    backup that is about to overwrite a complete one.
    """
    dfs, extractors = [], build_extracts(index_tables)
    for table, index_df in index_tables.items():
        category = when(reject_reason(table).isNull(), "new_rows").otherwise(
            "rejected_rows"
        )
        dfs.append(
            extractors[table](src).select(
                lit(table), "location_uuid", category, "copies"
            )
        )
        dfs.append(
            index_df.select(lit(table), "location_uuid", lit("stored_rows"), lit(1))
        )
    categories = ("stored_rows", "new_rows", "rejected_rows")
    old_count = col("stored_rows")
    new_count = col("new_rows")
    effect = first_matching_label(
        {
            "kept": new_count == 0,
            "added": old_count == 0,
            "shrinks": new_count < old_count,
            "replaced": lit(True),
        }
    )
    return (
        union_by_name(
            df.toDF("table_name", "location_uuid", "side", "copies") for df in dfs
        )
        .groupBy("table_name", "location_uuid")
        .agg(
            *(
                sum_if(col("side") == category, col("copies")).alias(category)
                for category in categories
            )
        )
        .withColumn("effect", effect)
    )


def facts_without_patient(
    index_tables: Mapping[str, DataFrame], patients: DataFrame
) -> DataFrame:
    """Count orphaned rows, whose patient is missing from the index, per fact table and facility.

    Facts are not limited to the cohort, so a report that joins them to the patient table
    silently drops these rows.
    """
    counts_by_patient = (
        union_by_name(
            index_df.withColumn("table_name", lit(table))
            for table, index_df in index_tables.items()
        )
        .groupBy("patient_uuid", "table_name", "location_uuid")
        .count()
    )
    known_patients = patients.selectExpr(
        "uuid AS patient_uuid", "TRUE AS known"
    ).distinct()
    is_orphaned = isnull("known")
    return (
        counts_by_patient.join(known_patients, "patient_uuid", "left")
        .groupBy("table_name", "location_uuid")
        .agg(
            F.sum("count").alias("stored_rows"),
            sum_if(is_orphaned, col("count")).alias("orphaned_rows"),
            count_if(is_orphaned & isnotnull("patient_uuid")).alias("unknown_patients"),
        )
    )
