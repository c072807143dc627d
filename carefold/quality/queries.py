"""Data quality checks. Each query reads from a directory of landed source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from carefold.defaults import CUT_OFF
from carefold.plans.cohort import retention_status
from carefold.plans.facts import ALL_KINDS
from carefold.quality import drift, entry, integrity, patients
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import scratch_path, write_and_read
from carefold.sinks.index import read_index_tables
from carefold.sinks.schemas import FACILITY_TABLES, FACT_TABLES
from carefold.sources.landed import Sources


def reconcile_index(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored index with the sources, reporting missing, stale, changed and duplicate facts."""
    src = Sources(spark, source_dir)
    return drift.reconcile(
        src, read_index_tables(src, index_dir, [kind.table for kind in ALL_KINDS])
    )


def refresh_preview(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count stored, new and rejected fact rows per facility, to detect a truncated backup before loading it."""
    src = Sources(spark, source_dir)
    return drift.refresh_preview(src, read_index_tables(src, index_dir, FACT_TABLES))


def facts_without_patient(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count orphaned facts in the index, which have no matching row in its patient table."""
    index_tables = read_index_tables(
        Sources(spark, source_dir), index_dir, FACILITY_TABLES
    )
    return drift.facts_without_patient(
        {table: index_tables[table] for table in FACT_TABLES}, index_tables["patient"]
    )


def silent_services(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Check data entry freshness for each database's clinic, laboratory and pharmacy."""
    return entry.silent_services(Sources(spark, source_dir), cut_off)


def source_integrity_report(
    spark: SparkSession, source_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write orphaned rows, inconsistent rows and rows with invalid dates, and count them per database and rule."""
    target = (
        Folder(spark, report_dir or scratch_path(spark, "integrity"))
        / "integrity_failures"
    )
    failures = write_and_read(
        integrity.integrity_failures(Sources(spark, source_dir)), target.path
    )
    return failures.groupBy("source_db", "rule").agg(count("*").alias("failures"))


def extract_loss_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why appointment and viral load observations are excluded from the extracts, per database."""
    return integrity.extract_loss_funnel(Sources(spark, source_dir))


def double_entered_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate encounters so that sites can void them."""
    return entry.find_duplicate_encounters(Sources(spark, source_dir))


def approx_entry_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each database's observation entry lag, which shows how long reports must wait for late data."""
    return entry.entry_delays(Sources(spark, source_dir)["obs"])


def overused_patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys: placeholder or test patients with an implausible share of their database's observations."""
    return entry.find_hot_keys(Sources(spark, source_dir)["obs"])


def status_conflicts(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Find patients whose retention status, programme state, death record and pickups are inconsistent."""
    return patients.status_conflicts(Sources(spark, source_dir), cut_off)


def chart_audit_sample(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Draw the quarter's 5% patient sample, stratified by site and status, to audit against paper charts."""
    last_day = cut_off - timedelta(days=1)
    quarter = f"{last_day.year}Q{(last_day.month + 2) // 3}"
    return patients.audit_sample(
        retention_status(Sources(spark, source_dir), cut_off), quarter
    )
