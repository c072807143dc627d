"""Entry points that run an index job and return the data it wrote.

Each takes the directory of landed source tables and, optionally, the index directory. If the latter
is omitted, the job is a dry run on a scratch index seeded from the legacy index, ``old_index``.

``run_time`` identifies a run in the logs, and passing the same value again resumes that run. It defaults
to the current time, or to the fixed ``RUN_TIME`` in a dry run. ``cut_off`` defaults to the run date.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carefold.defaults import (
    ROLLBACK_DATABASES,
    CHANGES_SINCE,
    CUT_OFF,
    LATE_BACKUP_DATABASES,
    RUN_TIME,
)
from carefold.jobs import (
    changes,
    drill,
    erasure,
    exchange,
    guard,
    refresh,
    repairs,
    rollback,
)
from carefold.jobs.run import Run
from carefold.jobs.workload import log_workload
from carefold.operators.rows import repeat_rows, union_by_name
from carefold.plans import facts
from carefold.plans.cohort import art_cohort
from carefold.plans.lookups import with_death_record
from carefold.plans.roster import INDEX_NAMES, patient_roster
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import materialize, scratch_path, staging
from carefold.sinks.index import Index
from carefold.sinks.schemas import (
    DATA_TABLES,
    FACT_TABLES,
    INDEX_TABLES,
    STAGED_TEXT_ROSTER,
)
from carefold.sinks.tables import partitions_of
from carefold.sources.landed import Sources
from carefold.sources.schemas import LEGACY_INDEX

_FACT_COLUMNS = (
    "location_uuid",
    "patient_uuid",
    "uuid",
    "pickup_date",
    "date_visit",
    "next_scheduled",
    "data_cv",
    "viral_load_value",
    "viral_load_type",
    "origem_result",
    "estado",
    "data_admissao",
    "data_saida",
    "data_fim_tratamento",
)


def _start_run(
    src: Sources,
    index_dir: str | None,
    seed_tables: Sequence[str],
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> Run:
    index = Index(src.spark, index_dir)
    is_dry_run = index_dir is None
    if is_dry_run and seed_tables:
        index.inherit(src["old_index"], seed_tables)
    run_time = run_time or (RUN_TIME if is_dry_run else datetime.now())
    return Run(src, index, run_time, cut_off or run_time.date())


def _start_full_run(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> Run:
    src = Sources(spark, source_dir)
    refresh.validate_request(src, refresh.JOBS)
    return refresh.exclude_invalid_sites(
        _start_run(src, index_dir, DATA_TABLES, run_time, cut_off)
    )


def _refresh_and_read(run: Run, table: str) -> DataFrame:
    refresh.refresh(run, [table])
    return run.index[table].read()


def _refresh_and_read_facts(
    src: Sources, index_dir: str | None, run_time: datetime | None, table: str
) -> DataFrame:
    return _refresh_and_read(_start_run(src, index_dir, [table], run_time), table)


def _union_with_table_name(tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )


def consolidated_roster(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Build the patient roster for all sites, logging databases with no facility or no patients."""
    run = _start_run(Sources(spark, source_dir), index_dir, [], run_time, cut_off)
    run.log_missing_sites()
    roster_df = materialize(patient_roster(run.src, run.cut_off))
    run.log_empty_sites(partitions_of(roster_df, "source_db"))
    return roster_df


def refresh_locations(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Register each listed database's facility in the index."""
    return _refresh_and_read(
        _start_run(Sources(spark, source_dir), index_dir, [], run_time), "location"
    )


def refresh_patients(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Replace each site's rows in the patient table with its roster."""
    return _refresh_and_read(
        _start_run(
            Sources(spark, source_dir), index_dir, ["patient"], run_time, cut_off
        ),
        "patient",
    )


def refresh_drug_pickups(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace each site's pharmacy pickups in the index."""
    return _refresh_and_read_facts(
        Sources(spark, source_dir), index_dir, run_time, "drug_pickup"
    )


def refresh_visits(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace each site's clinical visits in the index."""
    return _refresh_and_read_facts(
        Sources(spark, source_dir), index_dir, run_time, "patient_visit"
    )


def refresh_viral_loads(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace each site's viral load results in the index."""
    return _refresh_and_read_facts(
        Sources(spark, source_dir), index_dir, run_time, "viral_load"
    )


def refresh_programs(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace each site's treatment program states in the index."""
    return _refresh_and_read_facts(
        Sources(spark, source_dir), index_dir, run_time, "patient_program"
    )


def refresh_phones(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Replace the phone numbers in the index for the people at each site."""
    run = _start_run(
        Sources(spark, source_dir), index_dir, ["patient", "person_attribute"], run_time
    )
    return _refresh_and_read(run, "person_attribute")


def refresh_selected_sites(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    databases: Sequence[str] = LATE_BACKUP_DATABASES,
) -> DataFrame:
    """Replace the visits for selected databases, such as those with late-arriving backups."""
    selected_src = Sources(spark, source_dir).facilities_of(databases)
    return _refresh_and_read_facts(selected_src, index_dir, run_time, "patient_visit")


def refresh_whole_index(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Validate the sources, refresh every index table, and return the transfer log."""
    return refresh.refresh(
        _start_full_run(spark, source_dir, index_dir, run_time, cut_off)
    ).index.transfer_log.read()


def site_workload_log(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Refresh the whole index, and log row and byte counts per site and job."""
    run = refresh.refresh(
        _start_full_run(spark, source_dir, index_dir, run_time, cut_off)
    )
    log_workload(run)
    return run.rows_in(run.index.workload_log)


def roll_back_refresh(
    spark: SparkSession, source_dir: str, databases: Sequence[str] = ROLLBACK_DATABASES
) -> DataFrame:
    """In a dry run, refresh the index, roll back the given databases, and count the rows in all three versions."""
    run = _start_full_run(spark, source_dir)
    index = run.index
    locations = run.src.site_locations
    baseline = index.at()
    refresh.refresh(run)
    refreshed = index.at()
    facilities = [locations[db] for db in databases if db in locations]
    rollback.roll_back_facilities(
        index, facilities, baseline.state.number, run.run_time
    )
    return rollback.count_rows_per_version(
        dict(enumerate([baseline, refreshed, index.at()]))
    )


def index_change_feed(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    since_version: int | None = None,
) -> DataFrame:
    """Return the fact rows inserted or deleted since a version, so that a replica can sync without a full reload.

    ``since_version`` defaults to the previous version, and a dry run first refreshes the legacy
    facts. Only facilities written since that version are read.
    """
    run = _start_run(Sources(spark, source_dir), index_dir, FACT_TABLES)
    if index_dir is None:
        since_version = run.index.at().state.number
        refresh.refresh(run, FACT_TABLES)
    latest = run.index.at()
    baseline = run.index.at(
        latest.state.number - 1 if since_version is None else since_version
    )
    changes_df = _union_with_table_name(
        {table: latest[table].changes_since(baseline[table]) for table in FACT_TABLES}
    )
    return changes_df.select("table_name", *_FACT_COLUMNS, "copies_added")


def hold_shrinking_loads(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
    least_share: float = guard.MIN_ROW_RATIO,
    regardless: Sequence[str] = (),
) -> DataFrame:
    """Refresh the whole index, withholding facilities whose drop in row count suggests a truncated backup."""
    run = _start_full_run(spark, source_dir, index_dir, run_time, cut_off)
    return guard.refresh_unless_shrunk(run, least_share, regardless)


def erase_patients(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
    request: DataFrame | None = None,
) -> DataFrame:
    """Erase patients from the index, refresh it, and count each facility's erased, kept and final rows.

    ``request`` is a DataFrame of ``patient_uuid`` values. It can be omitted only in a dry run, where
    it defaults to everyone with a death record.
    """
    if request is None and index_dir is not None:
        raise ValueError(
            "erasing from a real index needs a request; use the erase command"
        )
    run = _start_full_run(spark, source_dir, index_dir, run_time, cut_off)
    count_dfs = [erasure.count_rows_per_facility(run.index, "stored_rows")]
    erasure.erase(run.index, with_death_record(run.src) if request is None else request)
    count_dfs.append(erasure.count_rows_per_facility(run.index, "kept_rows"))
    refresh.refresh(run)
    count_dfs.append(erasure.count_rows_per_facility(run.index, "final_rows"))
    erased_count = F.sum(col("stored_rows") - col("kept_rows")).alias("erased_rows")
    totals = (F.sum(name).alias(name) for name in ("kept_rows", "final_rows"))
    return (
        union_by_name(count_dfs)
        .fillna(0)
        .groupBy("table_name", "location_uuid")
        .agg(erased_count, *totals)
    )


def disclose_patient_records(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    request: DataFrame | None = None,
) -> DataFrame:
    """Return all index records for the given patients, for a subject access request or an erasure preview.

    ``request`` is a DataFrame of ``patient_uuid`` values and defaults to everyone with a death record. Rows from all
    data tables are unioned with a ``table_name`` column, and ``patient_uuid`` is also set on patient table rows.
    """
    run = _start_run(Sources(spark, source_dir), index_dir, DATA_TABLES)
    dfs = run.index.rows_of_people(
        with_death_record(run.src) if request is None else request
    )
    combined_df = _union_with_table_name(
        {**dfs, "patient": dfs["patient"].withColumn("patient_uuid", col("uuid"))}
    )
    return combined_df.select(
        *dict.fromkeys([*LEGACY_INDEX.names, *combined_df.columns])
    )


def resume_stopped_refresh(
    spark: SparkSession, source_dir: str, stop_at: str = "patient_visit"
) -> DataFrame:
    """Interrupt a dry run, resume it from its persisted state, and count rows and audit entries."""
    stopped_run = _start_run(Sources(spark, source_dir), None, DATA_TABLES)
    drill.refresh_until(stopped_run, stop_at)
    resumed_run = _start_run(
        Sources(spark, source_dir),
        stopped_run.index.root.path,
        [],
        stopped_run.run_time,
    )
    refresh.refresh(resumed_run)
    return drill.count_index_rows(resumed_run.index)


def site_error_log(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    cut_off: date | None = None,
) -> DataFrame:
    """Log the listed databases that yield no patients, and the stage at which each fails."""
    run = _start_run(Sources(spark, source_dir), index_dir, [], run_time, cut_off)
    run.log_missing_sites()
    run.log_empty_sites(partitions_of(art_cohort(run.src, run.cut_off), "source_db"))
    return run.rows_in(run.index.error_log)


def rejected_rows(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate the five fact loads without publishing them, and quarantine the invalid rows."""
    run = _start_run(Sources(spark, source_dir), index_dir, [], run_time)
    with staging(spark) as stage:
        extracts = refresh.build_extracts(DATA_TABLES, stage)

        def validate(table: str) -> None:
            refresh.quarantine_invalid_rows(
                run, table, run.index.without_erased(extracts[table](run.src))
            )

        map_concurrently(spark, validate, extracts)
    return run.rows_in(run.index.rejects)


def upsert_pickup_changes(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    run_time: datetime | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Merge pickups created or voided since each database's last merge, or since a given time, into the index."""
    run = _start_run(Sources(spark, source_dir), index_dir, ["drug_pickup"], run_time)
    changes.merge_pickup_changes(run, since or (None if index_dir else CHANGES_SINCE))
    return run.index["drug_pickup"].read()


def clear_sentinel_dates(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Replace sentinel dates in the index with nulls, and return the affected tables."""
    index = _start_run(
        Sources(spark, source_dir), index_dir, list(repairs.SENTINEL_COLUMNS)
    ).index
    repairs.clear_sentinel_dates(index)
    return _union_with_table_name(
        {table: index[table].read() for table in repairs.SENTINEL_COLUMNS}
    ).select(
        "table_name",
        "location_uuid",
        "patient_uuid",
        "uuid",
        "pickup_date",
        "date_visit",
        "next_scheduled",
        "estado",
        "data_admissao",
        "data_saida",
        "data_fim_tratamento",
    )


def repair_garbled_names(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in the index's patient names."""
    return repairs.repair_garbled_names(
        _start_run(Sources(spark, source_dir), index_dir, ["patient"]).index
    )


def export_facts_with_sentinels(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the facts as CSV with a sentinel in place of nulls, and read them back."""
    target = Folder(spark, export_dir or scratch_path(spark, "export"))
    exchange.export_facts(Sources(spark, source_dir), target)
    exported_df = _union_with_table_name(
        {table: exchange.read_export(target, table) for table in FACT_TABLES}
    )
    return exported_df.select("table_name", *_FACT_COLUMNS)


def stage_roster_as_text(
    spark: SparkSession,
    source_dir: str,
    index_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Stage the roster with day-first date strings, and parse them back into typed columns from the staging table."""
    index = Index(spark, index_dir)
    text_df = exchange.roster_as_text(
        index.without_erased(patient_roster(Sources(spark, source_dir), cut_off))
    )
    typed_df = exchange.roster_from_text(index.stage(STAGED_TEXT_ROSTER, text_df))
    converted_columns = (*exchange.ROSTER_DATE_COLUMNS, "death")
    return typed_df.select(
        "source_db",
        "patient_id",
        *(f"{name}_text" for name in converted_columns),
        *(col(name).alias(INDEX_NAMES.get(name, name)) for name in converted_columns),
    )
