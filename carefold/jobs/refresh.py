"""Refresh the index from the landed sources.

Each job computes the rows for all sites in a single plan and stages them before writing its table.
A site with no incoming rows keeps its existing rows. All jobs in a run write to one draft, which acts as
a checkpoint for restarts and is published as a single version once every job has finished.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from carefold.jobs.run import Run
from carefold.operators.rows import repeat_rows
from carefold.operators.skew import repartition_by_workload
from carefold.plans import facts
from carefold.plans.people import phone_attributes
from carefold.plans.programs import program_history
from carefold.plans.roster import conform_patients, patient_roster
from carefold.runtime.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from carefold.runtime.scratch import COMPACT_CODEC, Stage, materialize, staged, staging
from carefold.sinks import audit
from carefold.sinks.schemas import FACT_TABLES, STAGED_ROSTER
from carefold.sources.landed import Sources
from carefold.sources.schemas import CLINICAL_TABLES, SITE_TABLES

ROWS_PER_FILE = 1_000_000
PHONE_TABLE = "person_attribute"

log = logging.getLogger(__name__)

Extract = Callable[[Sources], DataFrame]
ReviewHook = Callable[[Run], Run]
"""Hook that inspects a run once its facility tables are drafted, and returns it without any withheld facilities.

A run is resumed only if its review hook has the same ``repr``.
"""


def build_extracts(
    tables: Collection[str], stage: Stage = materialize
) -> dict[str, Extract]:
    """Build an extract for each fact or phone table in ``tables``. ``copies`` is each row's multiplicity in the index.

    Pickups, visits and viral loads share one join of observations to encounters, materialized by ``stage``.
    """
    kinds = [kind for kind in facts.ALL_KINDS if kind.table in tables]
    shared = facts.SharedFacts(kinds, stage)
    extracts = {
        **{
            kind.table: partial(facts.extract_with_copies, kind=kind, shared=shared)
            for kind in kinds
        },
        "patient_program": lambda src: program_history(src).withColumn(
            "copies", lit(1)
        ),
        PHONE_TABLE: lambda src: phone_attributes(src).withColumn("copies", lit(1)),
    }
    return {table: extract for table, extract in extracts.items() if table in tables}


def refresh_locations(run: Run) -> None:
    """Upsert each site's facility. Databases not resolved in this run keep their existing row."""
    locations_df = run.src.homes.withColumnsRenamed(
        {"location_uuid": "uuid", "source_db": "db_name"}
    )
    is_resolved = col("db_name").isin(list(run.src.site_locations))
    with run.loading("location"):
        run.index["location"].rewrite(
            lambda existing_df: existing_df.filter(~is_resolved).unionByName(
                locations_df
            )
        )


def refresh_patients(run: Run) -> None:
    """Rebuild the roster, stage it, and replace each site's rows in the patient table."""
    run.log_transfer("patient", audit.INITIATED, dict.fromkeys(run.facilities, 0))
    with run.loading("patient") as load:
        extract = partial(patient_roster, cut_off=run.cut_off)
        stage = partial(run.index.stage, STAGED_ROSTER)
        roster_df = run.stage_extract("patient", extract, stage, load)
        empty_databases = {
            db
            for db, count in load.loaded.items()
            if not count and db not in load.failed
        }
        run.log_empty_sites(run.src.site_locations.keys() - empty_databases)
        run.index["patient"].replace(conform_patients(roster_df))


def quarantine_invalid_rows(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Append the rows that fail validation for ``table`` to the rejects table, and return the valid rows."""
    valid_df, rejected_df = audit.split_rejects(df, table, run.run_time)
    run.index.rejects.append(
        run.entry(table), repeat_rows(rejected_df, "copies").hint("rebalance")
    )
    return valid_df


@contextmanager
def validated_load(
    run: Run, table: str, extract: Extract
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Stage and validate a table's extract, then yield the valid rows and their total ``copies`` per facility."""
    columns = dict.fromkeys(
        [*run.index[table].schema.names, "source_db", "location_uuid", "copies"]
    )
    with run.loading(table) as load, ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(
                staged(
                    df.withColumn("row", monotonically_increasing_id()), COMPACT_CODEC
                )
            )

        staged_df = run.stage_extract(
            table, lambda src: extract(src).select(*columns), stage, load
        )
        loaded_counts = +run.per_facility(load.loaded)
        rejected_counts = +run.per_facility(load.rejected)
        all_rejected = dict.fromkeys(
            rejected_counts.keys() - loaded_counts.keys(), audit.ALL_REJECTED
        )
        run.log_facilities(f"{table}-rejected", table, all_rejected)
        yield quarantine_invalid_rows(run, table, staged_df), loaded_counts


def refresh_facts(run: Run, table: str, extract: Extract) -> None:
    """Replace each site's pickups, visits, viral loads or program states."""
    with validated_load(run, table, extract) as (valid_df, counts):
        # Expand duplicate rows only after the shuffle, in the write tasks.
        repartitioned_df = repartition_by_workload(
            valid_df, "location_uuid", counts, ROWS_PER_FILE, spread_by="row"
        )
        run.index[table].replace(
            repeat_rows(repartitioned_df, "copies"), rebalance=False
        )


def find_superseded_patients(
    run: Run, phones_df: DataFrame, facilities: Collection[str]
) -> DataFrame:
    """Return the ``patient_uuid`` of everyone whose stored phone numbers are superseded by the facilities' load.

    The phone table has no site column, so a site's load replaces the numbers of its patients in
    the index, and of everyone in ``phones_df``, whether or not they are a patient.
    """
    return phones_df.select("patient_uuid").union(
        run.index["patient"].read(facilities).select("uuid")
    )


def refresh_phones(run: Run) -> None:
    """Replace the phone numbers for the people at each site. Other rows are neither shuffled nor rewritten."""
    with validated_load(
        run, PHONE_TABLE, build_extracts([PHONE_TABLE])[PHONE_TABLE]
    ) as (valid_df, counts):
        run.index[PHONE_TABLE].delete_and_insert(
            find_superseded_patients(run, valid_df, counts), valid_df
        )


JOB_INPUTS = {
    "location": (),
    "patient": tuple(CLINICAL_TABLES),
    **{kind.table: ("person", "encounter", "obs") for kind in facts.ALL_KINDS},
    "patient_program": ("person", "patient_program", "patient_state"),
    PHONE_TABLE: ("person", "person_attribute"),
}
"""The clinical tables that each job reads."""

JOBS = tuple(JOB_INPUTS)
"""The index tables that can be refreshed, in dependency order."""


def _sort_by_job_order(tables: Sequence[str]) -> list[str]:
    if unknown := [table for table in tables if table not in JOBS]:
        raise ValueError(
            f"unknown jobs {', '.join(unknown)}; choose from {', '.join(JOBS)}"
        )
    return [table for table in JOBS if table in tables]


def _get_required_sources(tables: Sequence[str]) -> list[str]:
    return sorted(
        {
            *SITE_TABLES,
            *(
                source
                for table in _sort_by_job_order(tables)
                for source in JOB_INPUTS[table]
            ),
        }
    )


def validate_request(src: Sources, tables: Sequence[str]) -> None:
    """Fail on unknown jobs, missing source tables or type mismatches before anything is written."""
    src.validate(_get_required_sources(tables))


def exclude_invalid_sites(run: Run, tables: Sequence[str] = JOBS) -> Run:
    """Log databases with null keys, and return the run without their facilities, which keep their existing rows."""
    violations = run.src.null_keys(_get_required_sources(tables))
    locations = run.src.site_locations
    run.log_failures(
        "keys",
        [audit.with_null_keys(db, table, locations[db]) for db, table in violations],
    )
    return run.without({locations[db] for db, _ in violations})


def load_facilities(
    run: Run, tables: Collection[str], at_once: int = MAX_CONCURRENT_JOBS
) -> None:
    """Concurrently run the jobs in ``tables`` that are still pending in the draft, except the phone job."""
    pending = set(tables) - run.loads.keys()
    with staging(run.src.spark, COMPACT_CODEC) as stage:
        jobs = {"location": refresh_locations, "patient": refresh_patients}
        for table, extract in build_extracts(pending & set(FACT_TABLES), stage).items():
            jobs[table] = partial(refresh_facts, table=table, extract=extract)
        jobs_to_run = [
            Run.log_missing_sites,
            *(job for table, job in jobs.items() if table in pending),
        ]
        map_concurrently(run.src.spark, lambda job: job(run), jobs_to_run, at_once)


def refresh(
    run: Run,
    tables: Sequence[str] = JOBS,
    at_once: int = MAX_CONCURRENT_JOBS,
    review: ReviewHook | None = None,
) -> Run:
    """Refresh the ``tables`` still pending in this run, publish them as one version, and return the completed run.

    Phones load last: the patient table maps patients to sites, and ``review`` decides which sites are loaded.
    """
    tables = _sort_by_job_order(tables)
    pending = [table for table in tables if not run.has_finished(table)]
    log.info(
        "refreshing %s for %d sites",
        ", ".join(pending) or "nothing",
        len(run.src.site_locations),
    )
    run = run.drafting((tables, review))
    load_facilities(run, pending, at_once)
    run = review(run) if review else run
    if PHONE_TABLE in pending and PHONE_TABLE not in run.loads:
        refresh_phones(run)
    run.publish()
    return run
