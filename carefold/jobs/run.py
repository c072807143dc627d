"""Shared context for the jobs of a refresh: sources, index, timestamps, sites and audit logging."""

import logging
import time
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from carefold.functions.dates import to_local_timestamp
from carefold.operators.totals import write_with_totals
from carefold.runtime.concurrency import map_concurrently, run_skipping_failures
from carefold.runtime.scratch import Stage
from carefold.sinks import audit
from carefold.sinks.index import Index
from carefold.sinks.tables import Journal
from carefold.sinks.versions import Draft, fingerprint
from carefold.sources.landed import Sources

log = logging.getLogger(__name__)


def log_progress(table: str) -> None:
    """Log that a table's new rows have been written."""
    log.info("wrote %s", table)


@dataclass
class TableLoadResult:
    """A job's ``loaded`` and ``rejected`` row counts per database, and the databases that ``failed``."""

    loaded: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)
    failed: list[str] = field(default_factory=list)
    seconds: float = 0.0


@dataclass(frozen=True)
class Run:
    """Context for a single refresh. Restarting with the same ``run_time`` and sites resumes the run.

    Jobs write to a run returned by :meth:`drafting`. ``on_written`` is called with the table name after
    its rows are written and before its job is marked finished. ``withheld`` facilities are not loaded.
    """

    src: Sources
    index: Index
    run_time: datetime
    cut_off: date
    on_written: Callable[[str], None] = log_progress
    withheld: frozenset[str] = frozenset()

    @property
    def facilities(self) -> list[str]:
        """The facilities that this run loads."""
        return sorted(set(self.src.site_locations.values()) - self.withheld)

    def without(self, facilities: Iterable[str]) -> "Run":
        """Return a copy of this run with ``facilities`` added to the withheld set."""
        return replace(self, withheld=self.withheld.union(facilities))

    def databases_at(self, facilities: Collection[str]) -> list[str]:
        """Return the site databases whose home facility is in ``facilities``."""
        return sorted(
            database
            for database, location in self.src.site_locations.items()
            if location in facilities
        )

    def per_facility(self, counts: Mapping[str, int]) -> Counter[str]:
        """Sum per-site counts by facility."""
        totals = Counter()
        for database, count in counts.items():
            totals[self.src.site_locations[database]] += count
        return totals

    def entry(self, *step: str) -> str:
        """Return the log entry name for a step of this run. The name depends on the selected sites."""
        site_hash = (
            []
            if self.src.databases is None
            else [f"{zlib.crc32(repr(self.src.databases).encode()):08x}"]
        )
        return audit.entry_name(self.run_time, *site_hash, *step)

    def rows_in(self, journal: Journal) -> DataFrame:
        """Return the rows that this run appended to one of the index's logs."""
        return journal.read().filter(
            col("process_date") == to_local_timestamp(self.run_time)
        )

    def has_finished(self, table: str) -> bool:
        """Return whether this run has already published and audited a table."""
        return self.index.transfer_log.has(self.entry(table, audit.FINISHED))

    def log_transfer(
        self,
        table: str,
        status: str,
        counts: Mapping[str, int],
        seconds: float | None = None,
    ) -> None:
        """Append a row per location to the transfer log."""
        transfer_df = audit.transfer_rows(
            self.src.spark, self.run_time, table, status, counts, seconds
        )
        self.index.transfer_log.append(self.entry(table, status), transfer_df)

    def drafting(self, work: object) -> "Run":
        """Return a copy that writes to an index draft, resuming any draft with the same ``work`` and landing version."""
        landing_version = self.src.landed and self.src.landed.state.number
        draft_name = self.entry(
            "refresh",
            fingerprint((work, landing_version, self.cut_off, sorted(self.withheld))),
        )
        return replace(self, index=self.index.drafting(draft_name, resumable=True))

    @property
    def draft(self) -> Draft:
        """The unpublished index version that this run writes to."""
        if not isinstance(self.index.state, Draft):
            raise RuntimeError("jobs need a run that is drafting")
        return self.index.state

    @property
    def loads(self) -> dict[str, TableLoadResult]:
        """The results of the draft's finished jobs, keyed by table."""
        return {
            table: TableLoadResult(**metadata)
            for table, metadata in dict(self.draft.finished).items()
        }

    @contextmanager
    def loading(self, table: str) -> Iterator[TableLoadResult]:
        """Time a job and yield a result for it to populate. On success, save the table and result to the draft."""
        draft = self.draft
        result = TableLoadResult()
        start_time = time.monotonic()
        yield result
        self.on_written(table)
        draft.finish(
            table,
            [table],
            asdict(replace(result, seconds=time.monotonic() - start_time)),
        )

    def withdraw(self, facilities: Collection[str]) -> "Run":
        """Roll back the facilities' draft loads and rejected rows, and return the run :meth:`without` them."""
        run = self.without(facilities)
        if facilities:
            self.draft.withdraw(facilities)
            is_retained = ~col("location_uuid").isin(list(facilities))
            self.index.rejects.as_table().rewrite(
                lambda df: df.filter(is_retained), list(map(self.entry, self.loads))
            )
            if "patient" in self.loads:
                run.log_transfer(
                    "patient",
                    audit.INITIATED,
                    dict.fromkeys(run._covered(self.loads["patient"]), 0),
                )
        return run

    def _covered(self, result: TableLoadResult) -> dict[str, int]:
        return {
            facility: n
            for facility, n in self.per_facility(result.loaded).items()
            if facility not in self.withheld
        }

    def publish(self) -> None:
        """Publish all draft tables atomically, and only then log them as finished."""

        def log_finished(table: str) -> None:
            result = self.loads[table]
            self.log_transfer(
                table, audit.FINISHED, +Counter(self._covered(result)), result.seconds
            )

        self.draft.publish()
        map_concurrently(self.src.spark, log_finished, self.loads)

    def log_failures(self, step: str, failures: Sequence[audit.Failure]) -> None:
        """Append a row per failed database to the error log."""
        for failure in failures:
            log.warning(
                "skipping %s: %s (%s)",
                failure.source_db,
                failure.error_message,
                failure.process_type,
            )
        if failures:
            errors_df = audit.error_rows(self.src.spark, self.run_time, failures)
            self.index.error_log.append(self.entry(step), errors_df)

    def log_facilities(self, step: str, table: str, reasons: Mapping[str, str]) -> None:
        """Log why facilities were skipped for a table, with one failure for each of their databases."""
        failures = [
            audit.Failure(database, audit.PROCESS_TYPES[table], reason, table, location)
            for location, reason in reasons.items()
            for database in self.databases_at([location])
        ]
        self.log_failures(step, failures)

    def log_missing_sites(self) -> None:
        """Log, once per run, the listed or requested databases that do not resolve to a site."""
        if not self.index.error_log.has(self.entry("sites")):
            self.log_failures("sites", find_missing_sites(self.src))

    def log_empty_sites(self, non_empty_sites: Iterable[str]) -> None:
        """Log a no-patients failure for every site not in ``non_empty_sites``."""
        locations = self.src.site_locations
        empty_sites = sorted(locations.keys() - set(non_empty_sites))
        self.log_failures(
            "empty",
            [audit.no_patients_failure(site, locations[site]) for site in empty_sites],
        )

    def stage_extract(
        self,
        table: str,
        extract: Callable[[Sources], DataFrame],
        stage: Stage,
        result: TableLoadResult,
    ) -> DataFrame:
        """Stage an extract of all sites in one job, skipping and logging any sites that make it fail.

        Per-site row counts are collected during the write and stored in ``result``. Rows are weighted
        by the ``copies`` column, if present. Rows of erased people are neither staged nor counted.
        """
        databases = self.databases_at(self.facilities)

        def extract_facilities(facilities: Sequence[str]) -> DataFrame:
            selected_dbs = self.databases_at(facilities)
            src = (
                self.src
                if len(selected_dbs) == len(self.src.site_locations)
                else self.src.only(selected_dbs)
            )
            return self.index.without_erased(extract(src))

        def write(facilities: Sequence[str]) -> tuple[DataFrame, list[dict[str, int]]]:
            df = extract_facilities(facilities)
            is_valid = audit.reject_reason(table).isNull()
            copies = col("copies") if "copies" in df.columns else lit(1)
            count_cols = when(is_valid, copies), when(~is_valid, copies)
            return write_with_totals(df, stage, "source_db", databases, *count_cols)

        written, failures = run_skipping_failures(
            self.src.spark,
            write,
            lambda f: extract_facilities([f]),
            self.facilities,
            all_may_fail=bool(self.withheld),
        )
        staged_df, (result.loaded, result.rejected) = written
        result.failed = self.databases_at(failures)
        self.log_facilities(table, table, failures)
        return staged_df


def find_missing_sites(src: Sources) -> list[audit.Failure]:
    """Return a failure, with its reason, for each listed or requested database that does not resolve to a site."""
    delivered_df = (
        src["site_metadata"].selectExpr("source_db", "TRUE AS delivered").distinct()
    )
    listed_dbs = dict(
        src["site_db"]
        .join(delivered_df, "source_db", "left")
        .select("source_db", "delivered")
        .collect()
    )
    failures = []
    for database in sorted(
        set(src.databases or listed_dbs) - src.site_locations.keys()
    ):
        if database not in listed_dbs:
            failures.append(
                audit.unreachable_failure(
                    database, "The database is not among the landed ones"
                )
            )
        elif not listed_dbs[database]:
            failures.append(
                audit.unreachable_failure(
                    database, "The database has delivered nothing"
                )
            )
        else:
            failures.append(audit.unresolved_location_failure(database))
    return failures
