"""Incremental refresh that reloads only facilities with changed sources, with the same result as a full refresh.

Digests of each site's source tables are committed together with the rows derived from them, so
the next run needs neither the previous sources nor a change feed. A load that fails or is
withheld records no state and is retried on the next run.
"""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from carefold.jobs import refresh
from carefold.jobs.run import Run
from carefold.operators.rows import create_literal_df, union_by_name
from carefold.plans.people import phone_attributes
from carefold.runtime.scratch import staged
from carefold.sinks import audit
from carefold.sinks.index import Index
from carefold.sinks.schemas import FACILITY_TABLES, SITE_STATES
from carefold.sinks.versions import fingerprint
from carefold.sources.profiles import source_digests
from carefold.sources.schemas import LANDED_TABLES


class SiteState(NamedTuple):
    """A site's state at load time: source ``digests``, landing directory, and facility and phone fingerprints."""

    source_db: str
    location_uuid: str
    cut_off: date
    digests: Mapping[str, str]
    landed_as: str | None
    stored_as: str
    phones_as: str = ""


def _facility_fingerprint(index: Index, facility: str) -> str:
    return fingerprint([index[table].contents([facility]) for table in FACILITY_TABLES])


def _phones_fingerprint(run: Run, index: Index) -> str:
    return fingerprint(
        (index[refresh.PHONE_TABLE].contents(), sorted(run.src.site_locations))
    )


class SourceChanges:
    """Changes in a run's sources since the index was last loaded.

    ``tables`` maps each site to its changed source tables. ``stale`` facilities need every job rerun,
    while ``outdated`` ones only need their patients reloaded at the new cut-off. ``is_due`` is true in
    either case, and also if the shared phone table is out of sync because another job modified it or
    a site was removed.
    """

    def __init__(self, run: Run) -> None:
        self._run, self._index = run, run.index.at()
        self.recorded = {
            row.source_db: SiteState(*row)
            for row in self._index.site_states.read().collect()
        }
        self.digests = self._present_digests()
        self.tables = {
            name: self._changed_tables(name) for name in sorted(run.src.site_locations)
        }
        self.stale = set(filter(self._is_stale, run.facilities))
        cut_off_changed = {
            state.location_uuid
            for state in self.recorded.values()
            if state.cut_off != run.cut_off
        }
        self.outdated = cut_off_changed.intersection(run.facilities) - self.stale
        self.unchanged = set(run.facilities) - self.stale - self.outdated
        phone_fingerprints = {
            state.phones_as
            for state in self.recorded.values()
            if state.location_uuid in self.unchanged
        }
        self.is_due = bool(
            self.stale
            or self.outdated
            or phone_fingerprints - {_phones_fingerprint(run, self._index)}
        )

    def _present_digests(self) -> dict[str, Mapping[str, str]]:
        """Return current source digests, reusing recorded ones to avoid scanning databases that were not re-landed."""
        src = self._run.src
        cached = {
            name: state.digests
            for name, state in self.recorded.items()
            if state.landed_as is not None and state.landed_as == src.landing_of(name)
        }
        return cached | source_digests(
            src, sorted(src.site_locations.keys() - cached.keys()), list(LANDED_TABLES)
        )

    def _changed_tables(self, database: str) -> list[str]:
        current = self.digests.get(database, {})
        previous = getattr(self.recorded.get(database), "digests", {})
        return sorted(
            table
            for table in LANDED_TABLES
            if current.get(table) != previous.get(table)
        )

    def _is_stale(self, facility: str) -> bool:
        """Check whether a facility needs a full reload.

        It does if one of its databases has changed, is unreadable, or was added or removed,
        or if another job has modified its rows.
        """
        databases = self._run.databases_at([facility])
        recorded = {
            name: state.stored_as
            for name, state in self.recorded.items()
            if state.location_uuid == facility
        }
        is_in_sync = recorded == dict.fromkeys(
            databases, _facility_fingerprint(self._index, facility)
        )
        return not is_in_sync or any(
            self.tables[name] or name not in self.digests for name in databases
        )

    def record(self, run: Run) -> None:
        """Write the state of successfully reloaded facilities to the run's draft."""
        failed = {
            run.src.site_locations[name]
            for load in run.loads.values()
            for name in load.failed
        }
        loaded = (self.stale | self.outdated) - run.withheld - failed
        states = {
            name: state
            for name, state in self.recorded.items()
            if state.location_uuid not in loaded
        }
        for facility in loaded:
            for name in run.databases_at([facility]):
                storage_ids = (
                    run.src.landing_of(name) if name in self.digests else None
                ), _facility_fingerprint(run.index, facility)
                states[name] = SiteState(
                    name,
                    facility,
                    run.cut_off,
                    self.digests.get(name, {}),
                    *storage_ids
                )
        for name in run.databases_at(loaded | self.unchanged):
            states[name] = states[name]._replace(
                phones_as=_phones_fingerprint(run, run.index)
            )
        if states != self.recorded:
            run.index.site_states.replace(
                create_literal_df(run.src.spark, states.values(), SITE_STATES.ddl)
            )


def _reconcile_phones(run: Run, unchanged: Collection[str]) -> None:
    """Load phone numbers from changed facilities, preserving the same people's numbers from ``unchanged`` ones.

    A person's numbers may come from several sites, and the table does not track the source site. It is
    therefore diffed against the data from all sites, and only people whose rows differ are rewritten.
    """
    table = refresh.PHONE_TABLE
    reload_run = run.without(unchanged)
    with refresh.validated_load(
        reload_run, table, refresh.build_extracts([table])[table]
    ) as (new_df, _):
        unchanged_df = run.index.without_erased(
            phone_attributes(run.src.only(run.databases_at(unchanged)))
        )
        columns = [*run.index[table].schema.names, "location_uuid"]
        with staged(
            union_by_name(
                [new_df, unchanged_df.filter(audit.reject_reason(table).isNull())]
            ).select(columns)
        ) as phones_df:
            source_facilities = run.index["patient"].partitions_of(phones_df)
            run.index[table].synchronize(
                refresh.find_superseded_patients(run, phones_df, source_facilities),
                phones_df,
            )


def refresh_changed(
    run: Run, changes: SourceChanges, review: refresh.ReviewHook | None = None
) -> Run:
    """Reload the facilities with ``changes`` as one version, log the others as unchanged, and return the run."""
    sorted_digests = sorted(
        (name, sorted(digests.items())) for name, digests in changes.digests.items()
    )
    draft_run = run.drafting((sorted_digests, review))
    if changes.outdated:
        refresh.load_facilities(draft_run.without(changes.unchanged), ["patient"])
    if changes.stale:
        refresh.load_facilities(
            draft_run.without(changes.unchanged | changes.outdated), refresh.JOBS
        )
    if changes.is_due:
        draft_run = review(draft_run) if review else draft_run
        if refresh.PHONE_TABLE not in draft_run.loads:
            _reconcile_phones(draft_run, changes.unchanged)
        changes.record(draft_run)
    run.log_missing_sites()
    # A retry of a published run sees every facility as unchanged; logging that would misreport the original run.
    if not draft_run.draft.is_published:
        skipped = sorted(changes.unchanged)
        audit_df = audit.facility_rows(
            run.src.spark,
            run.run_time,
            audit.CHECKING_CHANGES,
            audit.UNCHANGED,
            skipped,
        )
        run.index.transfer_log.append(run.entry(audit.UNCHANGED), audit_df)
    draft_run.publish()
    return draft_run


def refresh_and_report(run: Run) -> DataFrame:
    """Run :func:`refresh_changed` and return each site's changed tables, reload status and facility row count."""
    changes = SourceChanges(run)
    withheld = refresh_changed(run, changes).withheld
    index = run.index.at()
    site_rows = [
        (
            name,
            facility,
            changes.tables[name],
            facility not in changes.unchanged | withheld,
        )
        for name, facility in run.src.site_locations.items()
    ]
    ddl = "source_db string, location_uuid string, changed_tables array<string>, reloaded boolean"
    stored_df = union_by_name(
        index[table].read().select("location_uuid") for table in FACILITY_TABLES
    )
    return (
        create_literal_df(run.src.spark, site_rows, ddl)
        .join(stored_df.groupBy("location_uuid").count(), "location_uuid", "left")
        .select(
            "source_db",
            "changed_tables",
            "reloaded",
            zeroifnull("count").alias("stored_rows"),
        )
    )
