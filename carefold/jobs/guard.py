"""Row count checks that prevent a truncated backup from overwriting a complete one."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from carefold.jobs.refresh import refresh
from carefold.jobs.run import Run
from carefold.operators.rows import create_literal_df
from carefold.runtime.concurrency import map_concurrently
from carefold.sinks import audit
from carefold.sinks.index import Index
from carefold.sinks.schemas import FACILITY_TABLES

MIN_ROW_RATIO = 0.9

_REPORT_SCHEMA = (
    "location_uuid string, table_name string, stored_rows bigint, new_rows bigint, rejected_rows bigint,"
    " shrunk boolean, held boolean, final_rows bigint"
)


class _RowCountCheck(NamedTuple):
    location: str
    table: str
    stored: int
    new: int
    rejected: int
    shrunk: bool


def _count_stored_rows(
    index: Index, tables: Sequence[str]
) -> dict[str, dict[str, int]]:
    def count_by_facility(table: str) -> dict[str, int]:
        return dict(index[table].read().groupBy("location_uuid").count().collect())

    return dict(
        zip(
            tables,
            map_concurrently(index.spark, count_by_facility, tables),
            strict=True,
        )
    )


@dataclass
class ShrinkGuard:
    """Review hook that withholds any facility that loads less than ``least_share`` of its stored rows in any table.

    Draft loads are checked against the row counts recorded at write time, so no extract is computed
    twice. Withheld facilities are logged. Facilities listed in ``regardless`` are never withheld.
    """

    least_share: float = MIN_ROW_RATIO
    regardless: Sequence[str] = ()
    sizes: list[_RowCountCheck] = field(default_factory=list, init=False, repr=False)

    def __call__(self, run: Run) -> Run:
        tables = [table for table in FACILITY_TABLES if table in run.loads]
        self.sizes = []
        for table, stored_counts in _count_stored_rows(
            run.index.at(run.draft.base.number), tables
        ).items():
            rejected_counts = run.per_facility(run.loads[table].rejected)
            for location, new_count in run.per_facility(
                run.loads[table].loaded
            ).items():
                old_count = stored_counts.get(location, 0)
                shrunk = new_count < Fraction(str(self.least_share)) * old_count
                self.sizes.append(
                    _RowCountCheck(
                        location,
                        table,
                        old_count,
                        new_count,
                        rejected_counts[location],
                        shrunk,
                    )
                )
        withheld = sorted(
            {check.location for check in self.sizes if check.shrunk}
            - set(self.regardless)
        )
        run.log_failures(
            "held", [self._failure(run, location) for location in withheld]
        )
        return run.withdraw(withheld)

    def _failure(self, run: Run, location: str) -> audit.Failure:
        failed = [
            check for check in self.sizes if check.shrunk and check.location == location
        ]
        message = "; ".join(
            f"{check.table} would shrink from {check.stored} to {check.new} rows"
            for check in failed
        )
        return audit.Failure(
            run.databases_at([location])[0],
            audit.CHECKING_SIZES,
            message,
            failed[0].table,
            location,
        )


def refresh_unless_shrunk(
    run: Run, min_row_ratio: float, exempt_facilities: Sequence[str] = ()
) -> DataFrame:
    """Refresh the whole index with a :class:`ShrinkGuard`, and return its row counts and check results per table."""
    guard = ShrinkGuard(min_row_ratio, exempt_facilities)
    withheld = refresh(run, review=guard).withheld
    final_counts = _count_stored_rows(run.index.at(), FACILITY_TABLES)
    report = [
        (
            *check,
            check.location in withheld,
            final_counts[check.table].get(check.location, 0),
        )
        for check in guard.sizes
    ]
    return create_literal_df(run.src.spark, report, _REPORT_SCHEMA)
