"""Landed source tables: the union of all clinics' rows, tagged with ``source_db``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property, partial, reduce
from operator import or_
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, isnull, lit

from carefold.keys import LOCATION_KEY, PATIENT_KEY
from carefold.operators.skew import (
    below_broadcast_threshold,
    broadcast_if_local,
    find_hot_keys,
    local_if_small,
    salted_join,
)
from carefold.runtime.concurrency import (
    SPARK_ERRORS,
    map_concurrently,
    run_skipping_failures,
)
from carefold.runtime.folders import Folder
from carefold.sinks.versioned import VersionedTable
from carefold.sinks.versions import Store, fingerprint
from carefold.sources.schemas import LANDED_TABLES, SOURCE_TABLES
from carefold.sources.sites import default_locations

CATALOG = "catalog:"
"""Prefix that marks a source as a Spark catalog database instead of a folder."""

log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """A source table is missing or does not match its declared schema."""


def table_path(root: str, table: str) -> str:
    """Return a source table's path: a Parquet file, or a folder that may be partitioned by database."""
    return f"{root}/{table}.parquet"


class LandedTables(Store):
    """The store of source tables written by the landing job, partitioned by database."""

    def __getitem__(self, table: str) -> VersionedTable:
        if table not in LANDED_TABLES:
            raise ValueError(
                f"unknown source table {table!r}; choose from {', '.join(LANDED_TABLES)}"
            )
        return VersionedTable(
            self.root / table, self.state, LANDED_TABLES[table], "source_db"
        )


class Sources:
    """The source tables in one folder or ``CATALOG`` database, optionally filtered to specific clinics.

    A folder holds either plain Parquet tables or :class:`LandedTables`. Landed tables are all
    pinned to the latest version at construction time.
    """

    def __init__(
        self, spark: SparkSession, root: str, databases: Iterable[str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.databases = None if databases is None else sorted(set(databases))
        self.landed = (
            None if root.startswith(CATALOG) else LandedTables(Folder(spark, root)).at()
        )
        self._scans: dict[str, DataFrame] = {}
        self._given: dict[str, DataFrame] = {}
        # Concurrent jobs share one file listing per table and one hot key detection pass.
        self._once = RLock()

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table with its declared schema. The file listing is cached, so all reads are consistent."""
        with self._once:
            if table not in self._scans:
                self._scans[table] = self._open(
                    self.spark.read.schema(SOURCE_TABLES[table].ddl), table
                )
        rows = self._given.get(table, self._scans[table])
        if self.databases is None or "source_db" not in SOURCE_TABLES[table].types:
            return rows
        return rows.filter(col("source_db").isin(self.databases))

    def _open(self, reader: DataFrameReader, table: str) -> DataFrame:
        if self.landed is None:
            return self.spark.table(f"{self.root.removeprefix(CATALOG)}.{table}")
        if table in self.landed.state.tables:
            return self.landed[table].read()
        return reader.parquet(table_path(self.root, table))

    def only(self, databases: Iterable[str] | None) -> Sources:
        """Return a copy filtered to the given databases; other databases' partitions are pruned."""
        filtered = Sources(self.spark, self.root, databases)
        filtered.landed, filtered._scans, filtered._given = (
            self.landed,
            self._scans,
            self._given,
        )
        return filtered

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy with some tables overridden by the given DataFrames, for example after cleaning."""
        overridden = self.only(self.databases)
        overridden._given = {**self._given, **tables}
        return overridden

    def landing_of(self, database: str) -> str | None:
        """Return a fingerprint that changes each time the database is landed, or None unless all tables come from landing."""
        if (
            self.landed is None
            or self._given
            or LANDED_TABLES.keys() - self.landed.state.tables.keys()
        ):
            return None
        return fingerprint(
            [self.landed[table].contents([database]) for table in LANDED_TABLES]
        )

    def facilities_of(self, databases: Iterable[str]) -> Sources:
        """Return a copy filtered to the given databases and any that share a facility with them.

        The index cannot distinguish databases of the same facility, so they are refreshed together.
        """
        requested = set(databases)
        locations = self.site_locations
        facilities = {locations[name] for name in requested & locations.keys()}
        return self.only(
            requested | {name for name in locations if locations[name] in facilities}
        )

    def metadata(self, kind: str) -> DataFrame:
        """Return each database's ``location``, ``form`` or ``concept_name`` entries."""
        return self["site_metadata"].filter(col("kind") == kind)

    @property
    def homes(self) -> DataFrame:
        """Each site's default location, with its name and description."""
        return default_locations(self["site_db"], self["site_metadata"])

    @cached_property
    def sites(self) -> DataFrame:
        """``source_db``, ``location_id`` and ``location_uuid`` of each database with a default location."""
        return local_if_small(
            self.homes.select("source_db", "location_id", "location_uuid")
        )

    @cached_property
    def site_locations(self) -> dict[str, str]:
        """The ``location_uuid`` of each site; at most one entry per row of the site list."""
        return dict(self.sites.select("source_db", "location_uuid").collect())

    def at_home(self, rows: DataFrame) -> DataFrame:
        """Filter to rows recorded at their database's default location."""
        return rows.join(broadcast_if_local(self.sites), LOCATION_KEY, "left_semi")

    def tag_site(self, rows: DataFrame) -> DataFrame:
        """Add the site's ``location_uuid``, dropping rows from databases that are not sites."""
        return rows.join(
            broadcast_if_local(self.sites).drop("location_id"), "source_db"
        )

    @cached_property
    def _busy_patients(self) -> DataFrame:
        return find_hot_keys(self["encounter"], PATIENT_KEY)

    def join_by_patient(
        self, rows: DataFrame, patient_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join encounters, or rows derived from them, to a table with few rows per patient.

        Upstream interfaces assign unmatched records to placeholder patients, which heavily skews
        the encounters. These hot keys are salted by ``spread_by``, unless one side is small
        enough to broadcast, which avoids the shuffle.
        """
        if below_broadcast_threshold(self["encounter"]) or below_broadcast_threshold(
            patient_df
        ):
            return rows.join(patient_df, PATIENT_KEY, how)
        with self._once:
            hot_keys = self._busy_patients
        return salted_join(rows, patient_df, PATIENT_KEY, hot_keys, spread_by, how)

    def validate(self, tables: Sequence[str]) -> None:
        """Raise :class:`SchemaError` for missing tables, missing columns or type mismatches. No rows are read."""
        errors_by_table = map_concurrently(self.spark, self._problems, tables)
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def with_null_keys(self, table: str, *databases: str) -> DataFrame:
        """Return the given databases that have nulls in a required column of ``table``.

        Parquet null count statistics let the scan skip valid files. ``source_db`` is not checked: a row
        without one belongs to no site, and checking it would prevent predicate pushdown.
        """
        has_null_key = reduce(
            or_,
            map(isnull, SOURCE_TABLES[table].without("source_db").required),
            lit(False),
        )
        return (
            self[table]
            .filter(has_null_key & col("source_db").isin(*databases))
            .select("source_db")
            .distinct()
        )

    def null_keys(self, tables: Sequence[str]) -> list[tuple[str, str]]:
        """Return the (site, table) pairs flagged by :meth:`with_null_keys`. Unreadable databases are left to the jobs."""

        def find_violations(table: str) -> list[tuple[str, str]]:
            query_null_keys = partial(self.with_null_keys, table)
            sites = sorted(self.site_locations)
            invalid_sites, _ = run_skipping_failures(
                self.spark,
                lambda names: query_null_keys(*names).collect(),
                query_null_keys,
                sites,
            )
            return [(name, table) for (name,) in invalid_sites]

        return sorted(
            violation
            for violations in map_concurrently(self.spark, find_violations, tables)
            for violation in violations
        )

    def _problems(self, table: str) -> list[str]:
        try:
            return _schema_violations(self._open(self.spark.read, table), table)
        except AnalysisException:
            return [f"{table} is missing"]
        except SPARK_ERRORS:
            log.warning(
                "%s has an unreadable file; the jobs will leave its database out", table
            )
            return []


def _schema_violations(source_df: DataFrame, table: str) -> list[str]:
    schema = SOURCE_TABLES[table]
    actual_types = dict(source_df.dtypes)
    if "source_db" in actual_types:
        # Partition type inference would treat all-digit database names as numbers.
        actual_types["source_db"] = "string"
    return [
        f"{table}.{name} must be {expected_type}, but is {actual_types.get(name, 'missing')}"
        for name, expected_type in schema.types.items()
        if not schema.accepts(name, actual_types.get(name))
    ]
