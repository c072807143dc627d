"""The central patient index: versioned data tables, partitioned by facility, and their audit trail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from carefold.operators.pruning import pruned_semi_join
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import materialize, scratch_path
from carefold.sinks.schemas import (
    CHANGE_WATERMARKS,
    DATA_TABLES,
    ERASURES,
    ERROR_LOG,
    INDEX_TABLES,
    PERSON_COLUMNS,
    REJECTS_WITH_PAYLOAD,
    REJECTS,
    SITE_STATES,
    STAGING_TABLES,
    TRANSFER_LOG,
    WORKLOAD_LOG,
    index_schema,
)
from carefold.sinks.tables import (
    Journal,
    PartitionedTable,
    StagingTable,
    conform_to_schema,
)
from carefold.sinks.versioned import VersionedTable
from carefold.sinks.versions import Store
from carefold.sources.landed import Sources

_UNVERSIONED_GLOB = (
    "{" + ",".join(INDEX_TABLES) + "}/{location_uuid=*,part=*,load=rows-unversioned}"
)


def legacy_index_rows(legacy_df: DataFrame, table: str) -> DataFrame:
    """Extract one table from a legacy index's multi-table export, filling missing columns with nulls."""
    schema = index_schema(table)
    missing_cols = {
        name: lit(None) for name in schema.names if name not in legacy_df.columns
    }
    return conform_to_schema(
        legacy_df.filter(col("table_name") == table).withColumns(missing_cols), schema
    )


def _patient_uuid_column(df: DataFrame) -> Column:
    """Return ``uuid`` for patient rows, including rejected ones, and ``patient_uuid`` for all other rows."""
    if "patient_uuid" not in df.columns:
        return col("uuid")
    is_multi_table = {"table_name", "uuid"} <= set(df.columns)
    return (
        expr("if(table_name = 'patient', uuid, patient_uuid)")
        if is_multi_table
        else col("patient_uuid")
    )


def index_table(store: Store, table: str) -> VersionedTable:
    """Return an index table, partitioned by facility and clustered by person where those columns exist."""
    schema = index_schema(table)
    partition_col = "location_uuid" if "location_uuid" in schema.types else None
    return VersionedTable(
        store.root / table,
        store.state,
        schema,
        partition_col,
        PERSON_COLUMNS.get(table),
    )


class Index(Store):
    """The index stored under ``root``, or a temporary index in scratch storage if ``root`` is omitted.

    For consistent reads across tables, use a single :meth:`at` snapshot. The logs are not
    versioned, so they also include loads that were rolled back.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(Folder(spark, root or scratch_path(spark, "index")))
        if not self.history.numbers() and self.root.holds(_UNVERSIONED_GLOB):
            raise ValueError(
                f"{self.root.path} is an index without versions; run the upgrade command first"
            )
        self.transfer_log = Journal(self.root / "data_transfer_logs", TRANSFER_LOG)
        self.error_log = Journal(self.root / "error_logs", ERROR_LOG)
        self.workload_log = Journal(self.root / "workload_logs", WORKLOAD_LOG)
        self.rejects = Journal(self.root / "rejects", REJECTS)
        self.erasures = Journal(self.root / "erasures", ERASURES)

    def __getitem__(self, table: str) -> VersionedTable:
        return index_table(self, table)

    @property
    def change_marks(self) -> VersionedTable:
        """Watermarks that track how far each database's changes have been merged."""
        return VersionedTable(
            self.root / "change_marks", self.state, CHANGE_WATERMARKS, "location_uuid"
        )

    @property
    def site_states(self) -> VersionedTable:
        """The state of each site's sources when a refresh of changed sites last loaded them."""
        return VersionedTable(self.root / "site_states", self.state, SITE_STATES)

    def rows_of_people(
        self, request_df: DataFrame, tables: Sequence[str] = DATA_TABLES
    ) -> dict[str, DataFrame]:
        """Look up the requested ``patient_uuid`` values in each table, across all facilities of one snapshot.

        Files are sorted by person and have Bloom filters, so a small lookup reads few row groups.
        Duplicate UUIDs in ``request_df`` do not produce duplicate rows.
        """
        index = self.pinned()
        uuids_df = materialize(
            request_df.selectExpr("CAST(patient_uuid AS string)").dropna().distinct()
        )
        return {
            table: pruned_semi_join(
                index[table].read(), uuids_df.toDF(PERSON_COLUMNS[table])
            )
            for table in tables
        }

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a staging table and read it back."""
        return StagingTable(self.root / name).overwrite(df)

    def refused(self, table: str) -> Journal:
        """Return the journal of full rows rejected by a data table's own validation rules."""
        return Journal(
            self.root / f"refused_{table}",
            REJECTS_WITH_PAYLOAD.plus(**index_schema(table).types),
        )

    def tables_of_people(self) -> list[PartitionedTable]:
        """List every existing table with patient-level data: all loads of the data tables, staging and rejects."""
        data_loads = [load for table in DATA_TABLES for load in self[table].loads()]
        staging_tables = [StagingTable(self.root / name) for name in STAGING_TABLES]
        reject_tables = [
            journal.as_table()
            for journal in (self.rejects, *map(self.refused, DATA_TABLES))
        ]
        return [
            table
            for table in (*data_loads, *staging_tables, *reject_tables)
            if table.folder.exists()
        ]

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of erased patients. Every load applies this filter."""
        return (
            self._join_erased(df, "left_anti") if self.erasures.folder.exists() else df
        )

    def only_erased(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`without_erased` filters out."""
        return self._join_erased(df, "left_semi")

    def _join_erased(self, df: DataFrame, how: str) -> DataFrame:
        erased_df = self.erasures.read().toDF("erased_uuid")
        return df.join(erased_df, _patient_uuid_column(df) == col("erased_uuid"), how)

    def inherit(self, legacy_df: DataFrame, tables: Sequence[str]) -> None:
        """Bootstrap any of ``tables`` that do not exist yet from a legacy index export, in a single version."""
        with self.change("inherit") as index:

            def bootstrap_table(table: str) -> None:
                index[table].replace(
                    self.without_erased(legacy_index_rows(legacy_df, table))
                )

            map_concurrently(
                self.spark,
                bootstrap_table,
                [table for table in tables if not index[table].exists()],
            )


def read_index_tables(
    src: Sources, index_dir: str | None, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables from one snapshot of the index at ``index_dir``, or from the legacy index if it is ``None``."""
    if index_dir is None:
        return {table: legacy_index_rows(src["old_index"], table) for table in tables}
    index = Index(src.spark, index_dir).at()
    return {table: index[table].read() for table in tables}
