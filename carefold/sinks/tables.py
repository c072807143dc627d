"""Parquet tables with two idempotent write modes: partition overwrite and named append.

Both use a plain Hive-style directory layout that any Parquet reader supports, and both assume
a single writer at a time.
"""

import math
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    substr,
    unhex,
    when,
)

from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder, TempFolder
from carefold.runtime.scratch import COMPACT_CODEC, write_and_read
from carefold.sources.schemas import Schema

Partitions = Collection[str | None]

DEFAULT_PARTITION_COLUMN = "part"
"""Column name and value of the single partition used by tables with no partition column."""

ROW_GROUP_ROWS = 1 << 17
"""Maximum rows per row group, which bounds the rows scanned per match in a clustered table."""

PAGE_ROWS = 1 << 12
"""Maximum rows per page, the smallest part of a row group that a selective lookup can read."""

UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
"""Lets a task keep one file open per partition. Only tasks that exceed the limit sort their rows, which may spill."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HEX_PREFIX = "__"
_EMPTIED_MARKER = "_emptied"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from ``rows`` by name and cast them to the declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in schema.types.items()
        )
    )


def to_folder_name(value: Column) -> Column:
    """Encode a string as a partition value that round-trips through :func:`from_folder_name`.

    Spark writes empty strings to the null partition, and some file systems do not preserve
    accents, so these rare values are hex-encoded.
    """
    is_unsafe = (
        (value == "")
        | (length(value) != octet_length(value))
        | value.startswith(_HEX_PREFIX)
    )
    return when(is_unsafe, concat(lit(_HEX_PREFIX), F.hex(value))).otherwise(value)


def from_folder_name(name: Column) -> Column:
    """Decode a partition value encoded by :func:`to_folder_name`."""
    decoded = unhex(substr(name, lit(len(_HEX_PREFIX) + 1))).cast("string")
    return when(name.startswith(_HEX_PREFIX), decoded).otherwise(name)


def partition_folders(table: Folder, column: str) -> dict[str | None, Folder]:
    """Map each value of a table's partition column to its folder."""

    def parse_partition_value(folder: str) -> str | None:
        name = unquote(folder.partition("=")[2])
        if name == _NULL_PARTITION:
            return None
        return (
            bytes.fromhex(name.removeprefix(_HEX_PREFIX)).decode()
            if name.startswith(_HEX_PREFIX)
            else name
        )

    return {
        parse_partition_value(folder): table / folder
        for folder in table.names()
        if folder.startswith(f"{column}=")
    }


def partitions_of(rows: DataFrame, partition_by: str | None) -> Partitions:
    """Return the distinct partition values in ``rows``."""
    if partition_by is None:
        return set() if rows.isEmpty() else {DEFAULT_PARTITION_COLUMN}
    return {value for (value,) in rows.select(partition_by).distinct().collect()}


def data_skipping_options(
    column: str, false_positive_rate: float = 1e-4
) -> dict[str, str | int]:
    """Return writer options for small row groups, each with a dictionary or a Bloom filter on ``column``.

    A lookup probes each filter with a thousand values or more, so the false positive rate must be very low.
    """
    # Parquet Bloom filters set eight bits per value.
    filter_bytes = math.ceil(
        -ROW_GROUP_ROWS / math.log(1 - false_positive_rate ** (1 / 8))
    )
    return {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(false_positive_rate),
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Round up to a power of two; Parquet would otherwise round down.
        "parquet.bloom.filter.max.bytes": 1 << filter_bytes.bit_length(),
    }


def _scan(folder: Folder, schema: Schema) -> DataFrame:
    if not folder.exists():
        return create_literal_df(folder.spark, [], schema.ddl)
    return (
        folder.spark.read.schema(schema.ddl)
        .parquet(folder.path)
        .selectExpr(*schema.names)
    )


class PartitionedTable:
    """A table that is updated by overwriting whole partitions.

    ``partition_by`` is a low-cardinality string column, such as the site. If omitted, the table
    has a single partition. In both cases the number of write tasks scales with partition size.
    Files are sorted by ``cluster_by``, if given, to enable data skipping on that column.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._pending = folder / "_pending"

    def exists(self) -> bool:
        """Return whether any partition has been published."""
        return bool(self.stored_partitions() or self._unfinished_rewrites())

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that does not exist yet reads as empty."""
        rows = _scan(self.folder, self.schema)
        if self.partition_by is None:
            return rows
        rows = rows.withColumn(
            self.partition_by, from_folder_name(col(self.partition_by))
        )
        if partitions is None:
            return rows
        partition_col = col(self.partition_by)
        partition_filter = partition_col.isin(
            [name for name in partitions if name is not None]
        )
        return rows.filter(
            partition_filter | partition_col.isNull()
            if None in partitions
            else partition_filter
        )

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partition values in ``rows``."""
        return partitions_of(rows, self.partition_by)

    def stored_partitions(self) -> dict[str | None, Folder]:
        """Map each stored partition value to its folder."""
        return partition_folders(
            self.folder, self.partition_by or DEFAULT_PARTITION_COLUMN
        )

    def fill(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Write the initial load of a table that has no readers yet."""
        self._writer(rows, rebalance).mode("append").parquet(self.folder.path)

    def replace(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in ``rows`` and leave the others untouched.

        Spark swaps the folders only after every task has succeeded. Rebalancing coalesces each
        small partition into one file and splits the large ones; disable it if the input is
        already distributed that way.
        """
        self.recover()
        self._publish(rows, rebalance)

    def rewrite(
        self,
        change: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
    ) -> None:
        """Apply ``change`` to the whole table or the given partitions and overwrite them with the result.

        The table holds the only copy of these rows, so the result is first staged in a folder that
        readers ignore, along with markers for the partitions it empties. If the application crashes
        during the folder swap, the next write completes the rewrite from the staged data.
        """
        self.recover()
        existing = self.stored_partitions()
        transformed_df = change(self.read(partitions))
        if not existing:
            self._publish(transformed_df)
            return
        staging_folder = TempFolder(self._pending, "rewrite")
        self._table_at(staging_folder).fill(transformed_df)
        target_partitions = (
            existing.keys() if partitions is None else existing.keys() & set(partitions)
        )
        for value in (
            target_partitions
            - self._table_at(staging_folder).stored_partitions().keys()
        ):
            (staging_folder / _EMPTIED_MARKER / existing[value].name).create()
        staging_folder.mark(_READY)
        self._complete(staging_folder)
        staging_folder.unmark(_READY)
        staging_folder.remove()

    def recover(self) -> None:
        """Complete any interrupted rewrites. Called before existing data is overwritten."""
        for staging_folder in self._unfinished_rewrites():
            self._complete(staging_folder)
            staging_folder.mark(_PUBLISHED)

    def leftovers(self) -> list["PartitionedTable"]:
        """Return the staged copies orphaned by crashed rewrites."""
        staged_tables = (
            self._table_at(self._pending / name) for name in self._pending.names()
        )
        return [table for table in staged_tables if table.exists()]

    def has_unfinished_files(self) -> bool:
        """Return whether Spark's temporary folders remain, for example after a killed write."""
        return self.folder.holds(
            "{_temporary,.spark-staging-*,*/_temporary,_pending/*/_temporary}"
        )

    def _table_at(self, folder: Folder) -> "PartitionedTable":
        return PartitionedTable(folder, self.schema, self.partition_by, self.cluster_by)

    def _complete(self, staging_folder: Folder) -> None:
        """Publish a staged rewrite. The data is already partitioned, so no shuffle is needed."""
        self._publish(self._table_at(staging_folder).read(), False)
        self._empty(
            partition_folders(
                staging_folder / _EMPTIED_MARKER,
                self.partition_by or DEFAULT_PARTITION_COLUMN,
            )
        )

    def _empty(self, partitions: Partitions) -> None:
        for value, folder in self.stored_partitions().items():
            if value in partitions:
                empty_df = create_literal_df(
                    self.folder.spark,
                    [],
                    self.schema.without(
                        self.partition_by or DEFAULT_PARTITION_COLUMN
                    ).ddl,
                )
                empty_df.write.mode("overwrite").parquet(folder.path)

    def _publish(self, rows: DataFrame, rebalance: bool = True) -> None:
        writer = (
            self._writer(rows, rebalance)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.folder.path)

    def _writer(self, rows: DataFrame, rebalance: bool) -> DataFrameWriter:
        column = self.partition_by or DEFAULT_PARTITION_COLUMN
        value = (
            to_folder_name(col(column))
            if self.partition_by
            else lit(DEFAULT_PARTITION_COLUMN)
        )
        rows = conform_to_schema(rows, self.schema).withColumn(column, value)
        if rebalance:
            rows = (
                rows.hint("rebalance", column)
                if self.partition_by
                else rows.hint("rebalance")
            )
        output_df = (
            rows
            if self.cluster_by is None
            else rows.sortWithinPartitions(column, self.cluster_by)
        )
        writer = output_df.write.partitionBy(column).option(
            "compression", COMPACT_CODEC
        )
        if self.cluster_by is None:
            return writer
        return writer.options(**data_skipping_options(self.cluster_by)).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )

    def _unfinished_rewrites(self) -> list[Folder]:
        staging_folders = (self._pending / name for name in self._pending.names())
        return [
            folder
            for folder in staging_folders
            if (folder / _READY).exists() and not (folder / _PUBLISHED).exists()
        ]


class StagingTable(PartitionedTable):
    """A single-partition table whose schema comes from the most recently staged data."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, Schema({}))
        # While a rewrite is being published, only its staged copy is guaranteed to have files.
        candidates = (
            root / f"{DEFAULT_PARTITION_COLUMN}={DEFAULT_PARTITION_COLUMN}"
            for root in (*self._unfinished_rewrites(), folder)
        )
        if non_empty := [
            part
            for part in candidates
            if any(name.endswith(".parquet") for name in part.names())
        ]:
            self.schema = Schema(
                dict(folder.spark.read.parquet(non_empty[0].path).dtypes)
            )

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows``, even if empty, and return a scan of the result."""
        if self.schema.names:
            self.recover()
        self.schema = Schema(dict(rows.dtypes))
        return write_and_read(
            rows,
            (
                self.folder / f"{DEFAULT_PARTITION_COLUMN}={DEFAULT_PARTITION_COLUMN}"
            ).path,
        )


class Journal:
    """An append-only table that stores each named append in its own folder.

    Repeating an append overwrites it, so job restarts and replayed micro-batches create no duplicates.
    """

    def __init__(self, folder: Folder, schema: Schema) -> None:
        self.folder = folder
        self.schema = schema

    def append(self, entry: str, rows: DataFrame) -> None:
        """Write ``rows`` under the name ``entry``, matching columns by name."""
        conform_to_schema(rows, self.schema).write.mode("overwrite").parquet(
            self._entry(entry).path
        )

    def has(self, entry: str) -> bool:
        """Return whether the named append completed, even if it wrote no rows."""
        return (self._entry(entry) / "_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the rows from all appends."""
        return _scan(self.folder, self.schema)

    def as_table(self) -> PartitionedTable:
        """Return the journal as a table partitioned by entry, for the rare job that must modify it."""
        return PartitionedTable(self.folder, self.schema.plus(entry="string"), "entry")

    def _entry(self, entry: str) -> Folder:
        return self.folder / f"entry={entry}"
