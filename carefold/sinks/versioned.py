"""Versioned tables in a :class:`~carefold.sinks.versions.Store`. Writes add folders and leave existing ones unchanged."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from carefold.operators.pruning import pruned_semi_join
from carefold.operators.rows import (
    multiset_difference,
    create_literal_df,
    union_by_name,
)
from carefold.runtime.folders import Folder, TempFolder
from carefold.runtime.scratch import staged, staging
from carefold.sinks.tables import (
    DEFAULT_PARTITION_COLUMN,
    PartitionedTable,
    Partitions,
    conform_to_schema,
    from_folder_name,
    partitions_of,
)
from carefold.sinks.versions import Contents, Draft, History, Layers, Store, Version
from carefold.sources.schemas import Schema

MAX_LAYERS = 64
"""A partition is compacted into one folder once it has accumulated this many."""

# A row's original file and row index. These columns are stored only in files rewritten by an erasure.
_POSITION = Schema.of(_file="bigint", _row="bigint")
_UNVERSIONED_LOAD = "load=rows-unversioned"


def _with_positions(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Add row positions. A task reuses file names across partitions, so the file ID includes the partition."""
    file_id = xxhash64(
        "_metadata.file_name", partition_by or lit(DEFAULT_PARTITION_COLUMN)
    )
    return rows.withColumns(
        {
            "_file": coalesce("_file", file_id),
            "_row": coalesce("_row", "_metadata.row_index"),
        }
    )


class Load(PartitionedTable):
    """The rows added by one write. In-place rewrites preserve positions, so every version's deletes stay valid."""

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the rows with their positions, including deleted rows."""
        return _with_positions(super().read(partitions), self.partition_by)


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports partition overwrites, appends and deletes by key.

    ``partition_by`` and ``cluster_by`` work as in :class:`~carefold.sinks.tables.PartitionedTable`.
    Reads return a snapshot that later writes do not affect.
    """

    folder: Folder
    state: History | Version | Draft
    schema: Schema
    partition_by: str | None = None
    cluster_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is now empty."""
        return self.state.contents(self.folder.name) is not None

    def contents(self, partitions: Partitions | None = None) -> Contents:
        """Return the layers of each partition that has any, optionally filtered to ``partitions``."""
        stored = self.state.contents(self.folder.name) or {}
        return {
            value: layers
            for value, layers in stored.items()
            if partitions is None or value in partitions
        }

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that does not exist yet reads as empty."""
        return self._rows(self.contents(partitions))

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partition values in ``rows``."""
        return partitions_of(rows, self.partition_by)

    def changed_partitions(self, earlier: VersionedTable) -> set[str | None]:
        """Return the partitions written since an ``earlier`` version, without reading data files."""
        current = self.contents()
        previous = earlier.contents()
        return {
            value
            for value in current.keys() | previous.keys()
            if current.get(value) != previous.get(value)
        }

    def changes_since(self, earlier: VersionedTable) -> DataFrame:
        """Return the rows whose count differs from an ``earlier`` version, with the delta in ``copies_added``."""
        changed = self.changed_partitions(earlier)
        return multiset_difference(
            self.read(changed), earlier.read(changed), "copies_added"
        )

    def load(self, name: str) -> Load:
        """Return the load stored in the named subfolder."""
        return Load(
            self.folder / name,
            self.schema.plus(**_POSITION.types),
            self.partition_by,
            self.cluster_by,
        )

    def loads(self) -> list[Load]:
        """Return the loads of all versions, including loads that were never published."""
        return [self.load(folder.name) for folder in self.folder.glob("load=rows-*")]

    def replace(
        self, rows: DataFrame, partitions: Partitions = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any of ``partitions`` that receive no rows.

        Rebalancing coalesces each small partition into one file and splits the large ones; disable
        it if the input is already distributed that way.
        """
        self._record(
            {
                **dict.fromkeys(partitions, Layers()),
                **self._write("rows", rows, rebalance),
            }
        )

    def clear(self, partitions: Partitions) -> None:
        """Truncate the given partitions."""
        self._record(dict.fromkeys(partitions, Layers()))

    def rewrite(
        self,
        change: Callable[[DataFrame], DataFrame],
        partitions: Partitions | None = None,
    ) -> None:
        """Apply ``change`` to the whole table or the given partitions and overwrite them with the result."""
        contents = self.contents(partitions)
        self.replace(change(self._rows(contents)), contents.keys())

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        contents = self.contents()
        self._add(
            rows,
            contents,
            [value for value, layers in contents.items() if _needs_compaction(layers)],
        )

    def delete_and_insert(self, delete_keys: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match ``delete_keys`` on all of its columns, then insert ``rows``.

        ``delete_keys`` must include the partition column. Only position deletes are written, so the
        cost scales with the size of the change. A partition is compacted once at least half of its
        rows have been deleted.
        """
        contents = dict(self.contents())
        with staged(delete_keys.distinct()) as keys:
            affected = {
                value: contents[value]
                for value in self.partitions_of(keys)
                if value in contents
            }
            deletes = (
                self._write(
                    "deletes", pruned_semi_join(self._positioned(affected), keys)
                )
                if affected
                else {}
            )
        with_deletes = {
            value: contents[value].plus(layers) for value, layers in deletes.items()
        }
        contents |= with_deletes
        self._add(
            rows,
            contents,
            {
                *self._half_deleted(with_deletes),
                *(v for v in contents if _needs_compaction(contents[v])),
            },
        )

    def synchronize(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``rows``, writing only changed keys. Evaluates ``rows`` twice."""
        with staging(self.folder.spark) as stage:
            existing_df = pruned_semi_join(self.read(), stage(keys.distinct()))
            diff_df = multiset_difference(
                conform_to_schema(rows, self.schema), existing_df, "_surplus"
            )
            changed_keys = stage(diff_df.select(keys.columns).distinct())
            if not changed_keys.isEmpty():
                self.delete_and_insert(
                    changed_keys, rows.join(changed_keys, keys.columns, "left_semi")
                )

    def restore(self, earlier: VersionedTable, partitions: Partitions) -> None:
        """Roll back the given partitions to an ``earlier`` version, even if they were empty. No data is copied."""
        restored = earlier.contents(partitions)
        for layers in restored.values():
            if missing := [
                name
                for name in (*layers.rows, *layers.deletes)
                if not (self.folder / name).exists()
            ]:
                raise ValueError(
                    f"that version is no longer kept: {(self.folder / missing[0]).path} is gone"
                )
        self._record({**dict.fromkeys(self.contents(partitions), Layers()), **restored})

    def adopt(self) -> None:
        """Migrate an unversioned table in the same folder into the first load. No data is copied.

        If interrupted, call it again to complete the migration.
        """
        unversioned = PartitionedTable(self.folder, self.schema, self.partition_by)
        load = self.load(_UNVERSIONED_LOAD)
        unversioned.recover()
        for folder in (
            *unversioned.stored_partitions().values(),
            *self.folder.glob("_pending"),
        ):
            folder.move_to(load.folder / folder.name)
        self._record(
            {
                value: Layers((f"{_UNVERSIONED_LOAD}/{part.name}",))
                for value, part in load.stored_partitions().items()
            }
        )

    def _record(self, changes: Contents) -> None:
        if changes:
            self.state.record(self.folder.name, changes)

    def _add(
        self, rows: DataFrame, contents: Contents, partitions_to_compact: Partitions
    ) -> None:
        """Record ``contents`` with ``rows`` appended, rewriting ``partitions_to_compact`` in the same write."""
        compacted_df = self._rows(
            {value: contents[value] for value in partitions_to_compact}
        )
        added = self._write(
            "rows", conform_to_schema(rows, self.schema).unionByName(compacted_df)
        )
        retained = {**contents, **dict.fromkeys(partitions_to_compact, Layers())}
        self._record(
            {
                **retained,
                **{
                    value: retained.get(value, Layers()).plus(layers)
                    for value, layers in added.items()
                },
            }
        )

    def _half_deleted(self, contents: Contents) -> list[str | None]:
        """Return the partitions with at least half of their rows deleted. Counting reads only Parquet footers."""
        if not contents:
            return []
        partition_col = (
            col(self.partition_by)
            if self.partition_by
            else lit(DEFAULT_PARTITION_COLUMN)
        ).alias("value")
        weights = {"rows": 1, "deletes": -2}
        weighted_df = union_by_name(
            self._scan(kind, contents).select(partition_col, lit(weight).alias("n"))
            for kind, weight in weights.items()
        )
        return [
            value
            for value, weighted_sum in weighted_df.groupBy("value").sum("n").collect()
            if weighted_sum <= 0
        ]

    def _schema_of(self, kind: str) -> Schema:
        partition_types = {self.partition_by: "string"} if self.partition_by else {}
        return self.schema if kind == "rows" else _POSITION.plus(**partition_types)

    def _write(self, kind: str, rows: DataFrame, rebalance: bool = True) -> Contents:
        """Write "rows" or "deletes" to a new folder and return the new layer for each partition."""
        folder = TempFolder(self.folder, f"load={kind}")
        cluster_by = self.cluster_by if kind == "rows" else None
        target = PartitionedTable(
            folder, self._schema_of(kind), self.partition_by, cluster_by
        )
        partitions = {}
        try:
            target.fill(rows, rebalance)
            partitions = target.stored_partitions()
        finally:
            if not partitions:
                folder.remove()
        return {
            value: Layers(**{kind: (f"{folder.name}/{part.name}",)})
            for value, part in partitions.items()
        }

    def _scan(self, kind: str, contents: Contents) -> DataFrame:
        paths = [
            (self.folder / name).as_pattern
            for layers in contents.values()
            for name in getattr(layers, kind)
        ]
        ddl = self._schema_of(kind).plus(**_POSITION.types, load="string").ddl
        if not paths:
            return create_literal_df(self.folder.spark, [], ddl)
        rows = (
            self.folder.spark.read.schema(ddl)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        column = self.partition_by
        return (
            rows.withColumn(column, from_folder_name(col(column))) if column else rows
        )

    def _positioned(self, contents: Contents) -> DataFrame:
        """Return the live rows with their positions. Positions are unique, so the anti join has no key skew."""
        rows = _with_positions(self._scan("rows", contents), self.partition_by)
        return rows.join(
            self._scan("deletes", contents).select(_POSITION.names),
            _POSITION.names,
            "left_anti",
        )

    def _rows(self, contents: Contents) -> DataFrame:
        has_deletes = any(layers.deletes for layers in contents.values())
        return (
            self._positioned(contents) if has_deletes else self._scan("rows", contents)
        ).select(self.schema.names)


class SingleTable(Store):
    """A single-table store, for job output that need not be committed together with other tables.

    An unversioned partitioned table called ``name`` becomes version 0 when the store is first opened.
    """

    def __init__(
        self, root: Folder, name: str, schema: Schema, partition_by: str
    ) -> None:
        super().__init__(root)
        self._table = VersionedTable(root / name, self.history, schema, partition_by)
        if not self.history.numbers():
            with self.change("upgrade") as draft:
                draft.table.adopt()

    @property
    def table(self) -> VersionedTable:
        """The table as of this version or draft of the store."""
        return replace(self._table, state=self.state)


def _needs_compaction(layers: Layers) -> bool:
    return len(layers.rows) + len(layers.deletes) >= MAX_LAYERS
