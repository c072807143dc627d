"""A log-structured Parquet table that each micro-batch appends to incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from carefold.operators.rows import create_literal_df
from carefold.runtime.folders import Folder
from carefold.sinks.keyed import DIGEST, KeyedFiles
from carefold.sinks.tables import conform_to_schema
from carefold.sources.schemas import Schema

MERGED_EVERY = 8

# Marks a folder whose rows have key digests. Folders from before release 0.3 have none and are fully scanned until compacted.
_KEYED = "_KEYED"
_THROUGH_PREFIX = "_THROUGH_"


def newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from the latest batch for each key. Each key must have only a few rows."""
    return rows.withColumn(
        "age", rank().over(Window.partitionBy(*keys).orderBy(desc("batch")))
    ).filter("age = 1")


def _slots(num_batches: int) -> set[str]:
    """Return the folder names that hold the first ``num_batches`` batches.

    Each digit of ``num_batches`` in base ``MERGED_EVERY`` is the number of folders at that compaction level.
    """
    slots, level = set(), 0
    while num_batches:
        num_batches, digit = divmod(num_batches, MERGED_EVERY)
        slots |= {f"level-{level}-{position}" for position in range(digit)}
        level += 1
    return slots


@dataclass(frozen=True)
class ChangeLog:
    """A table of rows tagged with the ``batch`` that wrote them. ``merge`` drops rows superseded by later batches.

    Every eighth batch is compacted with the previous seven, every 64th with the previous seven
    compacted folders, and so on. The number of rewrites per row and of folders per read is therefore
    logarithmic. A batch only overwrites an obsolete folder, so it can safely fail or be replayed.
    ``keys`` and ``is_serial`` are passed to :class:`~carefold.sinks.keyed.KeyedFiles`.
    """

    folder: Folder
    schema: Schema
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    is_serial: bool = False

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        file_names = [
            name
            for slot in self.folder.names()
            for name in (self.folder / slot).names()
        ]
        last_batch = max(
            (
                int(name.removeprefix(_THROUGH_PREFIX))
                for name in file_names
                if name.startswith(_THROUGH_PREFIX)
            ),
            default=-1,
        )
        return self.merge(self._scan(_slots(last_batch + 1))).select(self.schema.names)

    def before(self, batch: int, lookup_df: DataFrame) -> DataFrame:
        """Return the unmerged rows written before ``batch`` for the keys in the materialized ``lookup_df``.

        Only row groups that contain those keys are read. If there are too many keys to list, all row
        groups are scanned, but little more than the matching rows is shuffled.
        """
        keyed_slots = {
            slot for slot in _slots(batch) if (self.folder / slot / _KEYED).exists()
        }
        candidates = self._scan(_slots(batch) - keyed_slots).drop(DIGEST)
        if keyed_slots:
            candidates = candidates.unionByName(
                self._files.likely_rows(self._scan(keyed_slots), lookup_df)
            )
        return candidates.join(
            lookup_df.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def append(self, batch: int, rows: DataFrame) -> None:
        """Write a batch's rows. Must be called for every batch, including empty ones."""
        rows, (slot,) = conform_to_schema(rows, self.schema).withColumn(
            "batch", lit(batch)
        ), _slots(batch + 1) - _slots(batch)
        if slots_to_compact := _slots(batch) - _slots(batch + 1):
            rows = self.merge(
                self._scan(slots_to_compact).drop(DIGEST).unionByName(rows)
            ).withColumn("batch", lit(batch))
        self._files.write(
            conform_to_schema(rows, self.schema.plus(batch="bigint")),
            (self.folder / slot).path,
        )
        (self.folder / slot).mark(_KEYED)
        (self.folder / slot).mark(f"{_THROUGH_PREFIX}{batch}")

    @property
    def _files(self) -> KeyedFiles:
        return KeyedFiles(self.keys, self.is_serial)

    def _scan(self, slots: set[str]) -> DataFrame:
        spark = self.folder.spark
        ddl = self.schema.plus(batch="bigint", **{DIGEST: "bigint"}).ddl
        paths = [(self.folder / slot).path for slot in sorted(slots)]
        return (
            spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_literal_df(spark, [], ddl)
        )
