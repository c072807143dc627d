"""Parquet files that support lookups of thousands of keys through row group skipping.

Each row stores a 64-bit hash of its key, and each row group has a dictionary or Bloom filter of
those hashes. A lookup pushes its hashes down as an IN predicate, so Parquet skips the other row groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from carefold.operators.pruning import apply_bloom_filter, coarsen_key
from carefold.operators.skew import below_broadcast_threshold
from carefold.runtime.scratch import scratch_path
from carefold.sinks.tables import data_skipping_options

DIGEST = "key_digest"

LISTED_DIGESTS = 1 << 14
"""Maximum number of key hashes to collect and push down as an IN predicate."""

_BLOCK_BITS = 12
# A lookup probes each Bloom filter with all its hashes, so the rate must be low to avoid needless row group reads.
_FALSE_POSITIVE_RATE = 1e-6


@dataclass(frozen=True)
class KeyedFiles:
    """Writes Parquet files and looks up their rows by ``keys``.

    Set ``is_serial`` if the first key column is a sequential ID scoped to the remaining columns. Blocks of
    4,096 IDs then share a hash and are clustered together, so one predicate can cover millions of recent keys.
    """

    keys: Sequence[str]
    is_serial: bool = False

    def write(self, rows: DataFrame, path: str) -> None:
        """Add the ``DIGEST`` column to ``rows`` and overwrite the table at ``path``."""
        rows = rows.withColumn(DIGEST, self._digest(rows))
        output_df = (
            rows.sortWithinPartitions(*reversed(self.keys)) if self.is_serial else rows
        )
        output_df.write.mode("overwrite").options(
            **data_skipping_options(DIGEST, _FALSE_POSITIVE_RATE)
        ).parquet(path)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for key lookups until the application ends. The input need not be sorted."""
        spark = rows.sparkSession
        path = scratch_path(rows.sparkSession, "keyed")
        needs_repartition = self.is_serial and not below_broadcast_threshold(rows)
        self.write(
            (
                rows.repartitionByRange(*reversed(self.keys))
                if needs_repartition
                else rows
            ),
            path,
        )
        return spark.read.schema(f"{rows.schema.toDDL()}, {DIGEST} bigint").parquet(
            path
        )

    def likely_rows(self, stored: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prefilter ``stored`` to the keys in the materialized ``keys_df``. A later join must drop false positives.

        If there are too many keys for an IN predicate, :func:`~carefold.operators.pruning.apply_bloom_filter`
        still prunes rows before any shuffle.
        """
        if below_broadcast_threshold(stored):
            return stored.drop(DIGEST)
        hashes = (
            keys_df.select(self._digest(stored))
            .distinct()
            .limit(LISTED_DIGESTS + 1)
            .toArrow()[0]
            .to_pylist()
        )
        can_push_down = len(hashes) <= LISTED_DIGESTS
        if can_push_down:
            stored = stored.filter(
                f"{DIGEST} IN ({','.join(f'{value}L' for value in hashes)})"
                if hashes
                else "FALSE"
            )
        if self.is_serial or not can_push_down:
            stored = apply_bloom_filter(
                stored, keys_df.select(*self.keys), is_serial=self.is_serial
            )
        return stored.drop(DIGEST)

    def _digest(self, stored: DataFrame) -> Column:
        dtypes = dict(stored.dtypes)
        key_cols = [col(name).try_cast(dtypes[name]) for name in self.keys]
        return xxhash64(*coarsen_key(key_cols, _BLOCK_BITS if self.is_serial else 0))
