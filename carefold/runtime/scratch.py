"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one never loses a result or changes it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from carefold.runtime.folders import Folder, TempFolder
from carefold.runtime.session import default_settings, runs_locally

Stage = Callable[[DataFrame], DataFrame]

COMPACT_CODEC = "zstd"
"""Compression codec for UUID-heavy data. It halves the size of UUIDs, which Spark's default codec cannot compress."""

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not runs_locally(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carefold-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a temporary folder and return its path. It is deleted when the Spark application ends."""
    folder = TempFolder(get_checkpoint_folder(spark), f"carefold-{label}")
    folder.remove_at_exit()
    return folder.path


def write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    Unlike a checkpoint, a Parquet table gives downstream steps accurate size statistics and column pruning.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, "rows"), codec)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield an empty temporary folder that is deleted when the context exits."""
    folder = TempFolder(get_checkpoint_folder(spark), "carefold-stage")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits."""
    with scratch_folder(rows.sparkSession) as folder:
        yield write_and_read(rows, folder.path, codec)


@contextmanager
def staging(spark: SparkSession, codec: str | None = None) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are all deleted when the context exits.

    Each step's shuffle files are cleaned up as soon as its table is written, so a multi-step job
    only needs enough local disk for its largest step.
    """
    step_ids = count()
    with scratch_folder(spark) as folder, default_settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda rows: write_and_read(
            rows, (folder / str(next(step_ids))).path, codec
        )
