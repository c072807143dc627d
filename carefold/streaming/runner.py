"""Read a folder of deliveries as a stream and run streaming jobs on it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carefold.runtime.folders import Folder
from carefold.runtime.session import default_settings, runs_locally
from carefold.sources.schemas import Schema

_CHECKPOINT = "checkpoint"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox_stream(inbox: Folder, schema: Schema) -> DataFrame:
    """Read the Parquet files under ``inbox`` recursively as a stream.

    Senders should write a delivery elsewhere and move its folder in, so that it arrives atomically.
    """
    return (
        inbox.spark.readStream.schema(schema.ddl)
        .option("recursiveFileLookup", True)
        .parquet(inbox.create().path)
    )


def batch_time(home: Folder, batch: int) -> datetime:
    """Return the time Spark first planned ``batch`` for the job at ``home``. It is stable across replays."""
    return (home / _CHECKPOINT / "offsets" / str(batch)).modified_at()


def pin_setting(home: Folder, name: str, value: object) -> None:
    """Record a setting that the job's stored rows depend on, raising ``ValueError`` if its value has changed."""
    setting_dir = home / "settings" / name
    if conflicting_values := set(setting_dir.names()) - {str(value)}:
        raise ValueError(
            f"the job was built with {name} {conflicting_values.pop()}; start one in a new folder for {value}"
        )
    setting_dir.mark(str(value))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a function to ``read`` the output.

    ``home`` holds the job's tables and checkpoint. A job rebuilt with the same ``home`` resumes from that checkpoint.
    """

    home: Folder
    rows: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing options such as ``processingTime`` to Spark's ``trigger``."""
        spark = self.home.spark
        settings = dict(_ROCKSDB_STATE_CONF)
        if runs_locally(spark):
            # Each shuffle partition has its own state store, and Spark's default count is sized for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply_batch
        )
        with default_settings(spark, settings):
            return (
                writer.option("checkpointLocation", (self.home / _CHECKPOINT).path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
