"""Backfill a streaming job from landed historical data, in order of entry date."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, to_date, unix_date

from carefold.operators.rows import create_literal_df
from carefold.operators.skew import estimated_bytes
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.folders import Folder
from carefold.runtime.session import default_settings
from carefold.sinks.tables import partition_folders
from carefold.streaming.runner import StreamJob

DELIVERY = "delivery"
MIN_DELIVERIES = 3
DELIVERY_BYTES = 64 << 30

# With one concurrent writer per delivery, tasks do not need to sort their rows by delivery first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def assign_deliveries(df: DataFrame, delivery_bytes: int = DELIVERY_BYTES) -> DataFrame:
    """Add a ``DELIVERY`` number that buckets rows into consecutive entry-date ranges of about ``delivery_bytes``.

    A day is never split across deliveries. The collected and broadcast lookup has only one row per day.
    """
    num_deliveries = max(estimated_bytes(df) // delivery_bytes + 1, MIN_DELIVERIES)
    entry_day = coalesce(unix_date(to_date("date_created")), lit(0))
    daily_counts = dict(sorted(df.groupBy(entry_day).count().collect()))
    *offsets, total_rows = accumulate(daily_counts.values(), initial=0)
    assignments = zip(
        daily_counts,
        (offset * num_deliveries // total_rows for offset in offsets),
        strict=True,
    )
    delivery_lookup = create_literal_df(
        df.sparkSession, assignments, f"entry_day int, {DELIVERY} int"
    )
    return df.join(broadcast(delivery_lookup), entry_day == col("entry_day")).drop(
        "entry_day"
    )


def replay(
    job: StreamJob,
    inbox: Folder,
    tables: Sequence[str],
    load_history: Callable[[str], DataFrame],
) -> None:
    """Move each table's history into ``inbox / table`` one ``DELIVERY`` at a time, running the job after each.

    The history is partitioned into deliveries only once. Later calls send any pending deliveries
    and let the job process any other files that have arrived.
    """

    def prepare_deliveries(table: str) -> dict[str | None, Folder]:
        backfill_dir = job.home / "backfill" / table
        if not (backfill_dir / "_SUCCESS").exists():
            writer = (
                load_history(table)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
            )
            writer.partitionBy(DELIVERY).parquet(backfill_dir.path)
        return partition_folders(backfill_dir, DELIVERY)

    with default_settings(inbox.spark, _UNSORTED_WRITE_CONF):
        pending = dict(
            zip(
                tables,
                map_concurrently(inbox.spark, prepare_deliveries, tables),
                strict=True,
            )
        )
    delivery_ids = sorted(
        {delivery_id for deliveries in pending.values() for delivery_id in deliveries},
        key=int,
    )
    for delivery_id in delivery_ids:
        for table, deliveries in pending.items():
            if delivery_id in deliveries:
                deliveries[delivery_id].move_to(
                    inbox / table / f"backfill-{delivery_id}"
                )
        job.catch_up()
    if not delivery_ids:
        job.catch_up()
