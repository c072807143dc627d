"""Alerts for viral loads that become high or are resuppressed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    greatest,
    isnotnull,
    struct,
    when,
)

from carefold import codes
from carefold.functions.clinical import is_high_viral_load
from carefold.keys import PERSON_KEY
from carefold.operators.ranking import RANGE_COLUMN, partition_by_range
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import staged
from carefold.sinks.tables import Journal
from carefold.sources.schemas import Schema
from carefold.streaming.changelog import ChangeLog
from carefold.streaming.runner import StreamJob

ALERTS = Schema.of(
    source_db="string",
    obs_id="bigint",
    person_id="bigint",
    alert="string",
    obs_datetime="timestamp_ntz",
    copies="double",
    previous_copies="double",
)
RESULTS = Schema.of(
    person_id="bigint",
    source_db="string",
    obs_datetime="timestamp_ntz",
    date_created="timestamp_ntz",
    obs_id="bigint",
    copies="double",
)

_ARRIVAL_ORDER = ["date_created", "obs_id"]
# A person's latest result is the maximum by these columns: observation time, then arrival order.
_LATEST_RESULT_COLUMNS = ["obs_datetime", *_ARRIVAL_ORDER, "copies"]


def standing_results(results: DataFrame) -> DataFrame:
    """Return the latest result for each person."""
    return (
        results.groupBy(PERSON_KEY)
        .agg(F.max(struct(*_LATEST_RESULT_COLUMNS)).alias("result"))
        .select(*PERSON_KEY, "result.*")
    )


def raise_alerts(results: DataFrame, previous_results: DataFrame) -> DataFrame:
    """Return the alerts triggered by the new ``results``, given the stored ``previous_results``.

    Each result is compared with the latest one known when it arrived, and is ignored as stale if
    that one has a later observation time. ``results`` must be range-partitioned in arrival order.
    The running maximum is computed first across a person's ranges and then within each range, so
    that no single task processes all rows of a skewed key, such as a catch-all patient record.
    """

    def preceding_max(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    result = struct(*_LATEST_RESULT_COLUMNS)
    # Previous results have a null range, so they sort first.
    across_ranges = Window.partitionBy(PERSON_KEY).orderBy(
        asc_nulls_first(RANGE_COLUMN)
    )
    latest_before_range = (
        union_by_name([results, previous_results])
        .groupBy(*PERSON_KEY, RANGE_COLUMN)
        .agg(F.max(result).alias("greatest"))
        .select(
            *PERSON_KEY,
            RANGE_COLUMN,
            preceding_max(col("greatest"), across_ranges).alias("carried")
        )
    )
    within_range = Window.partitionBy(*PERSON_KEY, RANGE_COLUMN).orderBy(_ARRIVAL_ORDER)
    previous = greatest("carried", preceding_max(result, within_range))
    is_high = is_high_viral_load(col("copies"))
    return (
        results.join(latest_before_range, [*PERSON_KEY, RANGE_COLUMN])
        .withColumn("previous", previous)
        .filter("previous IS NULL OR previous.obs_datetime <= obs_datetime")
        .filter(is_high != is_high_viral_load(col("previous.copies")))
        .withColumn("alert", when(is_high, "turned_high").otherwise("resuppressed"))
        .withColumn("previous_copies", col("previous.copies"))
        .select(ALERTS.names)
    )


def watch_viral_loads(observations: DataFrame, home: Folder) -> StreamJob:
    """Build a job that appends an alert when a numeric viral load crosses the threshold in either direction."""
    alerts = Journal(home / "alerts", ALERTS)
    latest_results = ChangeLog(
        home / "standing_results", RESULTS, PERSON_KEY, standing_results
    )
    is_numeric_result = (col("concept_id") == codes.VIRAL_LOAD_COPIES) & (
        col("value_numeric") >= 0
    )
    valid_obs = drop_soft_deleted(observations).filter(
        is_numeric_result & isnotnull("obs_datetime")
    )
    viral_loads = valid_obs.withColumnRenamed("value_numeric", "copies")

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with staged(
            partition_by_range(batch_df, *PERSON_KEY, *_ARRIVAL_ORDER)
        ) as results:
            alerts.append(
                str(batch), raise_alerts(results, latest_results.before(batch, results))
            )
            latest_results.append(batch, standing_results(results))

    return StreamJob(
        home, viral_loads.select(RESULTS.names), process_batch, alerts.read
    )
