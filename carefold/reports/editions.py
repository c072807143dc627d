"""Point-in-time snapshots of the retention and pharmacy reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from carefold.functions.clinical import is_active
from carefold.operators.rows import union_by_name
from carefold.plans.cohort import retention_status
from carefold.reports import adherence
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import staged
from carefold.sinks.versioned import SingleTable
from carefold.sources.landed import Sources
from carefold.sources.schemas import Schema

REPORTS = {
    "retention_status": Schema.of(
        source_db="string",
        patient_id="bigint",
        data_inicio="date",
        last_scheduled="date",
        days_overdue="int",
        estado="string",
    ),
    "pickup_punctuality": Schema.of(
        source_db="string",
        patient_id="bigint",
        pickup_date="date",
        due_date="date",
        next_pickup="date",
        days_late="int",
        outcome="string",
    ),
    "medicine_runout": Schema.of(
        source_db="string",
        patient_id="bigint",
        pickup_date="date",
        supply_days="int",
        carried_days="int",
        days_without="int",
        runout_date="date",
    ),
    "dispensing_intervals": Schema.of(
        source_db="string",
        quarter_start="date",
        pickups="bigint",
        monthly="bigint",
        quarterly="bigint",
        longer="bigint",
        not_known="bigint",
        median_days="double",
    ),
}


class ReportSnapshots:
    """Snapshots of the ``REPORTS``, partitioned by as-of date.

    All reports for a date are written once and committed atomically as one version. In-progress
    reads of the replaced snapshot can still complete.
    """

    def __init__(self, folder: Folder) -> None:
        columns = {
            name: dtype
            for schema in REPORTS.values()
            for name, dtype in schema.types.items()
        }
        schema = Schema.of(as_of="string", report="string", **columns)
        self._table = SingleTable(folder, "editions", schema, "as_of").table

    def publish(self, src: Sources, as_of: date) -> None:
        """Build and write the snapshot for ``as_of``, overwriting any existing snapshot for that date."""
        with staged(adherence.pickup_days(src, as_of)) as daily_pickups:
            reports = {
                "retention_status": retention_status(src, as_of),
                "pickup_punctuality": adherence.punctuality(daily_pickups, as_of),
                "medicine_runout": adherence.medicine_runout(daily_pickups),
                "dispensing_intervals": adherence.dispensing_intervals(daily_pickups),
            }
            snapshot = union_by_name(
                df.withColumn("report", lit(name)) for name, df in reports.items()
            )
            self._table.replace(
                snapshot.withColumn("as_of", lit(str(as_of))), [str(as_of)]
            )

    def read(self, report_name: str, as_of: date) -> DataFrame:
        """Read one report for ``as_of``. The result is empty if that date has no snapshot."""
        return (
            self._table.read([str(as_of)])
            .filter(col("report") == report_name)
            .select(REPORTS[report_name].names)
        )

    def headlines(self, as_of: date, sites: DataFrame) -> DataFrame:
        """Return a snapshot's summary metrics per site, with zeros for ``sites`` that have no data."""
        df = union_by_name([self._table.read([str(as_of)]), sites.select("source_db")])
        outcome = col("outcome")
        return df.groupBy(lit(as_of).alias("as_of"), "source_db").agg(
            count("estado").alias("patients"),
            count_if(is_active()).alias("active"),
            count(outcome).alias("pickups"),
            count_if(outcome == "missed").alias("missed"),
            count_if(outcome == "pending").alias("pending"),
            coalesce(F.sum("days_without"), lit(0)).alias("days_without"),
            coalesce(F.sum(col("quarterly") + col("longer")), lit(0)).alias(
                "multi_month"
            ),
        )
