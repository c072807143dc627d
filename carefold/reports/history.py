"""Retention status history, modelled as SCD Type 2 periods between monthly cut-offs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from carefold import codes
from carefold.functions.clinical import is_active, retention_label
from carefold.functions.dates import (
    explode_months,
    add_months,
    next_midnight,
    ceil_to_month_start,
)
from carefold.keys import PATIENT_KEY
from carefold.operators.totals import sum_if
from carefold.plans.cohort import care_events, retention_status
from carefold.plans.people import live_patients
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import staged
from carefold.sinks.versioned import SingleTable
from carefold.sources.landed import Sources
from carefold.sources.schemas import Schema

_PERIODS_SCHEMA = Schema.of(
    source_db="string",
    patient_id="bigint",
    valid_from="date",
    valid_to="date",
    estado="string",
)
_OPEN_PARTITION = "open"
_THROUGH_PREFIX = "through-"


def status_periods(src: Sources, first_cut_off: date, last_cut_off: date) -> DataFrame:
    """Build each patient's periods of unchanged status, evaluated monthly from ``first_cut_off`` to ``last_cut_off``.

    ``valid_to`` is the first cut-off with a different status, or null, and ``is_entry`` flags a
    patient's first period. A status can only change in a month with new events or when the latest
    appointment's grace period expires, so a single pass over the events covers all cut-offs.
    """
    first_cut_off = first_cut_off.replace(day=1)
    last_cut_off = last_cut_off.replace(day=1)
    effective_from = greatest(
        ceil_to_month_start(next_midnight(col("known_at"))), lit(first_cut_off)
    )
    monthly_events = (
        care_events(src, last_cut_off)
        .groupBy(*PATIENT_KEY, effective_from.alias("valid_from"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("appointment").alias("appointment"),
        )
        .join(live_patients(src), PATIENT_KEY, "left_semi")
    )
    window = Window.partitionBy(PATIENT_KEY).orderBy("valid_from")
    cohort_months = monthly_events.select(
        *PATIENT_KEY,
        "valid_from",
        F.min("started_at").over(window).alias("started_at"),
        F.max("appointment").over(window).alias("furthest"),
        coalesce(lead("valid_from").over(window), date_add(lit(last_cut_off), 1)).alias(
            "next_news"
        ),
    ).filter("started_at IS NOT NULL")

    expiry_cut_off = ceil_to_month_start(date_add("furthest", codes.GRACE_DAYS + 1))
    expires_between_events = (expiry_cut_off > col("valid_from")) & (
        expiry_cut_off < col("next_news")
    )
    change_dates = when(
        expires_between_events, array("valid_from", expiry_cut_off)
    ).otherwise(array("valid_from"))
    return (
        cohort_months.withColumn("valid_from", explode(change_dates))
        .withColumn("estado", retention_label(col("furthest"), col("valid_from")))
        .withColumn("previous", lag("estado").over(window))
        .filter("previous IS DISTINCT FROM estado")
        .withColumn("valid_to", lead("valid_from").over(window))
        .select(*_PERIODS_SCHEMA.names, isnull("previous").alias("is_entry"))
    )


def monthly_caseload(periods: DataFrame, last_cut_off: date) -> DataFrame:
    """Count total and active patients per site at every cut-off covered by :func:`status_periods`."""
    period_counts = periods.groupBy(
        "source_db", "valid_from", "valid_to", "estado"
    ).count()
    end_date = coalesce(date_sub("valid_to", 1), lit(last_cut_off))
    return (
        period_counts.withColumn("cut_off", explode_months(col("valid_from"), end_date))
        .groupBy("source_db", "cut_off")
        .agg(
            F.sum("count").alias("patients"),
            sum_if(is_active(), col("count")).alias("active"),
        )
    )


class StatusHistory:
    """An SCD Type 2 table of status periods, loaded incrementally by month.

    Open periods have their own partition and closed periods are partitioned by the load that closed
    them, so adding a month never rewrites historical partitions. Each month is committed atomically
    as one version named after its cut-off, so readers never see a closed period without its successor.
    """

    def __init__(self, folder: Folder) -> None:
        self._store = SingleTable(
            folder, "periods", _PERIODS_SCHEMA.plus(closed_by="string"), "closed_by"
        )

    def read(self) -> DataFrame:
        """Read all open and closed periods."""
        return self._store.table.read().drop("closed_by")

    def last_cut_off(self) -> date | None:
        """Return the latest stored cut-off. The table is scanned only if it was just migrated to versioned storage."""
        version = self._store.history.version()
        if version.name.startswith(_THROUGH_PREFIX):
            return date.fromisoformat(version.name.removeprefix(_THROUGH_PREFIX))
        return (
            self.read().agg(F.max("valid_from")).first()[0] if version.tables else None
        )

    def extend_to(self, src: Sources, first_cut_off: date, cut_off: date) -> None:
        """Load missing months from ``first_cut_off`` to ``cut_off``. Reject a cut-off older than the latest stored."""
        last_cut_off = self._last_cut_off_up_to(cut_off)
        month = (
            add_months(last_cut_off.replace(day=1), 1)
            if last_cut_off
            else first_cut_off
        )
        previous_cut_off = (cut_off - timedelta(days=1)).replace(day=1)
        if not last_cut_off and month < cut_off:
            self.backfill(
                status_periods(src, month, previous_cut_off), previous_cut_off
            )
        elif month < cut_off:
            with staged(
                status_periods(src, month, previous_cut_off)
            ) as missing_periods:
                while month < cut_off:
                    is_closed = coalesce(col("valid_to") <= month, lit(False))
                    self.add_month(
                        missing_periods.filter(
                            (col("valid_from") <= month) & ~is_closed
                        ),
                        month,
                    )
                    month = add_months(month, 1)
        self.add_month(retention_status(src, cut_off), cut_off)

    def backfill(self, periods: DataFrame, last_cut_off: date) -> None:
        """Initialize the table from :func:`status_periods` up to ``last_cut_off``, unless it already exists."""
        with self._store.change(f"{_THROUGH_PREFIX}{last_cut_off}") as txn:
            if not txn.table.exists():
                txn.table.replace(_with_closed_by(periods, "backfill"))

    def add_month(self, statuses: DataFrame, cut_off: date) -> None:
        """Merge the statuses at a new cut-off, closing changed periods and opening their successors.

        Patients missing from ``statuses`` keep their open period. Reloading a month is idempotent.
        """
        load_id = cut_off.isoformat()
        effective_date = lit(cut_off)
        updates = statuses.select(*PATIENT_KEY, col("estado").alias("latest"))
        is_new = isnull("valid_from")
        has_changed = (col("latest") != col("estado")) & (
            col("valid_from") < effective_date
        )
        existing_period = struct(
            "valid_from", when(has_changed, effective_date).alias("valid_to"), "estado"
        )
        new_period = struct(
            effective_date.alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
            col("latest").alias("estado"),
        )
        periods = (
            when(is_new, array(new_period))
            .when(has_changed, array(existing_period, new_period))
            .otherwise(array(existing_period))
        )

        def merge_updates(existing: DataFrame) -> DataFrame:
            is_open = col("closed_by") == _OPEN_PARTITION
            merged = (
                existing.filter(is_open)
                .join(updates, PATIENT_KEY, "full")
                .select(*PATIENT_KEY, inline(periods))
            )
            return _with_closed_by(merged, load_id).unionByName(
                existing.filter(~is_open)
            )

        with self._store.change(f"{_THROUGH_PREFIX}{load_id}") as txn:
            self._last_cut_off_up_to(cut_off)
            txn.table.rewrite(merge_updates, [_OPEN_PARTITION, load_id])

    def _last_cut_off_up_to(self, cut_off: date) -> date | None:
        last = self.last_cut_off()
        if last and cut_off < last:
            raise ValueError(
                f"the history already reaches {last}; it cannot be extended to {cut_off}"
            )
        return last


def _with_closed_by(periods: DataFrame, load_id: str) -> DataFrame:
    return periods.withColumn(
        "closed_by", when(isnull("valid_to"), _OPEN_PARTITION).otherwise(load_id)
    )
