"""One-off repairs of bad data written to the index by legacy loaders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from carefold import codes
from carefold.functions.text import ungarble
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.scratch import materialize
from carefold.sinks.index import Index

# The date columns in which the sentinel means "missing". Elsewhere it may be a real date.
SENTINEL_COLUMNS = {
    "drug_pickup": ["next_scheduled"],
    "patient_visit": ["next_scheduled"],
    "patient_program": ["data_admissao", "data_saida", "data_fim_tratamento"],
}


def sentinel_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the sentinel date with null in the given columns."""
    sentinel = lit(codes.SENTINEL_DATE).cast("date")
    return df.withColumns({name: nullif(col(name), sentinel) for name in columns})


def clear_sentinel_dates(index: Index) -> None:
    """Replace sentinel dates with nulls in the stored pickups, visits and program states.

    Only the facility partitions that contain sentinel dates are rewritten.
    """

    def repair_table(table: str) -> None:
        draft_table = draft[table]
        columns = SENTINEL_COLUMNS[table]
        sentinel_df = draft_table.read().filter(
            f"DATE '{codes.SENTINEL_DATE}' IN ({', '.join(columns)})"
        )
        if affected_partitions := draft_table.partitions_of(sentinel_df):
            draft_table.rewrite(
                lambda df: sentinel_to_null(df, columns), affected_partitions
            )

    with index.change("clear-sentinel-dates") as draft:
        map_concurrently(index.spark, repair_table, SENTINEL_COLUMNS)


def repair_garbled_names(index: Index) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in stored names, and return a report covering every patient.

    Only the affected facility partitions are rewritten. They are published atomically, so
    retrying an interrupted repair never decodes a name twice.
    """
    repaired_name = ungarble(col("full_name"))
    with index.change("repair-garbled-names") as draft:
        patient_table = draft["patient"]
        report_df = materialize(
            patient_table.read().select(
                "location_uuid",
                "patientid",
                "uuid",
                repaired_name.alias("full_name"),
                (~repaired_name.eqNullSafe(col("full_name"))).alias("repaired"),
            )
        )
        if affected_partitions := patient_table.partitions_of(
            report_df.filter("repaired")
        ):
            patient_table.rewrite(
                lambda df: df.withColumn("full_name", repaired_name),
                affected_partitions,
            )
    return report_df
