"""String-only formats for exchanging facts and rosters with legacy systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from carefold import codes
from carefold.functions.dates import (
    DAY_FIRST_FORMAT,
    YEAR_FIRST_FORMAT,
    parse_day_first,
)
from carefold.plans import facts
from carefold.plans.programs import program_history
from carefold.runtime.concurrency import map_concurrently
from carefold.runtime.folders import Folder
from carefold.sinks.schemas import INDEX_TABLES
from carefold.sinks.tables import to_folder_name
from carefold.sources.landed import Sources

ROSTER_DATE_COLUMNS = ("birthdate", "data_inicio", "death_date")

# RFC 4180 CSV with all values quoted and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def facts_as_text(df: DataFrame, table: str) -> DataFrame:
    """Cast an index table's columns to strings, formatting dates year-first and replacing nulls with the sentinel."""

    def format_column(name: str, data_type: str) -> Column:
        value = (
            date_format(name, YEAR_FIRST_FORMAT)
            if data_type == "date"
            else col(name).cast("string")
        )
        return coalesce(value, lit(codes.SENTINEL_TEXT)).alias(name)

    return df.select(
        *(
            format_column(name, data_type)
            for name, data_type in INDEX_TABLES[table].types.items()
        )
    )


def write_export(df: DataFrame, table: str, export_dir: Folder) -> None:
    """Overwrite a table's CSV export, partitioned by facility."""
    text_df = facts_as_text(df, table).withColumn(
        "location", to_folder_name(col("location_uuid"))
    )
    writer = (
        text_df.hint("rebalance", "location")
        .write.mode("overwrite")
        .partitionBy("location")
    )
    writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS).csv(
        (export_dir / table).path
    )


def export_facts(src: Sources, export_dir: Folder) -> None:
    """Export all pickups, visits, viral loads and program states without rejecting any rows."""
    extracts = {kind.table: facts.extract(src, kind) for kind in facts.ALL_KINDS}
    extracts["patient_program"] = program_history(src)
    map_concurrently(
        src.spark,
        lambda table: write_export(extracts[table], table, export_dir),
        extracts,
    )


def read_export(export_dir: Folder, table: str) -> DataFrame:
    """Read a table's CSV export. Exports contain no nulls, so empty values are read as empty strings."""
    columns = INDEX_TABLES[table].names
    reader = export_dir.spark.read.schema(
        ", ".join(f"{name} string" for name in columns)
    )
    return (
        reader.options(multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS)
        .csv((export_dir / table).path)
        .fillna("")
    )


def roster_as_text(roster_df: DataFrame) -> DataFrame:
    """Format the roster's dates day-first, and encode ``death`` as ``1`` or an empty string."""
    formatted_dates = {
        name: date_format(name, DAY_FIRST_FORMAT) for name in ROSTER_DATE_COLUMNS
    }
    return roster_df.withColumns(
        {**formatted_dates, "death": when(col("death") == 1, "1").otherwise("")}
    )


def roster_from_text(staged_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`roster_as_text`, keeping each raw value in a column with a ``_text`` suffix."""
    raw_columns = {
        f"{name}_text": col(name) for name in (*ROSTER_DATE_COLUMNS, "death")
    }
    parsed_dates = {name: parse_day_first(col(name)) for name in ROSTER_DATE_COLUMNS}
    return staged_df.withColumns(raw_columns).withColumns(
        {**parsed_dates, "death": (col("death") != "").cast("int")}
    )
