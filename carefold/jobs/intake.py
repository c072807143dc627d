"""End-to-end ingestion of site backup files into the index."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, rtrim, substring_index

from carefold import codes
from carefold.jobs import refresh
from carefold.jobs.changed_sites import SourceChanges, refresh_changed
from carefold.jobs.landing import LandingZone, land_dumps
from carefold.jobs.run import Run
from carefold.runtime.folders import Folder
from carefold.sinks.index import Index
from carefold.sources.landed import Sources


def refresh_from_backups(
    backup_dir: Folder,
    databases: Sequence[str],
    landing_zone: LandingZone,
    index: Index,
    run_time: datetime,
    cut_off: date,
    review: refresh.ReviewHook | None = None,
    changed_only: bool = False,
) -> Run:
    """Land the given databases' backups, refresh the whole index from one landing zone version, and return the run.

    A database without a complete backup falls back to its previously landed data. Rerunning with the
    same ``run_time`` resumes an interrupted job from where it stopped. With ``changed_only``, the
    refresh is incremental, so the cost of a nightly run scales with the sites that sent a new backup.
    """
    land_dumps(landing_zone, backup_dir, databases, run_time)
    src = Sources(landing_zone.spark, landing_zone.root.path, databases)
    refresh.validate_request(src, refresh.JOBS)
    run = refresh.exclude_invalid_sites(Run(src, index, run_time, cut_off))
    return (
        refresh_changed(run, SourceChanges(run), review)
        if changed_only
        else refresh.refresh(run, review=review)
    )


def summarize_sites(landing_zone: LandingZone, index: Index) -> DataFrame:
    """Return each site's landed ``backup`` folder name, landed row counts, and its facility's index row counts."""
    src = Sources(landing_zone.spark, landing_zone.root.path)
    index = index.at()
    backup_name = substring_index(rtrim("backup", lit("/")), "/", -1).alias("backup")
    origins_df = (
        landing_zone.at(src.landed.state.number)
        .origins.read()
        .select("source_db", backup_name)
    )
    active_count = count_if(col("activo_33_dia") == codes.ACTIVE).alias("active")
    count_dfs = [
        src["encounter"].groupBy("source_db").agg(count("*").alias("encounters")),
        src["obs"].groupBy("source_db").agg(count("*").alias("observations")),
        index["patient"]
        .read()
        .groupBy("location_uuid")
        .agg(count("*").alias("patients"), active_count),
        index["drug_pickup"]
        .read()
        .groupBy("location_uuid")
        .agg(count("*").alias("pickups")),
    ]
    summary_df = src.tag_site(origins_df)
    for count_df in count_dfs:
        summary_df = summary_df.join(count_df, count_df.columns[0], "left")
    return summary_df.drop("location_uuid").fillna(0)
