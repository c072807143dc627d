"""Per-site workload metrics. All sites load in one Spark plan, so job duration does not show per-site cost."""

from carefold.jobs.refresh import JOB_INPUTS
from carefold.jobs.run import Run
from carefold.operators.rows import create_literal_df
from carefold.sinks.schemas import DATA_TABLES, WORKLOAD_LOG
from carefold.sources.profiles import source_sizes


def log_workload(run: Run) -> None:
    """Log input sizes and output row counts for each site and data table of a finished refresh.

    Loaded and rejected counts are those collected during the write. Input sizes cover whole source
    tables, including voided rows, and each table is measured once for all jobs that read it.
    """
    results = {
        table: result for table, result in run.loads.items() if table in DATA_TABLES
    }
    if not results:
        return
    databases = sorted(
        {database for result in results.values() for database in result.loaded}
    )
    sizes = source_sizes(
        run.src,
        databases,
        sorted({source for table in results for source in JOB_INPUTS[table]}),
    )
    rows = []
    for table, result in results.items():
        for database, loaded_count in result.loaded.items():
            input_sizes = [
                size
                for source, size in sizes.get(database, {}).items()
                if source in JOB_INPUTS[table]
            ]
            facility = run.src.site_locations[database]
            input_totals = sum(size.rows for size in input_sizes), sum(
                size.bytes for size in input_sizes
            )
            output_counts = (
                (0, 0)
                if facility in run.withheld
                else (loaded_count, result.rejected[database])
            )
            rows.append(
                (database, table, facility, run.run_time, *input_totals, *output_counts)
            )
    run.index.workload_log.append(
        run.entry("workload"), create_literal_df(run.src.spark, rows, WORKLOAD_LOG.ddl)
    )
