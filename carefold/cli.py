"""Land the clinics' data, refresh the patient index, and run reports."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from carefold.catalog import QUERIES
from carefold.jobs import refresh
from carefold.jobs.bucketing import bucket_sources
from carefold.jobs.changed_sites import SourceChanges, refresh_changed
from carefold.jobs.delivery import deliver, import_text
from carefold.jobs.erasure import erase
from carefold.jobs.guard import MIN_ROW_RATIO, ShrinkGuard
from carefold.jobs.intake import refresh_from_backups
from carefold.jobs.landing import LandingZone, land_databases, land_dumps
from carefold.jobs.rollback import roll_back_facilities
from carefold.jobs.run import Run
from carefold.jobs.upgrade import upgrade_index
from carefold.jobs.workload import log_workload
from carefold.linkage.identity import master_identities
from carefold.linkage.registry import Registry
from carefold.reports.editions import ReportSnapshots
from carefold.runtime.folders import Folder
from carefold.runtime.session import build_session
from carefold.sinks.index import Index
from carefold.sinks.schemas import DATA_TABLES, INDEX_TABLES
from carefold.sinks.versions import Store
from carefold.sources.dumps import read_site_list
from carefold.sources.jdbc import Database
from carefold.sources.landed import Sources
from carefold.sources.schemas import LANDED_TABLES, Schema

log = logging.getLogger(__name__)

_CONNECTION_HELP = (
    'JSON file of JDBC options with a "url"; passwords do not belong on a command line'
)
_CHANGED_HELP = "skip the facilities whose sources are unchanged"

_QUERY_ARGUMENTS = {
    "cut_off": {"type": date.fromisoformat, "help": "reporting date"},
    "first_month": {
        "type": date.fromisoformat,
        "help": "first month of a monthly report",
    },
    "last_observed": {
        "type": date.fromisoformat,
        "help": "last day on which pickups count",
    },
    "training_end": {
        "type": date.fromisoformat,
        "help": "day before which a model learns",
    },
    "since": {"type": datetime.fromisoformat, "help": "start of the changes to merge"},
    "since_version": {"type": int, "help": "version of the index to compare with"},
    "as_of": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days of the editions to publish",
    },
    "months": {
        "type": int,
        "help": "length of the period that is compared or extracted",
    },
    "databases": {"nargs": "+", "help": "the databases concerned"},
    "least_share": {
        "type": float,
        "help": "share of its stored rows that a facility's load must reach",
    },
    "regardless": {"nargs": "+", "help": "facilities to load even if they have shrunk"},
}


def _load_database_config(connection_file: str, name: str = "") -> Database:
    options = json.loads(Path(connection_file).read_text(encoding="utf-8"))
    url, namespace = (
        options.pop(key, "").replace("{database}", name) for key in ("url", "namespace")
    )
    return Database(url, options, namespace or None)


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    zone = LandingZone(spark, args.source)
    databases = read_site_list(spark, args.site_list)
    if args.dumps:
        land_dumps(
            zone, Folder(spark, args.dumps), databases, args.run_time, args.tables
        )
    else:
        connections = {
            name: _load_database_config(args.connection, name) for name in databases
        }
        land_databases(zone, connections, args.tables, args.run_time)


def _cmd_bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = bucket_sources(Sources(spark, args.source), args.database, args.buckets)
    log.info("read the snapshot with --source %s", snapshot.root)


def _build_shrink_guard(args: argparse.Namespace) -> refresh.ReviewHook | None:
    log.info(
        "to resume this run, repeat the command with --run-time %s",
        args.run_time.isoformat(),
    )
    return ShrinkGuard(args.least_share, args.regardless) if args.least_share else None


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    src = Sources(spark, args.source)
    index = Index(spark, args.index)
    refresh.validate_request(src, args.jobs)
    if args.inherit:
        index.inherit(src["old_index"], DATA_TABLES)
    if args.sites:
        src = src.facilities_of(args.sites)
    run = refresh.exclude_invalid_sites(
        Run(src, index, args.run_time, args.cut_off or args.run_time.date()), args.jobs
    )
    if args.changed_only:
        completed_run = refresh_changed(
            run, SourceChanges(run), _build_shrink_guard(args)
        )
    else:
        completed_run = refresh.refresh(
            run, args.jobs, review=_build_shrink_guard(args)
        )
    if args.log_workload:
        log_workload(completed_run)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    backups = Folder(spark, args.backups)
    databases = read_site_list(spark, args.site_list)
    zone = LandingZone(spark, args.source)
    index = Index(spark, args.index)
    times = args.run_time, args.cut_off or args.run_time.date()
    completed_run = refresh_from_backups(
        backups,
        databases,
        zone,
        index,
        *times,
        _build_shrink_guard(args),
        args.changed_only,
    )
    if args.log_workload:
        log_workload(completed_run)


def _cmd_import(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = [Folder(spark, path) for path in args.files]
    index = Index(spark, args.index)
    tiebreakers = Schema(
        {
            name: dtype or "string"
            for name, _, dtype in (spec.partition(":") for spec in args.prefer)
        }
    )
    outcomes_df = import_text(
        folders, index, args.table, args.run_time, args.unique_key, tiebreakers
    )
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show(truncate=False)


def _cmd_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(Folder(spark, args.folder))
    if args.superseded is not None:
        for path in store.superseded_folders(args.superseded):
            print(path)
        return
    for version in store.history.numbers():
        published_at = store.history.file(version).modified_at()
        print(
            f"{version:6}  {published_at:%Y-%m-%d %H:%M:%S}  {store.history.version(version).name}"
        )


def _cmd_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    roll_back_facilities(
        Index(spark, args.index), args.facilities, args.to_version, args.run_time
    )


def _cmd_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    matches = (
        Index(spark, args.index)
        .at(args.version)
        .rows_of_people(spark.read.parquet(args.request), args.tables)
    )
    for table, df in matches.items():
        df.write.parquet(f"{args.output}/{table}")


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> None:
    index = Index(spark, args.index).at(args.version)
    for table in args.tables:
        index[table].read().write.parquet(
            f"{args.output}/{table}", partitionBy=index[table].partition_by
        )


def _cmd_upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    upgrade_index(Folder(spark, args.index))


def _cmd_update_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    Registry(spark, args.registry).update(
        master_identities(Sources(spark, args.source))
    )


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erase(Index(spark, args.index), spark.read.parquet(args.request))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    index = Index(spark, args.index).at()
    database = _load_database_config(args.connection)
    run_time = datetime.now()
    for table in args.tables:
        deliver(index[table].read(), database, table, index.rejects, run_time)


def _cmd_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    ReportSnapshots(Folder(spark, args.target)).publish(
        Sources(spark, args.source, args.sites), args.as_of or date.today()
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    params = inspect.signature(query).parameters
    dir_param = next(
        (name for name in params if name.endswith("_dir") and name != "source_dir"),
        "folder",
    )
    arg_values = {
        dir_param: args.folder,
        **{name: getattr(args, name) for name in _QUERY_ARGUMENTS},
    }
    kwargs = {name: value for name, value in arg_values.items() if value is not None}
    if unknown_args := kwargs.keys() - params.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown_args))}")
    if "run_time" in params and args.folder:
        kwargs["run_time"] = args.run_time
    result_df = query(spark, args.source, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """Build the parent parsers for the shared run time, source, index and load options."""
    time_parent = argparse.ArgumentParser(add_help=False)
    time_parent.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="time that identifies the run in the logs; default: now",
    )
    source_parent = argparse.ArgumentParser(add_help=False, parents=[time_parent])
    source_parent.add_argument(
        "--source",
        required=True,
        help="folder of the landed source tables, or catalog:DATABASE",
    )
    index_parent = argparse.ArgumentParser(add_help=False)
    index_parent.add_argument("--index", required=True, help="folder of the index")
    load_parent = argparse.ArgumentParser(
        add_help=False, parents=[source_parent, index_parent]
    )
    load_parent.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        help="date of the roster; default: that of the run",
    )
    load_parent.add_argument(
        "--least-share", default=MIN_ROW_RATIO, **_QUERY_ARGUMENTS["least_share"]
    )
    load_parent.add_argument(
        "--regardless", default=(), **_QUERY_ARGUMENTS["regardless"]
    )
    load_parent.add_argument(
        "--log-workload",
        action="store_true",
        help="also log the rows and bytes of each site",
    )
    return time_parent, source_parent, index_parent, load_parent


def _build_parser() -> argparse.ArgumentParser:
    time_parent, source_parent, index_parent, load_parent = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="carefold", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    land_parser = commands.add_parser(
        "land",
        parents=[source_parent],
        help="copy the clinics' tables into the source folder",
    )
    land_parser.add_argument(
        "--site-list", required=True, help="text file with one database name per line"
    )
    input_group = land_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--dumps", help="folder of text dumps, as <database>/<table>/*.csv"
    )
    input_group.add_argument(
        "--connection",
        help=f"{_CONNECTION_HELP}. {{database}} stands for each site's name",
    )
    land_parser.add_argument(
        "--tables", nargs="+", choices=LANDED_TABLES, default=list(LANDED_TABLES)
    )
    land_parser.set_defaults(action=_cmd_land)

    bucket_parser = commands.add_parser(
        "bucket",
        parents=[source_parent],
        help="snapshot the sources as bucketed catalog tables",
    )
    bucket_parser.add_argument(
        "--database",
        required=True,
        help="database in Spark's catalog that takes the new tables",
    )
    bucket_parser.add_argument(
        "--buckets",
        required=True,
        type=int,
        help="about one per 256 MB of observations",
    )
    bucket_parser.set_defaults(action=_cmd_bucket)

    refresh_parser = commands.add_parser(
        "refresh",
        parents=[load_parent],
        help="refresh the index from the source folder",
    )
    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--jobs", nargs="+", choices=refresh.JOBS, default=list(refresh.JOBS)
    )
    scope_group.add_argument("--changed-only", action="store_true", help=_CHANGED_HELP)
    refresh_parser.add_argument(
        "--sites", nargs="+", help="refresh only these databases"
    )
    refresh_parser.add_argument(
        "--inherit",
        action="store_true",
        help="start missing tables from the source's old_index",
    )
    refresh_parser.set_defaults(action=_cmd_refresh)

    ingest_parser = commands.add_parser(
        "ingest",
        parents=[load_parent],
        help="land backups in the source folder, then refresh",
    )
    ingest_parser.add_argument(
        "--site-list", required=True, help="text file with one database name per line"
    )
    ingest_parser.add_argument(
        "--backups",
        required=True,
        help="folder of text dumps, as <database>/<table>/*.csv",
    )
    ingest_parser.add_argument(
        "--changed-only", action="store_true", help=_CHANGED_HELP
    )
    ingest_parser.set_defaults(action=_cmd_ingest)

    import_parser = commands.add_parser(
        "import",
        parents=[time_parent, index_parent],
        help="add all-text extracts to an index table",
    )
    import_parser.add_argument("--table", required=True, choices=DATA_TABLES)
    import_parser.add_argument(
        "--files",
        required=True,
        nargs="+",
        help="files, or folders whose files share a header",
    )
    import_parser.add_argument(
        "--unique-key",
        nargs="+",
        default=["uuid"],
        help="columns that no two rows may share",
    )
    import_parser.add_argument(
        "--prefer",
        nargs="*",
        default=[],
        metavar="COLUMN[:TYPE]",
        help="the lowest wins a key",
    )
    import_parser.set_defaults(action=_cmd_import)

    versions_parser = commands.add_parser(
        "versions", help="list the versions of an index, or of another job's folder"
    )
    versions_parser.add_argument("folder")
    versions_parser.add_argument(
        "--superseded",
        type=int,
        metavar="N",
        help="list the folders that the last N do not need",
    )
    versions_parser.set_defaults(action=_cmd_versions)

    rollback_parser = commands.add_parser(
        "take-back",
        parents=[time_parent, index_parent],
        help="return facilities to an earlier version",
    )
    rollback_parser.add_argument(
        "--facilities", required=True, nargs="+", metavar="LOCATION_UUID"
    )
    rollback_parser.add_argument("--to-version", required=True, type=int)
    rollback_parser.set_defaults(action=_cmd_rollback)

    lookup_parser = commands.add_parser(
        "look-up",
        parents=[index_parent],
        help="fetch some people's rows from the index",
    )
    lookup_parser.add_argument(
        "--request", required=True, help="Parquet table with a patient_uuid column"
    )
    lookup_parser.set_defaults(action=_cmd_lookup)

    export_parser = commands.add_parser(
        "export",
        parents=[index_parent],
        help="copy one version as plain Parquet tables",
    )
    export_parser.set_defaults(action=_cmd_export)
    for subparser, tables in (
        (lookup_parser, DATA_TABLES),
        (export_parser, INDEX_TABLES),
    ):
        subparser.add_argument(
            "--tables", nargs="+", choices=tables, default=list(tables)
        )
        subparser.add_argument("--version", type=int, help="default: the latest")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder that gets a new Parquet table for each table",
        )

    upgrade_parser = commands.add_parser(
        "upgrade",
        parents=[index_parent],
        help="give versions to an index that has none",
    )
    upgrade_parser.set_defaults(action=_cmd_upgrade)

    registry_parser = commands.add_parser(
        "number",
        parents=[source_parent],
        help="update the registry of permanent person numbers",
    )
    registry_parser.add_argument(
        "--registry", required=True, help="folder of the registry"
    )
    registry_parser.set_defaults(action=_cmd_update_registry)

    erase_parser = commands.add_parser(
        "erase",
        parents=[index_parent],
        help="remove people from all versions and later loads",
    )
    erase_parser.add_argument(
        "--request", required=True, help="Parquet table with a patient_uuid column"
    )
    erase_parser.set_defaults(action=_cmd_erase)

    publish_parser = commands.add_parser(
        "publish",
        parents=[index_parent],
        help="copy index tables to a relational database",
    )
    publish_parser.add_argument("--connection", required=True, help=_CONNECTION_HELP)
    publish_parser.add_argument(
        "--tables", nargs="+", choices=INDEX_TABLES, default=list(INDEX_TABLES)
    )
    publish_parser.set_defaults(action=_publish)

    reports_parser = commands.add_parser(
        "reports",
        parents=[source_parent],
        help="store a dated edition of the main reports",
    )
    reports_parser.add_argument(
        "--target", required=True, help="folder of the editions"
    )
    reports_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day of the edition; default: today"
    )
    reports_parser.add_argument(
        "--sites", nargs="+", help="report only on these databases"
    )
    reports_parser.set_defaults(action=_cmd_reports)

    query_parser = commands.add_parser(
        "query", parents=[source_parent], help="run a dataset, report, check or model"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--folder",
        help="the query's index, export or stream folder; default: a scratch folder",
    )
    for name, option in _QUERY_ARGUMENTS.items():
        query_parser.add_argument(f"--{name.replace('_', '-')}", **option)
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    query_parser.set_defaults(action=_cmd_query)

    commands.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 if the request or its input is invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carefold").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except ValueError as exc:
        log.error("%s", exc)
        return 2
    return 0
