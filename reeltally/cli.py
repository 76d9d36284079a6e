"""Command-line interface with one subcommand per job, plus `report` for running queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.dashboard.choices import Selection
from reeltally.plans.dashboard.published import Dashboard
from reeltally.plans.extraction.job import Landing, extract
from reeltally.plans.extraction.landed_files import export_files, import_files
from reeltally.plans.loading.archive import Archive, archive_unwatched, restore_channels
from reeltally.plans.loading.bulk import load_folder
from reeltally.plans.loading.compaction import SMALL_FILE_BYTES, compact_warehouse
from reeltally.plans.loading.external import HISTORIES, export_tables
from reeltally.plans.loading.strict import load_strictly
from reeltally.plans.loading.upkeep import reload_table, repair_days
from reeltally.plans.marts.exposure import audit_exposure
from reeltally.plans.marts.incremental import (
    publish_video_mart_by_day,
    refresh_video_mart,
    update_marts,
)
from reeltally.plans.marts.long_marts import changes_between
from reeltally.plans.marts.pseudonyms import PseudonymStore
from reeltally.plans.marts.publish import publish_warehouse
from reeltally.plans.refresh import refresh
from reeltally.queries import all_queries
from reeltally.schemas import (
    ACTUALS,
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_EVOLUTION,
    CHANNEL_MART,
    DASHBOARD_SELECTIONS,
    EVOLUTION,
    FACT_TABLES,
    LANDED_TABLES,
    STOP_WORDS,
    VIDEO_MART,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WAREHOUSE_TABLES,
    WATCHLISTS,
)
from reeltally.session import build_session
from reeltally.sources import jdbc
from reeltally.sources.buckets import read_bucket_count, find_bucketed_database
from reeltally.sources.bundles import BundleFolder, read_bundles
from reeltally.sources.marts import MartStore
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.bundles import (
    ChannelDeltasJob,
    ChannelTotalsJob,
    BundleIngestJob,
    NewVideosJob,
)
from reeltally.streaming.job import StreamJob
from reeltally.streaming.responses import (
    FetchHealthJob,
    ListingMatchJob,
    LiveSnapshotsJob,
)

MAX_DISPLAY_ROWS = 200

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SAVE_ARG = {
    "metavar": "PATH",
    "help": "a new folder in which to write the result as Parquet",
}
_TABLES = {table.name: table for table in WAREHOUSE_TABLES}
_PATH_ARG_HELP = {
    "landing": "the folder in which input lands",
    "bundles": "the folder of dated bundles",
    "warehouse": "the folder of the four warehouse tables",
    "marts": "the folder of published marts",
    "quarantine": "the folder in which rejects are set aside",
    "tables": "the folder of Parquet tables to read, such as a warehouse",
    "output": "the folder for the job's tables and checkpoint",
    "files": "the folder of plain JSON files; to import, also a single watchlist file",
    "archive": "the folder of archived channels",
}
# Filter options accepted by charts and queries, keyed by parameter name.
_FILTER_ARGS = {
    "day": {**_DATE_ARG, "help": "the day to show; by default the latest"},
    "channels": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the names of the channels to show; by default all",
    },
    "metric": {"help": "the channel counter to show, such as views or subscribers"},
    "analysis_type": {
        "choices": [ACTUALS, EVOLUTION],
        "help": "whether to show levels or changes",
    },
}
_QUERY_ARGS = _FILTER_ARGS | {"video_id": {"help": "the video to look up"}}
_FILTER_OPTION_LISTS = ("channel-names", "days")
_WORD_CLOUD_CHARTS = ("word-clouds", "all-charts")
_CHARTS = ("channel-lines", "channel-bubbles", "video-bubbles", *_WORD_CLOUD_CHARTS)
_LONG_MARTS = {"channel": CHANNEL_MART, "video": VIDEO_MART}
_DICTIONARIES_ARG = {
    "metavar": "PATH",
    "help": "a private folder that keeps pseudonyms stable",
}
# Streaming jobs whose tables store change records that are merged on read.
_MERGING_JOBS = ("live-snapshots", "fetch-health", "listing-matches")
# Streaming job name -> (description, *path arguments required in addition to `landing` and `output`).
_STREAM_JOBS = {
    "ingest-channels": (
        "Load arriving channel rows into the warehouse.",
        "warehouse",
        "quarantine",
    ),
    "ingest-videos": (
        "Load arriving video rows into the warehouse.",
        "warehouse",
        "quarantine",
    ),
    "new-videos": ("Announce each unknown video once.", "warehouse"),
    "channel-deltas": (
        "Keep the changes between channel snapshots current.",
        "warehouse",
    ),
    "channel-totals": ("Keep each channel's daily video totals current.",),
    "live-snapshots": (
        "Keep the day's video counters current from the responses.",
        "quarantine",
    ),
    "fetch-health": ("Count good, empty and failed responses per quarter of an hour.",),
    "listing-matches": ("Show which listed videos still wait for their details.",),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(args.master), args)


def _create_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse, preserving existing data by default."""
    warehouse = Warehouse(spark, args.database, args.warehouse).create(
        args.drop, args.buckets
    )
    if args.history:
        for table, history_df in read_tables(
            spark, args.history, WAREHOUSE_TABLES
        ).items():
            warehouse[table].append_unseen(history_df)


def _import_files(spark: SparkSession, args: Namespace) -> None:
    """Import watchlists and responses from plain JSON files."""
    import_files(
        spark, args.files, args.landing, _get_quarantine(spark, args), args.day
    )


def _export_files(spark: SparkSession, args: Namespace) -> None:
    """Export watchlists and responses as plain JSON files."""
    export_files(read_tables(spark, args.landing, LANDED_TABLES), args.files)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract watchlists and landed responses into one bundle per run date."""
    landing = Landing(spark, args.landing, args.day)
    extract(
        landing,
        BundleFolder(spark, args.bundles),
        _get_quarantine(spark, args),
        args.channels_only,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append new, valid bundle rows to the warehouse."""
    _show(
        load_folder(
            args.bundles,
            _open_warehouse(spark, args),
            _get_quarantine(spark, args),
            args.facts_only,
            args.days,
        )
    )


def _load_strict(spark: SparkSession, args: Namespace) -> None:
    """Load all of each bundle's fact rows, or reject the entire bundle."""
    bundle_dfs = read_bundles(spark, args.bundles, FACT_TABLES, args.days)
    _show(
        load_strictly(
            bundle_dfs, _open_warehouse(spark, args), _get_quarantine(spark, args)
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish all four marts."""
    marts = MartStore(spark, args.marts)
    publish_warehouse(
        _open_warehouse(spark, args),
        marts,
        args.pseudonyms,
        _get_pseudonym_store(spark, args),
    )


def _update_marts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the four marts from the warehouse, rewriting only the days that changed."""
    update_marts(
        _open_warehouse(spark, args),
        MartStore(spark, args.marts),
        _get_pseudonym_store(spark, args),
    )


def _list_changes(spark: SparkSession, args: Namespace) -> None:
    """List the changes to a long-format mart since an earlier release."""
    marts = MartStore(spark, args.marts)
    _save_or_show(
        changes_between(
            marts.release(args.since), marts.current(), _LONG_MARTS[args.mart]
        ),
        args,
    )


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll the marts back to an earlier release without copying data."""
    MartStore(spark, args.marts).roll_back(args.to)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List mart directories that are safe to delete because no retained release references them."""
    for path in MartStore(spark, args.marts).superseded(args.keep):
        print(path)


def _audit_exposure(spark: SparkSession, args: Namespace) -> None:
    """Show which channels can be re-identified from published dates and video durations."""
    _save_or_show(audit_exposure(MartStore(spark, args.marts)), args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract, load and update the marts in one run."""
    refresh(
        Landing(spark, args.landing, args.day),
        BundleFolder(spark, args.bundles),
        _open_warehouse(spark, args),
        MartStore(spark, args.marts),
        _get_quarantine(spark, args),
        waiting=read_bundles(spark, args.waiting) if args.waiting else None,
        pseudonymize=args.pseudonyms,
        dictionaries=_get_pseudonym_store(spark, args),
    )


def _publish_video_mart(spark: SparkSession, args: Namespace) -> None:
    """Publish the video mart partitioned by day with real ids, or refresh only the data affected by the given days."""
    tables = _open_warehouse(spark, args).read()
    marts = MartStore(spark, args.marts)
    if args.days:
        refresh_video_mart(
            tables[VIDEO_VARIABLES], tables[VIDEO_STATICS], args.days, marts
        )
    else:
        publish_video_mart_by_day(tables[VIDEO_VARIABLES], tables[VIDEO_STATICS], marts)


def _delete_days(spark: SparkSession, args: Namespace) -> None:
    """Delete the given days from a fact table."""
    _open_warehouse(spark, args)[_TABLES[args.table]].delete_days(args.days)


def _repair_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a fact table's stored days that also appear in the bundles."""
    table = _TABLES[args.table]
    bundle_df = read_bundles(spark, args.bundles, [table])[table]
    repair_days(
        bundle_df, _open_warehouse(spark, args)[table], _get_quarantine(spark, args)
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Truncate a fact table and reload it from the bundles."""
    table = _TABLES[args.table]
    bundle_df = read_bundles(spark, args.bundles, [table])[table]
    reload_table(
        bundle_df, table, _open_warehouse(spark, args), _get_quarantine(spark, args)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left in the warehouse by repeated loads."""
    compact_warehouse(_open_warehouse(spark, args), small_bytes=args.small_bytes)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move channels that are not on any watchlist from the warehouse to the archive."""
    watchlists_df = read_table(spark, args.landing, WATCHLISTS)
    archive = Archive(spark, args.archive)
    archive_unwatched(
        watchlists_df,
        _open_warehouse(spark, args),
        archive,
        _get_quarantine(spark, args),
        args.strict,
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Move archived channels back into the warehouse."""
    restore_channels(
        args.channel_ids, _open_warehouse(spark, args), Archive(spark, args.archive)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse tables to the JDBC database configured in the Spark session."""
    export_tables(_open_warehouse(spark, args).read(), _get_external_database(spark))


def _query_database(spark: SparkSession, args: Namespace) -> None:
    """Run a history query or custom SQL on the configured JDBC database."""
    database = _get_external_database(spark)
    if args.history:
        _save_or_show(HISTORIES[args.history](database), args)
    else:
        partition_kwargs = {"spread": range(*args.between)} if args.between else {}
        _save_or_show(database.query(args.sql, args.split_by, **partition_kwargs), args)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the landing directory, resuming from its checkpoint."""
    checkpoint_dir = f"{args.output}/_checkpoints/{args.job}"
    job = _build_stream_job(spark, args)
    if args.result:
        _save_or_show(job.read(args.days), args)
    else:
        job.start(
            spark, args.landing, checkpoint_dir, args.every, args.files_per_batch
        ).awaitTermination()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    match args.job:
        case "ingest-channels":
            return BundleIngestJob(
                BUNDLE_CHANNELS,
                _open_warehouse(spark, args),
                _get_quarantine(spark, args),
            )
        case "ingest-videos":
            return BundleIngestJob(
                BUNDLE_VIDEOS,
                _open_warehouse(spark, args),
                _get_quarantine(spark, args),
            )
        case "new-videos":
            return NewVideosJob(
                spark,
                args.output,
                known=_open_warehouse(spark, args)[VIDEO_STATICS].read(),
            )
        case "channel-deltas":
            job = ChannelDeltasJob(spark, args.output)
            job.begin_with(_open_warehouse(spark, args)[CHANNEL_EVOLUTION].read())
            return job
        case "channel-totals":
            return ChannelTotalsJob(spark, args.output)
        case "live-snapshots":
            return LiveSnapshotsJob(spark, args.output, _get_quarantine(spark, args))
        case "fetch-health":
            return FetchHealthJob(spark, args.output)
        case "listing-matches":
            return ListingMatchJob(spark, args.output)
    raise ValueError(f"there is no streaming job {args.job}")


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a query and show its first rows or save the full result."""
    query = all_queries()[args.query]
    query_kwargs = _get_provided_args(args, _QUERY_ARGS)
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.query} takes no {' or '.join(sorted(unsupported_args))}"
        )
    if read_bucket_count(spark, args.tables) and not find_bucketed_database(
        spark, args.tables
    ):
        Warehouse(spark, args.database, args.tables).open()
    _save_or_show(query(spark, args.tables, **query_kwargs), args)


def _query_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Query dashboard chart data or filter options using only the published marts."""
    query = getattr(
        Dashboard(MartStore(spark, args.marts)), args.chart.replace("-", "_")
    )
    filters = _get_provided_args(args, _FILTER_ARGS)
    query_kwargs = {}
    if args.selections and filters:
        raise SystemExit("give either saved selections or choices")
    if args.chart in _CHARTS:
        selections_df = args.selections and read_table(
            spark, args.selections, DASHBOARD_SELECTIONS
        )
        query_kwargs["requests"] = selections_df or Selection(**filters)
    if args.chart in _WORD_CLOUD_CHARTS and args.stop_words:
        query_kwargs["stop_words"] = read_table(spark, args.stop_words, STOP_WORDS)
    _save_or_show(query(**query_kwargs), args)


def _get_provided_args(args: Namespace, names: Iterable[str]) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        _show(df)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse).open()


def _get_external_database(spark: SparkSession) -> jdbc.Database:
    database = jdbc.Database.configured(spark)
    if database is None:
        raise SystemExit(f"set {jdbc.CONFIG_PREFIX}.url to the database")
    return database


def _get_quarantine(spark: SparkSession, args: Namespace) -> Quarantine:
    return Quarantine(spark, args.quarantine)


def _get_pseudonym_store(spark: SparkSession, args: Namespace) -> PseudonymStore | None:
    return PseudonymStore(spark, args.dictionaries) if args.dictionaries else None


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltally", description="Daily snapshot analytics for video channels."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default the one submitted to",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_daily_commands(subparsers)
    _add_maintenance_commands(subparsers)
    _add_mart_commands(subparsers)
    _add_import_export_commands(subparsers)
    _add_stream_commands(subparsers)

    subparsers.add_parser(
        "queries", help="List the queries that `report` can run."
    ).set_defaults(run=None)
    report_parser = _add_command(subparsers, "report", _run_report, "tables")
    report_parser.add_argument("query", choices=list(all_queries()), metavar="QUERY")
    dashboard_parser = _add_command(subparsers, "dashboard", _query_dashboard, "marts")
    dashboard_parser.add_argument("chart", choices=[*_CHARTS, *_FILTER_OPTION_LISTS])
    dashboard_parser.add_argument(
        "--selections",
        metavar="PATH",
        help="the folder with saved selections, to answer them all",
    )
    dashboard_parser.add_argument(
        "--stop-words",
        metavar="PATH",
        help="the folder with the stop_words table, for word clouds",
    )
    for subparser, arg_specs in (
        (report_parser, _QUERY_ARGS),
        (dashboard_parser, _FILTER_ARGS),
    ):
        subparser.add_argument("--save", **_SAVE_ARG)
        for name, options in arg_specs.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **options)
    return parser


def _add_daily_commands(subparsers) -> None:
    refresh_parser = _add_command(
        subparsers,
        "refresh",
        _refresh,
        "landing",
        "bundles",
        "warehouse",
        "marts",
        "quarantine",
    )
    refresh_parser.add_argument(
        "--waiting",
        metavar="PATH",
        help="another folder of bundles, to be loaded first",
    )

    extract_parser = _add_command(
        subparsers, "extract", _extract, "landing", "bundles", "quarantine"
    )
    extract_parser.add_argument(
        "--channels-only", action="store_true", help="leave the videos out"
    )
    for subparser in (refresh_parser, extract_parser):
        subparser.add_argument(
            "--day", **_DATE_ARG, help="the one run day to extract; by default all"
        )

    load_parser = _add_command(
        subparsers, "load", _load, "bundles", "warehouse", "quarantine"
    )
    load_parser.add_argument(
        "--facts-only",
        action="store_true",
        help="leave channel details and video statics alone",
    )
    for subparser in (
        load_parser,
        _add_command(
            subparsers,
            "load-strict",
            _load_strict,
            "bundles",
            "warehouse",
            "quarantine",
        ),
    ):
        subparser.add_argument(
            "--days",
            nargs="+",
            **_DATE_ARG,
            help="the days of the bundles to load; by default all",
        )

    for subparser in (
        refresh_parser,
        _add_command(subparsers, "publish", _publish, "warehouse", "marts"),
    ):
        privacy_group = subparser.add_mutually_exclusive_group()
        privacy_group.add_argument(
            "--no-pseudonyms",
            dest="pseudonyms",
            action="store_false",
            help="publish real values",
        )
        privacy_group.add_argument("--dictionaries", **_DICTIONARIES_ARG)


def _add_mart_commands(subparsers) -> None:
    _add_command(
        subparsers, "update", _update_marts, "warehouse", "marts"
    ).add_argument("--dictionaries", **_DICTIONARIES_ARG)

    changes_parser = _add_command(subparsers, "changes", _list_changes, "marts")
    changes_parser.add_argument("mart", choices=list(_LONG_MARTS))
    changes_parser.add_argument(
        "--since",
        required=True,
        type=int,
        metavar="N",
        help="the number of the earlier release",
    )
    for subparser in (
        changes_parser,
        _add_command(subparsers, "audit-exposure", _audit_exposure, "marts"),
    ):
        subparser.add_argument("--save", **_SAVE_ARG)

    rollback_parser = _add_command(subparsers, "roll-back", _roll_back, "marts")
    rollback_parser.add_argument(
        "--to",
        required=True,
        type=int,
        metavar="N",
        help="the number of the release to restore",
    )
    superseded_parser = _add_command(
        subparsers, "superseded", _list_superseded, "marts"
    )
    superseded_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        metavar="N",
        help="how many of the newest releases to keep",
    )

    video_mart_parser = _add_command(
        subparsers, "video-mart", _publish_video_mart, "warehouse", "marts"
    )
    video_mart_parser.add_argument(
        "--days",
        nargs="+",
        **_DATE_ARG,
        help="the days loaded or deleted since the mart was current",
    )


def _add_maintenance_commands(subparsers) -> None:
    create_parser = _add_command(subparsers, "create", _create_warehouse, "warehouse")
    create_parser.add_argument(
        "--drop", action="store_true", help="first drop all four tables with their rows"
    )
    create_parser.add_argument(
        "--history", metavar="PATH", help="a folder with the four tables to move in"
    )
    create_parser.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="keep a new warehouse in buckets by channel and video",
    )

    delete_parser = _add_command(subparsers, "delete-days", _delete_days, "warehouse")
    delete_parser.add_argument(
        "--days", nargs="+", required=True, **_DATE_ARG, help="the days to remove"
    )
    repair_parser = _add_command(
        subparsers, "repair-days", _repair_days, "bundles", "warehouse", "quarantine"
    )
    for subparser in (
        delete_parser,
        repair_parser,
        _add_command(
            subparsers, "reload", _reload, "bundles", "warehouse", "quarantine"
        ),
    ):
        subparser.add_argument(
            "--table", required=True, choices=[table.name for table in FACT_TABLES]
        )

    compact_parser = _add_command(subparsers, "compact", _compact, "warehouse")
    compact_parser.add_argument(
        "--small-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="merge files below this mean size",
    )

    archive_parser = _add_command(
        subparsers, "archive", _archive, "landing", "warehouse", "archive", "quarantine"
    )
    archive_parser.add_argument(
        "--strict",
        action="store_true",
        help="move nothing if a watchlist is unreadable",
    )
    restore_parser = _add_command(
        subparsers, "restore", _restore, "warehouse", "archive"
    )
    restore_parser.add_argument("channel_ids", nargs="+", metavar="CHANNEL_ID")


def _add_import_export_commands(subparsers) -> None:
    import_parser = _add_command(
        subparsers, "import-files", _import_files, "files", "landing", "quarantine"
    )
    import_parser.add_argument(
        "--day",
        **_DATE_ARG,
        help="the run day of responses that name none; by default that of their time",
    )
    _add_command(subparsers, "export-files", _export_files, "landing", "files")
    _add_command(subparsers, "export", _export, "warehouse")

    query_parser = _add_command(subparsers, "query-database", _query_database)
    statement_group = query_parser.add_mutually_exclusive_group(required=True)
    statement_group.add_argument(
        "--history",
        choices=list(HISTORIES),
        help="the snapshots with what describes them",
    )
    statement_group.add_argument(
        "--sql", help="a SELECT statement in the database's dialect"
    )
    query_parser.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="an integer column by which to read the result in parallel",
    )
    query_parser.add_argument(
        "--between",
        nargs=2,
        type=int,
        metavar="N",
        help="its usual range, unless it is a checksum",
    )
    query_parser.add_argument("--save", **_SAVE_ARG)


def _add_stream_commands(subparsers) -> None:
    job_subparsers = subparsers.add_parser(
        "stream", help=_run_stream.__doc__
    ).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (purpose, *path_args) in _STREAM_JOBS.items():
        job_parser = _add_command(
            job_subparsers,
            name,
            _run_stream,
            "landing",
            "output",
            *path_args,
            purpose=purpose,
        )
        job_parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes'; by default catch up",
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
        job_parser.set_defaults(result=False)
        if name in _MERGING_JOBS:
            job_parser.add_argument(
                "--result",
                action="store_true",
                help="give the current result instead of running",
            )
            job_parser.add_argument(
                "--days",
                nargs="+",
                **_DATE_ARG,
                help="the days of the result; by default all",
            )
            job_parser.add_argument("--save", **_SAVE_ARG)


def _add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *path_args: str,
    purpose: str | None = None,
) -> ArgumentParser:
    subparser = subparsers.add_parser(
        name, help=purpose or handler.__doc__, description=purpose or handler.__doc__
    )
    subparser.set_defaults(run=handler)
    for path_arg in path_args:
        subparser.add_argument(
            f"--{path_arg}",
            required=True,
            metavar="PATH",
            help=_PATH_ARG_HELP[path_arg],
        )
    if {"warehouse", "tables"} & {*path_args}:
        subparser.add_argument(
            "--database",
            default="reeltally",
            help="the warehouse's name in the catalog",
        )
    return subparser
