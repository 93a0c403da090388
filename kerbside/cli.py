"""Load, validate and analyse the extracts of an outreach health service."""

from __future__ import annotations

import logging
import os
import traceback
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from kerbside import catalog
from kerbside.actions import run_concurrently
from kerbside.operators.observations import DEFAULT_TASK_TYPES, TaskTypes
from kerbside.plans import loads, merges, resume, staging, study
from kerbside.quality.profiles import describe_columns
from kerbside.reports import dashboard, loaded
from kerbside.session import build_session
from kerbside.sources.arrivals import read_file_stream
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import FEEDS, INDICATORS, RAW_TABLES, STAGED_FEEDS
from kerbside.sources.tables import read_table, table_path
from kerbside.streaming import indicators, matching, observations, shifts, uploads
from kerbside.targets import DatabaseTarget, FolderTarget, Target

log = logging.getLogger("kerbside")

# Read the password from the environment, because command-line arguments are visible to other users of the host.
PASSWORD_ENV_VAR = "KERBSIDE_DB_PASSWORD"

# Maps each stream name to its start function and raw source tables.
STREAMS = {
    "upload_register": (uploads.start_upload_register, ["extract_files"]),
    "observation_load": (observations.start_observation_load, ["observations"]),
    "observer_sessions": (observations.start_sessions, ["observations"]),
    "daily_totals": (shifts.start_daily_totals, ["shift_reports"]),
    "shift_matching": (matching.start_matching, ["shift_reports", "observations"]),
    **{
        f"{indicator.kind}_rollup": (
            partial(indicators.start_rollup, indicator=indicator),
            [indicator.feed],
        )
        for indicator in INDICATORS
    },
}

MERGED_TABLES = {
    table.name: table
    for table in (
        merges.OBSERVATION_VERSIONS,
        merges.OBSERVATIONS_WITHOUT_ID,
        merges.CURRENT_SHIFTS,
        merges.SHIFTS_WITHOUT_ID,
        *map(merges.merged_rollup, INDICATORS),
        *map(indicators.live_rollup, INDICATORS),
        uploads.UPLOAD_REGISTRY,
        observations.SESSIONS,
        shifts.DAILY_TOTALS,
        shifts.COUNTED_FORMS,
        matching.MATCHES,
        matching.SHIFT_HOURS,
        matching.OBSERVATION_STARTS,
    )
}

LOADED_REPORTS = {
    "indicators_by_patient_group": loaded.indicators_by_patient_group,
    "shift_activity": loaded.shift_activity,
    "chart_points": dashboard.loaded_chart_points,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except Exception:
        log.error("%s", _redact_secrets(traceback.format_exc(), args))
        return 1
    return 0


def _load(args: Namespace) -> None:
    """Load the given extracts into their tables."""
    extracts = _extracts_from_args(args)
    target = _target(_session_from_args(args), args)
    options = loads.LoadOptions(
        drop_deleted=args.drop_deleted, one_row_per_report=args.one_row_per_report
    )
    if args.resume:
        jobs = [
            partial(resume.resume_load, feed, extract, target, options)
            for feed, extract in extracts.items()
        ]
        run_concurrently(target.spark, jobs)
    else:
        loads.load_extracts(extracts, target, args.tables, options)


def _load_file(args: Namespace) -> None:
    """Load any CSV extract into one table."""
    target = _target(_session_from_args(args), args)
    loads.load_file(
        _extract_from_args(args.path, args),
        target,
        args.table,
        args.headers,
        FEEDS.get(args.feed),
        args.append,
    )


def _profile(args: Namespace) -> None:
    """Print a profile of the columns of any CSV extract."""
    df = _extract_from_args(args.path, args).read(
        _session_from_args(args), FEEDS.get(args.feed, {})
    )
    describe_columns(df).orderBy("column_position").show(len(df.columns), truncate=40)


def _stage(args: Namespace) -> None:
    """Append the given extracts to the raw tables of a data folder."""
    extracts = _extracts_from_args(args)
    spark = _session_from_args(args)
    for feed, extract in extracts.items():
        if args.as_uploads:
            staging.stage_uploads(spark, feed, extract.path, args.data)
        else:
            staging.stage_extract(spark, feed, extract, args.data)


def _run(args: Namespace) -> None:
    """Run checks, reports or models on a data folder, and write each result to a table named after its job."""
    spark = _session_from_args(args)
    target = FolderTarget(spark, args.folder)
    for name in args.jobs:
        job = catalog.jobs()[name]
        available_kwargs = {
            "target": target,
            "model_path": f"{target.root}/_models/{name}-{uuid.uuid4().hex}",
            "export_path": f"{target.root}/{name}",
            "types": _task_types_from_args(args),
        }
        job_kwargs = {
            param: value
            for param, value in available_kwargs.items()
            if param in catalog.parameters(job)
        }
        log.info("running %s %s", name, job_kwargs or "")
        if "types" in job_kwargs:
            study.warn_on_missing_task_types(
                read_table(spark, args.data, "observations"), job_kwargs["types"]
            )
        log.info(
            "wrote %s",
            loads.write_table(
                target,
                loads.get_report_table_name(name),
                job(spark, args.data, **job_kwargs),
            ),
        )


def _report(args: Namespace) -> None:
    """Run reports on previously loaded tables, and write each result to the same target."""
    target = _target(_session_from_args(args), args)
    for name in args.reports:
        log.info(
            "wrote %s",
            loads.write_table(
                target, loads.get_report_table_name(name), LOADED_REPORTS[name](target)
            ),
        )


def _study(args: Namespace) -> None:
    """Write the topic and activity reports for an observation extract."""
    target = _target(_session_from_args(args), args)
    study.run_study(
        _extract_from_args(args.observations, args),
        _extract_from_args(args.shift_reports, args),
        target,
        _task_types_from_args(args),
    )
    log.info(
        "wrote %s",
        ", ".join(
            loads.get_report_table_name(report.__name__) for report in study.REPORTS
        ),
    )


def _merge(args: Namespace) -> None:
    """Merge a CSV delivery into the stored observations, shift forms or indicator rollup."""
    spark = _session_from_args(args)
    delivery_df = staging.read_delivery(
        spark, args.feed, _extract_from_args(args.path, args)
    )
    merges.merge_delivery(
        FolderTarget(spark, args.folder), args.feed, delivery_df, args.delivery
    )
    log.info("merged delivery %d of %s", args.delivery, args.feed)


def _stream(args: Namespace) -> None:
    """Run a streaming query on the raw tables of a data folder, resuming from its last checkpoint."""
    spark = _session_from_args(args)
    start_query, tables = STREAMS[args.stream]
    sources = [
        read_file_stream(
            spark, table_path(args.data, t), RAW_TABLES[t], args.files_per_batch
        )
        for t in tables
    ]
    start_query(
        *sources, FolderTarget(spark, args.folder), interval=args.every
    ).awaitTermination()


def _compact(args: Namespace) -> None:
    """Compact a Parquet table into evenly sized files, and print the paths of the superseded files."""
    target = FolderTarget(_session_from_args(args), args.folder)
    if args.table in MERGED_TABLES:
        MERGED_TABLES[args.table].compact(target, args.sort_by)
    else:
        target.compact(args.table, args.sort_by)
    for path in target.superseded_files(args.table):
        print(path)


def _list(args: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in catalog.jobs().items():
        print(f"{name}: {catalog.summary(job)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbside", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, else local",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    load_parser = add_command(
        "load", _load, _feed_options, _csv_options, _target_options
    )
    load_parser.add_argument(
        "--drop-deleted",
        action="store_true",
        help="leave out observation rows whose action is Delete",
    )
    load_parser.add_argument(
        "--one-row-per-report",
        action="store_true",
        help="do not join shift times by report id",
    )
    scope_group = load_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--tables", nargs="+", metavar="TABLE", help="write only these tables"
    )
    scope_group.add_argument(
        "--resume",
        action="store_true",
        help="keep a journal and skip tables that are complete",
    )

    load_file_parser = add_command(
        "load-file", _load_file, _file_options, _csv_options, _target_options
    )
    load_file_parser.add_argument("table")
    load_file_parser.add_argument(
        "--headers",
        nargs="+",
        default=(),
        help="keep only the columns with these raw headers",
    )
    load_file_parser.add_argument(
        "--append", action="store_true", help="keep the rows that the table already has"
    )

    add_command("profile", _profile, _file_options, _csv_options)

    stage_parser = add_command(
        "stage",
        _stage,
        _data_option,
        partial(_feed_options, feeds=STAGED_FEEDS),
        _csv_options,
    )
    stage_parser.add_argument(
        "--as-uploads",
        action="store_true",
        help="keep the files unread, for the checks of uploads",
    )

    run_parser = add_command("run", _run, _data_option, _folder_option, _type_options)
    run_parser.add_argument("jobs", nargs="+", choices=catalog.jobs(), metavar="JOB")

    add_command("report", _report, _target_options).add_argument(
        "reports", nargs="+", choices=LOADED_REPORTS
    )

    study_parser = add_command(
        "study", _study, _csv_options, _target_options, _type_options
    )
    for option in ("--observations", "--shift-reports"):
        study_parser.add_argument(
            option, required=True, metavar="PATH", help="CSV file, folder or glob"
        )

    merge_parser = add_command("merge", _merge, _csv_options, _folder_option)
    merge_parser.add_argument("feed", choices=merges.MERGED_FEEDS)
    merge_parser.add_argument("path", help="CSV file, folder or glob")
    merge_parser.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="its number; later deliveries have greater ones",
    )

    stream_parser = add_command("stream", _stream, _data_option, _folder_option)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    compact_parser = add_command("compact", _compact, _folder_option)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--sort-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="store the rows in this order",
    )

    add_command("list", _list)
    return parser


def _feed_options(parser: ArgumentParser, feeds: Iterable[str] = FEEDS) -> None:
    for feed in feeds:
        parser.add_argument(
            f"--{feed.replace('_', '-')}",
            metavar="PATH",
            help="CSV file, folder or glob",
        )


def _file_options(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="CSV file, folder or glob")
    parser.add_argument(
        "--feed",
        choices=FEEDS,
        help="take the column types of this feed instead of inferring them",
    )


def _csv_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no cell spans lines, so files need no first look",
    )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="turn cells that do not fit their type into null",
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="infer all column types, in an extra pass",
    )


def _type_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic-type",
        default=DEFAULT_TASK_TYPES.topic,
        help="the task type of what was talked about",
    )
    parser.add_argument(
        "--activity-type",
        default=DEFAULT_TASK_TYPES.activity,
        help="the task type of timed activities",
    )


def _data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of raw tables")


def _folder_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="write Parquet tables below this folder"
    )


def _target_options(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--folder", help="write Parquet tables below this folder")
    target_group.add_argument(
        "--jdbc-url",
        help=f"write to this database; the password is read from {PASSWORD_ENV_VAR}",
    )
    parser.add_argument("--user", help="database user")
    parser.add_argument(
        "--jdbc-option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _session_from_args(args: Namespace) -> SparkSession:
    return build_session(args.master)


def _task_types_from_args(args: Namespace) -> TaskTypes:
    return TaskTypes(args.topic_type, args.activity_type)


def _extract_from_args(path: str, args: Namespace) -> Extract:
    return Extract(
        path,
        multiline=not args.single_line,
        strict=not args.lenient,
        infer_types=args.infer_types,
    )


def _extracts_from_args(args: Namespace) -> dict[str, Extract]:
    extracts = {
        feed: _extract_from_args(getattr(args, feed), args)
        for feed in STAGED_FEEDS
        if getattr(args, feed, None)
    }
    if not extracts:
        raise ValueError("name at least one extract, such as --patients PATH")
    return extracts


def _target(spark: SparkSession, args: Namespace) -> Target:
    if args.folder:
        return FolderTarget(spark, args.folder)
    return DatabaseTarget(
        spark,
        args.jdbc_url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        dict(args.jdbc_option),
    )


def _redact_secrets(text: str, args: Namespace) -> str:
    """Redact the JDBC URL, password and option values, since database errors can echo them and leak credentials."""
    option_values = [value for _, value in getattr(args, "jdbc_option", ())]
    for secret in filter(
        None,
        [
            getattr(args, "jdbc_url", None),
            os.environ.get(PASSWORD_ENV_VAR),
            *option_values,
        ],
    ):
        text = text.replace(secret, "<hidden>")
    return text
