"""Run the library's jobs, and look at the tables that they store."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.plans.catalog import JOBS, writes_tables, get_job_summary
from millrace.session import build_session, fork_session
from millrace.sinks.checked import FAILED
from millrace.sinks.erasable import ErasableTable
from millrace.sinks.merge import MergeTable
from millrace.sinks.workspace import Workspace
from millrace.streaming.appends import FLOW_PROPERTY_PREFIX


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exits with status 1 if a job reports a table that failed its quality rules."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job and show its result")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that 'jobs' lists"
    )
    run.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or catalog:<namespace>",
    )
    run.add_argument(
        "--target",
        help="the folder for the tables; by default a new one under spark.checkpoint.dir",
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a run setting",
    )
    run.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the job's tables from all history",
    )
    run.add_argument(
        "--namespace", help="a catalog namespace in which to list the target's tables"
    )
    run.add_argument(
        "--output", help="a new folder to which the whole result is written as Parquet"
    )

    tables = subparsers.add_parser("tables", help="describe the stored tables")
    tables.set_defaults(command=_describe_tables)
    sql = subparsers.add_parser("sql", help="query the stored tables by name")
    sql.set_defaults(command=_run_query)
    sql.add_argument("query")
    compact = subparsers.add_parser(
        "compact", help="fold the changes of all keyed tables into snapshots"
    )
    compact.set_defaults(command=_compact_tables)
    leftovers = subparsers.add_parser(
        "leftovers", help="list the files that erasures have replaced, for deletion"
    )
    leftovers.set_defaults(command=_list_orphan_paths)

    for subparser in (tables, sql, compact, leftovers):
        subparser.add_argument(
            "--target",
            required=True,
            help="the folder that jobs have stored their tables in",
        )
    for subparser in (run, sql):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    print(
        "\n".join(
            f"{name:{width}}  {get_job_summary(job)}" for name, job in JOBS.items()
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    spark = fork_session(build_session(), dict(arguments.set))
    job = JOBS[arguments.job]
    if not writes_tables(job):
        _report_result(job(spark, arguments.source), arguments)
        return
    workspace = Workspace(spark, arguments.target)
    print(f"target: {workspace.target}")
    try:
        with (
            workspace.full_refresh()
            if arguments.full_refresh
            else nullcontext(workspace)
        ) as run_workspace:
            _report_result(
                job(spark, arguments.source, run_workspace.target), arguments
            )
    finally:
        # A run that fails on one table may have published others.
        if arguments.namespace:
            workspace.list_in_catalog(arguments.namespace)


def _report_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
        result = result.sparkSession.read.parquet(arguments.output)
    result.show(arguments.rows, truncate=60)
    if (
        "outcome" in result.columns
        and not result.filter(col("outcome") == FAILED).isEmpty()
    ):
        raise SystemExit(
            "a table broke its strict rules and was not published; see quality_log"
        )


def _describe_tables(arguments: argparse.Namespace) -> None:
    for name, table in Workspace(build_session(), arguments.target).tables().items():
        definition = table.definition()
        print(f"{name} ({table.kind}): {definition.get('comment', '')}")
        print(
            "  columns: "
            + ", ".join(f"{column} {dtype}" for column, dtype in table.read().dtypes)
        )
        for key, comment in definition.items():
            if key.startswith(FLOW_PROPERTY_PREFIX):
                print(f"  flow {key.removeprefix(FLOW_PROPERTY_PREFIX)}: {comment}")


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    for table in Workspace(spark, arguments.target).tables().values():
        table.register()
    spark.sql(arguments.query).show(arguments.rows, truncate=60)


def _compact_tables(arguments: argparse.Namespace) -> None:
    for name, table in Workspace(build_session(), arguments.target).tables().items():
        if isinstance(table, MergeTable):
            table.compact()
            print(f"compacted {name}")


def _list_orphan_paths(arguments: argparse.Namespace) -> None:
    for table in Workspace(build_session(), arguments.target).tables().values():
        for path in table.leftovers() if isinstance(table, ErasableTable) else ():
            print(path)
