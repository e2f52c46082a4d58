"""Command-line interface: `python -m deskmart <job> <source folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.jobs import Job, all_jobs
from deskmart.session import build_session, local_session
from deskmart.storage.scratch import materialize

# Result columns where false indicates a failed check, and jobs that return only failures.
_CHECK_RESULT_COLUMNS = ("deployable", "passed")
_FAILURE_REPORT_JOBS = (
    "build_failure_alerts",
    "country_coverage_gate",
    "failing_ticket_rows",
    "stale_fact_dates",
)
_VALUE_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each additional job parameter."""
    parser = argparse.ArgumentParser(
        prog="deskmart", description="Run a job of the support warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder with the source tables")
        subparser.add_argument(
            "--output", help="new folder to write the result to, instead of showing it"
        )
        subparser.add_argument(
            "--local", metavar="CORES", help="run on this machine with that many cores"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="exit with status 1 if a check failed"
        )
        for parameter, (parse, default) in _get_job_options(job).items():
            if parameter == "warehouse_dir":
                subparser.add_argument(
                    "--warehouse", dest=parameter, help="folder of the stored tables"
                )
            elif parameter == "run_date":
                subparser.add_argument(
                    "--run-date",
                    type=_parse_run_date,
                    required=True,
                    help="YYYY-MM-DD, or all",
                )
            else:
                flag = "--" + parameter.replace("_", "-")
                subparser.add_argument(
                    flag, type=parse, default=default, help="default: %(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = spark or (local_session(args.local) if args.local else build_session())
    job = all_jobs()[args.job]
    result = job(
        spark,
        args.source,
        **{name: getattr(args, name) for name in _get_job_options(job)},
    )
    if args.strict:
        result = materialize(result)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)
    return int(args.strict and _has_failed_check(args.job, result))


def _parse_run_date(text: str) -> date | None:
    return None if text == "all" else date.fromisoformat(text)


def _get_job_options(job: Job) -> dict[str, tuple]:
    """Return the value parser and default for each optional parameter of a supported scalar type."""
    hints = typing.get_type_hints(job)
    options = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        for value_type, parse in _VALUE_PARSERS.items():
            if hints[name] in (value_type, value_type | None):
                options[name] = (parse, parameter.default)
    return options


def _has_failed_check(job_name: str, result: DataFrame) -> bool:
    if job_name in _FAILURE_REPORT_JOBS:
        return not result.isEmpty()
    blocking_checks = (
        result.where(F.col("severity") != "warn")
        if "severity" in result.columns
        else result
    )
    return any(
        not blocking_checks.where(~F.col(name)).isEmpty()
        for name in _CHECK_RESULT_COLUMNS
        if name in result.columns
    )
