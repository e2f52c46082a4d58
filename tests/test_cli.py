"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

from deskmart.cli import build_parser, main
from deskmart.jobs import all_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_parameters_are_parsed_as_typed_options():
    args = build_parser().parse_args(
        ["backfill_run_date", "in", "--warehouse", "out", "--run-date", "2025-02-03"]
    )
    assert (args.warehouse_dir, args.run_date) == ("out", date(2025, 2, 3))


def test_writes_output_and_failed_checks_exit_nonzero_only_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "checks")
    assert (
        main(["source_integrity_checks", awkward_dir, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).count() == 9
    assert main(["source_integrity_checks", awkward_dir, "--strict"], spark) == 1
