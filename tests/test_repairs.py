"""Test alerts, relinking and retention against a warehouse that persists between runs. All data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmart.jobs import all_jobs
from deskmart.plans.build_alerts import build_failure_alerts
from deskmart.plans.incremental import daily_fact_load
from deskmart.sources.tables import SchemaError
from deskmart.storage.warehouse import Warehouse
from tests.comparison import as_tuples
from tests.made_up import at, make_worked_example_tables, write_sources


def drop_source_column(source_dir: str, table: str, column: str) -> str:
    path = f"{source_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    return source_dir


@pytest.mark.parametrize(
    "job, table, column",
    [
        *(
            (job, "investors", "email")
            for job in ("daily_fact_load", "daily_analysis_load", "backfill_run_date")
        ),
        *(
            (job, "investors", "email")
            for job in (
                "merge_ticket_fact",
                "catch_up_daily_loads",
                "full_refresh_repair",
            )
        ),
        ("country_coverage_gate", "investors", "country"),
        ("merge_ticket_updates", "tickets", "status"),
        ("ticket_tags", "tickets", "tags"),
        ("status_periods", "ticket_status_history", "changed_by"),
        ("stream_topic_activity", "ticket_updates", "tags"),
    ],
)
def test_missing_source_column_fails_job_before_publishing(
    spark, tmp_path, warehouse_dir, job, table, column
):
    source_dir = drop_source_column(
        write_sources(tmp_path / "sources", **make_worked_example_tables()),
        table,
        column,
    )
    with pytest.raises(SchemaError, match=f"{table}.{column} is missing"):
        all_jobs()[job](spark, source_dir, warehouse_dir)
    assert not list(Path(warehouse_dir).rglob("*.json"))


def test_failed_build_records_p1_alert_and_rerun_overwrites_only_its_run_date(
    spark, tmp_path, warehouse_dir
):
    tables = make_worked_example_tables()
    valid_tables = tables | {
        "tickets": tables["tickets"][:4],
        "investors": tables["investors"][:2],
    }
    invalid_dir = drop_source_column(
        write_sources(tmp_path / "broken", **valid_tables), "investors", "email"
    )
    for day in (14, 15):
        with pytest.raises(SchemaError):
            build_failure_alerts(spark, invalid_dir, warehouse_dir, date(2025, 6, day))
    assert build_failure_alerts(
        spark, write_sources(tmp_path / "sound", **valid_tables), warehouse_dir
    ).isEmpty()
    warehouse = Warehouse(spark, warehouse_dir)
    alerts_df = (
        warehouse.table("alerts", "build_failures")
        .read()
        .select("run_date", "kind", "name", "tier", "observed")
    )
    assert as_tuples(alerts_df) == [
        (date(2025, 6, 14), "error", "build_warehouse", "P1", None)
    ]
    assert warehouse.analysis.read().count() == 4
