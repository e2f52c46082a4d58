"""Test loads, builds and releases against a warehouse that persists between runs. All tickets are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from deskmart.cli import main
from deskmart.lifecycle.history import merge_status_periods, status_periods
from deskmart.models.catalog import ModelCatalog
from deskmart.plans import build, catch_up, change_feed, incremental
from deskmart.sql_definitions import sql_definition
from deskmart.storage.warehouse import Warehouse
from tests.comparison import as_dict, as_tuples, assert_same_rows, run_sql
from tests.made_up import at, write_sources

MARCH_1 = date(2025, 3, 1)
JUNE_15 = date(2025, 6, 15)
JUNE_16 = date(2025, 6, 16)


def ticket(ticket_id: int, created_at: str, **overrides) -> dict:
    defaults = {
        "requester_email": "ada@x.example",
        "status": "open",
        "priority": "low",
        "tags": "kyc",
    }
    return {
        "ticket_id": ticket_id,
        "created_at": at(created_at),
        **defaults,
        **overrides,
    }


def update(ticket_id: int, created_at: str, updated_at: str, **overrides) -> dict:
    return ticket(
        ticket_id,
        created_at,
        updated_at=at(updated_at),
        received_at=at(updated_at),
        **overrides,
    )


TABLES = {
    "investors": [
        {"investor_id": "ada", "email": "ada@x.example", "country": "Norland"}
    ],
    "countries": [{"cca3": "NOR", "common_name": "Norland", "primary_timezone": "UTC"}],
    "tickets": [
        ticket(1, "03-01 10:00"),
        ticket(2, "04-01 10:00"),
        ticket(3, "05-01 10:00"),
        ticket(4, "06-15 08:00"),
    ],
    "ticket_updates": [
        update(1, "03-01 10:00", "06-15 13:00", status="closed"),
        update(2, "06-15 09:00", "06-15 13:00"),
        update(4, "06-15 08:00", "06-15 14:00", requester_email="stranger@x.example"),
        update(5, "06-16 07:00", "06-16 07:00"),
    ],
}


@pytest.fixture
def source_dir(tmp_path) -> str:
    return write_sources(tmp_path / "sources", **TABLES)


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


def test_daily_load_runs_full_load_when_fact_table_is_missing(
    spark, source_dir, warehouse
):
    fact_df = incremental.daily_fact_load(spark, source_dir, warehouse.folder, JUNE_15)
    assert as_dict(fact_df, "ticket_id", "status") == {
        1: "closed",
        2: "open",
        3: "open",
        4: "open",
        5: "open",
    }
    incremental.daily_fact_load(spark, source_dir, warehouse.folder, date(2020, 1, 1))
    assert warehouse.fact.manifest().version == 1


def test_empty_warehouse_reports_all_dates_stale_and_refresh_adds_all_rows(
    spark, source_dir, warehouse
):
    stale_df = incremental.stale_fact_dates(spark, source_dir, warehouse.folder)
    assert (
        sum(row.missing_rows for row in stale_df.collect()) == 5
        and not warehouse.fact.exists()
    )
    repaired_df = incremental.full_refresh_repair(spark, source_dir, warehouse.folder)
    assert as_dict(repaired_df, "ticket_id", "change_type") == dict.fromkeys(
        [1, 2, 3, 5], "added"
    )


def test_stale_update_does_not_overwrite_newer_version(
    spark, tmp_path, source_dir, warehouse
):
    merged_df = change_feed.merge_ticket_updates(spark, source_dir, warehouse.folder)
    stale_updates = [update(1, "03-01 10:00", "06-15 12:30", status="pending")]
    stale_dir = write_sources(
        tmp_path / "older", **TABLES | {"ticket_updates": stale_updates}
    )
    for feed_dir in (source_dir, stale_dir):
        assert_same_rows(
            change_feed.merge_ticket_updates(spark, feed_dir, warehouse.folder),
            merged_df,
        )


def test_catch_up_skips_completed_dates_and_resumes_after_failure(
    spark, source_dir, warehouse, stop_before_publishing
):
    def read_run_log() -> dict:
        return as_dict(catch_up.run_log(warehouse).read(), "run_date", "batch_rows")

    catch_up.catch_up_daily_loads(spark, source_dir, warehouse.folder, through=JUNE_15)
    assert read_run_log() == {JUNE_15: 2}
    stop_before_publishing("fact_runs")
    with pytest.raises(InterruptedError):
        catch_up.catch_up_daily_loads(spark, source_dir, warehouse.folder)
    catch_up.catch_up_daily_loads(spark, source_dir, warehouse.folder)
    assert read_run_log() == {JUNE_15: 2, JUNE_16: 1}

    version = warehouse.fact.manifest().version
    final_df = catch_up.catch_up_daily_loads(spark, source_dir, warehouse.folder)
    assert warehouse.fact.manifest().version == version
    assert_same_rows(
        final_df, run_sql(sql_definition("catch_up_daily_loads"), source_dir)
    )


def test_build_resumes_and_rebuilds_only_when_sources_change(
    spark, tmp_path, source_dir, warehouse, stop_before_publishing
):
    argv = ["build_warehouse", source_dir, "--warehouse", warehouse.folder, "--strict"]
    stop_before_publishing("ticket_analysis")
    with pytest.raises(InterruptedError):
        build.build_warehouse(spark, source_dir, warehouse.folder)
    assert main(argv, spark) == 0
    assert (
        warehouse.fact.manifest().version,
        warehouse.analysis.manifest().version,
    ) == (1, 1)

    write_sources(
        tmp_path / "sources",
        **TABLES | {"tickets": [ticket(1, "03-01 10:00", priority="soon")]},
    )
    assert main(argv, spark) == 1
    failed_df = warehouse.table("quality", "schema_checks").read().where("not passed")
    assert as_tuples(failed_df.select("column_name", "checked_rows", "failures")) == [
        ("priority", 1, 1)
    ]


def test_unresolved_country_blocks_release_and_keeps_previous_version(
    spark, tmp_path, source_dir, warehouse
):
    gate_table = warehouse.table("quality", "country_gate")
    assert build.country_coverage_gate(spark, source_dir, warehouse.folder).isEmpty()
    assert as_tuples(gate_table.read()) == [(None, None, None, True)]

    invalid_investors = [TABLES["investors"][0] | {"country": "Atlantis"}]
    blocked_dir = write_sources(
        tmp_path / "blocked", **TABLES | {"investors": invalid_investors}
    )
    assert as_tuples(
        build.country_coverage_gate(spark, blocked_dir, warehouse.folder)
    ) == [("Atlantis", 1, 4)]
    assert as_tuples(gate_table.read()) == [("Atlantis", 1, 4, False)]
    assert as_tuples(warehouse.analysis.read().groupBy("place_id").count()) == [
        ("NOR", 4)
    ]


def test_status_periods_merge_only_new_changes(spark, tmp_path, warehouse):
    timestamps = [at("06-10 10:00"), at("06-20 10:00")]
    history = [
        {
            "change_id": index,
            "ticket_id": index,
            "status": "open",
            "changed_at": ts,
            "received_at": ts,
        }
        for index, ts in enumerate(timestamps)
    ]
    periods = warehouse.table("analytics", "status_periods")
    for _ in range(2):
        status_periods(
            spark,
            write_sources(tmp_path / "part", ticket_status_history=history[1:]),
            warehouse.folder,
        )
    initial_manifest = periods.manifest()
    full_history_dir = write_sources(tmp_path / "whole", ticket_status_history=history)
    assert (
        initial_manifest.version == 1
        and status_periods(spark, full_history_dir, warehouse.folder).count() == 2
    )
    assert set(initial_manifest.folders) < set(periods.manifest().folders)


def test_late_arriving_change_restores_previously_deduplicated_status(
    spark, tmp_path, warehouse
):
    history = [
        {
            "change_id": index,
            "ticket_id": 1,
            "status": status,
            "changed_at": at(f"06-1{index} 10:00"),
        }
        for index, status in enumerate(["open", "pending", "open"])
    ]
    changes_df = ModelCatalog(
        spark, write_sources(tmp_path / "history", ticket_status_history=history)
    ).status_changes
    periods = merge_status_periods(warehouse, changes_df.where("change_id != 1"))
    assert as_dict(periods.read(), "change_id", "valid_to") == {0: None}
    for _ in range(2):
        merge_status_periods(warehouse, changes_df.where("change_id = 1"))
        assert as_dict(periods.read(), "change_id", "valid_to") == {
            0: at("06-11 10:00"),
            1: at("06-12 10:00"),
            2: None,
        }
