"""Test what the SQL definitions don't cover: estimates, scores, persisted side outputs and reads from stored marts."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from deskmart.jobs import all_jobs
from deskmart.quality.column_checks import accepted_values, between, check_model
from deskmart.reports.health import investor_health_score
from deskmart.reports.regions import market_penetration
from deskmart.storage.warehouse import Warehouse
from tests.comparison import as_dict, as_tuples
from tests.made_up import at, make_df, write_sources


def test_health_score_penalizes_recent_urgent_tickets_failed_kyc_and_no_commitments(
    spark, tmp_path
):
    names = ["content", "troubled", "long_ago", "blocked", "idle"]
    now = at("06-01 00:00")
    urgent_fields = {"priority": "urgent", "status": "open"}
    source_dir = write_sources(
        tmp_path,
        entities=[
            {
                "entity_id": name,
                "kyc_status": "failed" if name == "blocked" else "approved",
            }
            for name in names
        ],
        investors=[
            {"investor_id": name, "email": name, "entity_id": name} for name in names
        ],
        tickets=[
            {
                "ticket_id": age + index,
                "requester_email": name,
                "created_at": now - timedelta(age),
                **urgent_fields,
            }
            for name, age in (("troubled", 0), ("long_ago", 360))
            for index in range(8)
        ],
        commitments=2
        * [
            {
                "commitment_id": index,
                "investor_id": name,
                "amount": 10,
                "committed_at": now,
            }
            for index, name in enumerate(names[:4] * 3)
        ],
    )
    scores_df = investor_health_score(spark, source_dir)
    assert as_dict(
        scores_df, "investor_id", "health_score", "weakest_part", "committed_amount"
    ) == {
        "content": (98.8, "commitment", 30),
        "long_ago": (88.0, "support", 30),
        "idle": (75.0, "commitment", 0),
        "blocked": (68.8, "kyc", 30),
        "troubled": (61.3, "support", 30),
    }


def test_market_penetration_derives_expected_investors_from_supplied_wealth(
    spark, tmp_path
):
    investor_countries = ["RIC"] * 10 + ["POO", "UNK"] * 90
    source_dir = write_sources(
        tmp_path,
        countries=[
            {"cca3": code, "common_name": code} for code in ("RIC", "POO", "UNK")
        ],
        investors=[
            {"investor_id": str(n), "country": code}
            for n, code in enumerate(investor_countries)
        ],
        country_wealth=[
            {"cca3": code, "addressable_wealth": n * 10**9}
            for code, n in (("ric", 3), ("POO", 1))
        ],
    )
    assert as_dict(
        market_penetration(spark, source_dir),
        "place_id",
        "expected_investors",
        "is_under_penetrated",
    ) == {
        "RIC": (75.0, True),
        "POO": (25.0, False),
        "UNK": (None, None),
    }


def test_each_check_type_detects_invalid_rows(spark):
    df = make_df(
        spark,
        "id kind size",
        [(1, "a", 5), (1, "z", None), (1, None, 11), (None, "a", 10), (None, "a", 0)],
    )
    results_df = check_model(
        "things", df, "id", [accepted_values("kind", ["a"]), between("size", 0, 10)]
    )
    assert as_dict(results_df, "rule", "checked_rows", "failures", "passed") == {
        "unique": (5, 1, False),
        "not_null": (5, 2, False),
        "accepted_values": (5, 1, False),
        "between": (5, 1, False),
    }


@pytest.mark.parametrize(
    "name, alerts, condition, tier",
    [
        ("ticket_volume_anomalies", "ticket_volume", "is_anomaly", "P2"),
        ("resolution_rate_drift", "resolution_rate", "below_floor", "P2"),
        ("weekly_quality_digest", "weekly_digest", "true", "P3"),
    ],
)
def test_monitors_persist_alerts(
    spark, awkward_dir, warehouse_dir, name, alerts, condition, tier
):
    flagged_rows = as_tuples(
        all_jobs()[name](spark, awkward_dir, warehouse_dir).where(condition)
    )
    stored_df = Warehouse(spark, warehouse_dir).table("alerts", alerts).read()
    assert flagged_rows and set(as_tuples(stored_df)) == {
        (*row, tier) for row in flagged_rows
    }
