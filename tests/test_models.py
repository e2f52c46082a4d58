"""Test each matching rule with one hand-written case. All people and firms are fictional."""

from __future__ import annotations

from datetime import date, timedelta

from deskmart.models import views
from deskmart.models.catalog import ModelCatalog
from tests.comparison import as_dict
from tests.made_up import at, write_sources


def test_requesters_resolve_by_email_then_manager_email_then_name_using_latest_profile(
    spark, tmp_path
):
    manager_fields = {"relationship_manager_id": "m1"}
    investors = [
        {
            "investor_id": "old",
            "email": "a@x.example",
            "full_name": "Ada Lorn",
            "created_at": at("01-01 00:00"),
        },
        {
            "investor_id": "new",
            "email": " A@x.example",
            "created_at": at("02-01 00:00"),
            **manager_fields,
        },
        {"investor_id": "undated2", **manager_fields},
        {"investor_id": "undated1", "relationship_manager_id": " m1 "},
        {"investor_id": "client", "relationship_manager_id": "m2"},
        {
            "investor_id": "orphan",
            "full_name": "Bo Li",
            "relationship_manager_id": "gone",
        },
    ]
    managers = [
        {"rm_id": "m1", "email": "desk@x.example"},
        {"rm_id": "m2", "email": "a@x.example"},
    ]
    requesters = [
        ("a@X.example", "Bo Li"),
        ("desk@x.example", "Bo Li"),
        (None, "dr. ADA LORN"),
        ("?", "Bo Li"),
        (None, None),
    ]
    tickets = [
        {"ticket_id": n, "requester_email": e, "requester_name": name}
        for n, (e, name) in enumerate(requesters)
    ]
    source_dir = write_sources(
        tmp_path, tickets=tickets, investors=investors, relationship_managers=managers
    )
    result_df = views.resolve_requesters(spark, source_dir)
    assert as_dict(
        result_df,
        "ticket_id",
        "resolved_investor_id",
        "resolution_method",
        "has_relationship_manager",
    ) == {
        0: ("new", "email", True),
        1: ("undated1", "rm_email", True),
        2: ("old", "name", False),
        3: ("orphan", "name", True),
        4: (None, "unresolved", False),
    }


def test_labels_match_literally_and_prefer_shortest_partner_name(spark, tmp_path):
    partner_names = {
        "p1": "Ashby Wealth Partners",
        "p2": "Ashby Wealth",
        "p3": "Oak Row",
    }
    expected = {
        "ASHBY WEALTH PARTNERS": "p2",
        "Ashby WM": "p2",
        "partners": "p1",
        "via Oak Row desk": "p3",
        "O Firm": "p3",
        "%": None,
        "oak_row": None,
        "x\\y": None,
    }
    source_dir = write_sources(
        tmp_path,
        partners=[
            {"partner_id": key, "partner_name": name}
            for key, name in partner_names.items()
        ],
        tickets=[
            {"ticket_id": n, "partner_label": label}
            for n, label in enumerate([*expected, "   ", None])
        ],
    )
    assert (
        as_dict(
            views.match_partner_labels(spark, source_dir), "partner_label", "partner_id"
        )
        == expected
    )


def test_partner_falls_back_to_label_only_when_entity_has_no_partner(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        partners=[
            {
                "partner_id": "p1",
                "partner_name": "Oak Row",
                "partner_type": "family_office",
            }
        ],
        entities=[
            {"entity_id": f"e{n}", "partner_id": key}
            for n, key in enumerate(["p1", "gone", None], 1)
        ],
        investors=[
            {"investor_id": f"i{n}", "email": f"{n}", "entity_id": f"e{n}"}
            for n in (1, 2, 3, 4)
        ],
        tickets=[
            {"ticket_id": n, "requester_email": f"{n}", "partner_label": "oak"}
            for n in (1, 2, 3, 4)
        ],
    )
    fact_df = ModelCatalog(spark, source_dir).fact()
    assert as_dict(
        fact_df, "ticket_id", "entity_id", "partner_id", "partner_name", "partner_type"
    ) == {
        1: ("e1", "p1", "Oak Row", "family_office"),
        2: ("e2", "gone", None, None),
        3: ("e3", "p1", "Oak Row", None),
        4: (None, "p1", "Oak Row", None),
    }


def test_tickets_match_nearest_fund_close_and_prefer_earlier_on_ties(spark, tmp_path):
    close_days = {"a": 0, "b": 0, "c": 1, "d": 11, "e": 22, "f": 82, "g": 143, "h": 205}
    start_date = date(2025, 1, 20)
    cancelled = {"close_status": "cancelled"}
    source_dir = write_sources(
        tmp_path,
        partners=[{"partner_id": "p1", "partner_name": "Oak Row"}],
        fund_closes=[
            {
                "close_id": key,
                "partner_id": "p1",
                "scheduled_close_date": start_date + timedelta(day),
                **cancelled,
            }
            for key, day in close_days.items()
        ],
        tickets=[
            {
                "ticket_id": day,
                "partner_label": "oak",
                "created_at": at("01-20 23:59") + timedelta(day),
            }
            for day in range(-40, 250)
        ],
    )
    nearest_by_day = {
        day: min(
            (abs(close - day), close - day, key) for key, close in close_days.items()
        )
        for day in range(-40, 250)
    }
    assert as_dict(
        views.nearest_fund_close(spark, source_dir),
        "ticket_id",
        "days_to_close",
        "close_id",
    ) == {
        day: nearest[1:] for day, nearest in nearest_by_day.items() if nearest[0] <= 30
    }
    assert views.nearest_fund_close(
        spark, source_dir, ignored_status="cancelled"
    ).isEmpty()
