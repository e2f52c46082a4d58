"""Tests against hand-computed results for a small synthetic dataset: three investors, two partners and five tickets."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from deskmart.graph.knowledge import knowledge_graph_edges
from deskmart.models.catalog import ModelCatalog
from deskmart.plans.tags import ticket_tags
from deskmart.quality.assertions import run_assertions
from deskmart.quality.source_checks import failing_ticket_rows
from deskmart.storage.warehouse import Warehouse
from tests.comparison import as_dict, as_tuples
from tests.made_up import at

MONDAY = date(2025, 6, 2)

# Maps each query name to the SQL that selects the part of its result to check, and the expected rows in sorted order.
EXPECTED = {
    "clean_tickets": (
        "select ticket_id, resolution_hours, primary_topic, topic_category from result where ticket_id > 1",
        [
            (2, 6, "kyc", "compliance"),
            (3, None, "kyc", "compliance"),
            (4, 4, "portal", "platform"),
        ]
        + [(5, -1, "other", "other")],
    ),
    "clean_investors": (
        "select email, relationship_manager_id from result",
        [("ada@x.example", "m1"), ("bo@y.example", "m1"), ("cy@x.example", None)],
    ),
    "clean_entities": (
        "select entity_type, kyc_status from result",
        [("individual", "failed"), ("trust", "approved")],
    ),
    "clean_partners": (
        "from result",
        [
            ("p1", "Oak Wealth", "wealth_manager"),
            ("p2", "Elm Capital", "family_office"),
        ],
    ),
    "clean_managers": (
        "select rm_id, rm_name, email from result",
        [("m1", "Sam", "desk@elm.example")],
    ),
    "clean_fund_closes": (
        "select close_status from result",
        [("cancelled",), ("completed",), ("upcoming",)],
    ),
    "clean_countries": (
        "select cca3, timezone_offset_hours from result",
        [("NOR", 0), ("SUD", 5.5)],
    ),
    "enrich_investors": (
        "select investor_id, rm_name, kyc_status, partner_name from result where investor_id > 'b'",
        [
            ("bo", "Sam", "approved", "Oak Wealth"),
            ("cy", None, "failed", "Elm Capital"),
        ],
    ),
    "enrich_fund_closes": (
        "select close_id, partner_name from result",
        [("c1", "Oak Wealth"), ("c2", "Oak Wealth"), ("c3", "Elm Capital")],
    ),
    "ticket_tags": (
        "from result where ticket_id = 2",
        [(2, "kyc", 2, "compliance"), (2, "payment", 1, "close_critical")],
    ),
    "warehouse_assertions": (
        "from result",
        [
            ("analysis_grain", 4, 4, True),
            ("country_coverage", 1, 0, False),
            ("fact_grain", 5, 5, True),
        ]
        + [("requester_coverage", 80, 90, False), ("time_order", 1, 0, False)],
    ),
    "failing_ticket_rows": (
        "from result",
        [
            (5, "hours_out_of_range", 3),
            (5, "resolved_before_created", 3),
            (5, "unknown_topic", 3),
        ],
    ),
    "build_failure_alerts": (
        "select kind, name, tier, observed, expected from result",
        [
            ("assertion", "country_coverage", "P1", 1, 0),
            ("assertion", "requester_coverage", "P1", 80, 90),
            ("assertion", "time_order", "P1", 1, 0),
            ("release", "country_coverage_gate", "P1", 1, 0),
            ("schema_check", "build_ticket_fact.resolution_hours.between", "P1", 1, 0),
            (
                "schema_check",
                "build_ticket_fact.topic_category.accepted_values",
                "P1",
                1,
                0,
            ),
        ],
    ),
    "ambiguous_identity_keys": (
        "from result",
        [("rm_email", "desk@elm.example", 2, "bo", 1)],
    ),
    "unresolved_requester_domains": (
        "from result",
        [("x.example", 3, 1, 1, at("06-04 10:00"), at("06-04 10:00"))],
    ),
    "tickets_before_signup": (
        "from result",
        [(3, "bo", "rm_email", 12, "ada", "rm_email")],
    ),
    "similar_name_candidates": ("from result", [(5, "ada", 1)]),
    "score_requester_matches": (
        "from result",
        [(5, "ada", 2 + 3 + 5, 10 / 12, 1, None)],
    ),
    "manager_ticket_attribution": ("from result", [(3, "bo", 1, "ada", True)]),
    "requester_email_aliases": (
        "from result",
        [("other@y.example", "bo", 1, 0, 0, False)],
    ),
    "investor_identity_clusters": (
        "from result",
        [("ada", "ada", 2), ("bo", "bo", 1), ("cy", "ada", 2)],
    ),
    "entity_address_pairs": (
        "from result",
        [("ada@x.example", "other@y.example", "e1", 2, 1, 2, False)],
    ),
    "build_ticket_crosswalk": (
        "from result where ticket_id > 1",
        [
            (2, "email", "ada", "u1", "ada", "p1", "NOR", False),
            (3, "subject", "ada", "u1", "ada", "p1", "NOR", True),
            (4, "name", "bo", "u2", "bo", "p1", "SUD", False),
            (5, "scored", "ada", "u1", "ada", "p1", "NOR", True),
        ],
    ),
    "status_transitions": (
        "select step, change_id, from_status, to_status, hours_in_previous, is_reopen from result where ticket_id = 1",
        [(1, 1, None, "open", None, False), (2, 2, "open", "pending", 1, False)]
        + [
            (3, 4, "pending", "resolved", 1, False),
            (4, 5, "resolved", "open", 2, True),
        ],
    ),
    "status_periods": (
        "from result where ticket_id = 2",
        [
            (2, 7, "open", at("06-03 10:00"), at("06-03 16:00"), False),
            (2, 8, "closed", at("06-03 16:00"), None, True),
        ],
    ),
    "status_dwell_times": (
        "from result where status in ('open', 'closed')",
        [
            ("closed", MONDAY, 0, 1, None, None, None),
            ("open", MONDAY, 2, 2, 3.5, 3.5, 5.5),
        ],
    ),
    "status_funnel": (
        "select stage, tickets, share from result",
        [(1, 3, 1), (2, 1, 1 / 3), (3, 1, 1 / 3), (4, 0, 0)],
    ),
    "reopen_rate_by_topic": ("from result", [("kyc", 3, 2, 1, 0.5, 7 / 3, 4)]),
    "daily_backlog": (
        "select day(backlog_date), opened, resolved, backlog from result where priority = 'low'",
        [(2, 1, 0, 1), (3, 1, 1, 1), (4, 1, 1, 1)],
    ),
    "backlog_at_close": (
        "from result",
        [("c1", 2, 0, 2), ("c2", 2, 0, 2), ("c3", 0, 0, 0)],
    ),
    "days_to_close_histogram": (
        "from result where tickets > 0",
        [(1, 1, 0, 61 / 4), (2, 1, 0, 61 / 4), (3, 2, 1, 61 / 2)],
    ),
    "topic_by_close_proximity": (
        "from result",
        [
            ("week_before", "compliance", 3, 0.75, 1),
            ("week_before", "platform", 1, 0.25, 1),
        ],
    ),
    "partner_close_activity": ("from result", [("p1", 4, 1, 3, 4, 4 / 3, None)]),
    "repeat_investors": (
        "from result",
        [
            ("ada", "Ada Lorn", 2, 0, at("06-02 10:00"), at("06-03 10:00"), 24, "kyc"),
            ("bo", "Bo Vale", 2, 1, at("06-02 12:00"), at("06-04 04:00"), 40, "kyc"),
        ],
    ),
    "top_requesters_by_partner": (
        "from result",
        [("p1", "ada", 1, 2, 0.5), ("p1", "bo", 2, 2, 0.5)],
    ),
    "new_investor_trajectory": (
        "from result where ticket_number = 2",
        [
            (2, "compliance", 1, 0.5, 6, 153 + 10 / 24),
            (2, "platform", 1, 0.5, 4, 1 + 4 / 24),
        ],
    ),
    "partner_ticket_rate": (
        "from result",
        [("p1", "Oak Wealth", 2, 4, 2, 1), ("p2", "Elm Capital", 1, 0, 0, 2)],
    ),
    "partner_resolution_times": ("from result", [("p1", 4, 3, 4, 4, 5.6)]),
    "partner_type_comparison": (
        "from result",
        [("wealth_manager", 4, 1, 2, 0.25, 0.25, 4, 2)],
    ),
    "partner_compliance_friction": ("from result", [("p1", 3, 0, 0, 1, 0, 0.75, 1, 0)]),
    "topic_partner_heatmap": (
        "from result",
        [("p1", "kyc", 3, 0.75, 0.75, 1), ("p1", "portal", 1, 0.25, 0.25, 1)],
    ),
    "tickets_by_region": (
        "select region, investors, requesting_investors, tickets from result where level = 'region'",
        [("North", 1, 1, 2), ("South", 1, 1, 2), (None, 1, 0, 0)],
    ),
    "committed_capital_by_region": (
        "from result",
        [("North", 200, 0.5), ("South", 200, 0.5)],
    ),
    "local_hour_service": (
        "from result where tickets > 0",
        [(10, 3, 0.75, 3, 4, 4), (18, 1, 0.25, 0, None, None)],
    ),
    "region_hour_staffing": (
        "from result where tickets > 0",
        [
            ("North", 10, 2, 2, 1, 1),
            ("South", 4, 1, 1, 1, 0.5),
            ("South", 12, 1, 0, 1, 0.5),
        ],
    ),
    "business_hours_resolution": (
        "from result where ticket_id > 2",
        [(4, at("06-04 09:30"), at("06-04 13:30"), 4, True)],
    ),
    "ticket_first_response": (
        "select ticket_id, responded_by, wait_hours, is_breach from result",
        [
            (1, "agent 2", 1, False),
            (2, "agent 8", 6, True),
            (3, None, 9.5, True),
            (4, None, None, None),
        ],
    ),
    "first_response_sla": (
        "from result",
        [("North", 2, 0, 1, 0.5, 3.5), ("South", 1, 1, 1, 1, 9.5)],
    ),
    "ticket_slices": (
        "select pooled_mask, priority, tickets, investors, mean_hours from result where pooled_mask >= 30",
        [(30, "high", 1, 1, 2), (30, "low", 3, 2, 5), (31, None, 4, 2, 4)],
    ),
    "tag_combinations": (
        "from result",
        [("kyc,payment", 2, 2, 0.4, 0.4 / (0.6 * 0.4))],
    ),
    "knowledge_graph_edges": (
        "select source_id, target_id, weight from result where source_id in ('3', 'ada', 'c3')",
        [
            ("3", "bo", 1),
            *(("ada", target, 1) for target in ("c1", "c2", "e1", "m1")),
            ("c3", "f2", 1),
            ("c3", "p2", 1),
        ],
    ),
    "kyc_risk_neighbours": (
        "from result",
        [
            ("p2", "ada", 1, False, True, False),
            ("p2", "bo", 1, False, True, True),
            ("p2", "cy", 1, True, False, True),
        ],
    ),
    "managers_with_pre_close_tickets": (
        "from result",
        [("m1", "c1", 4, 2, at("06-04 04:00"))],
    ),
    "co_investment_clusters": (
        "from result",
        [("ada", "ada", 3, 1), ("bo", "ada", 3, 2), ("cy", "ada", 3, 1)],
    ),
    "influence_rank": (
        "select node_id, degree, round(score, 3) from result",
        [("ada", 2, 0.246), ("bo", 3, 0.367), ("cy", 1, 0.141), ("m1", 2, 0.246)],
    ),
    "withdrawal_contagion": (
        "from result",
        [("ada", 0, "ada", 20), ("bo", 1, "ada", 15), ("cy", 2, "ada", 0)],
    ),
    "support_pattern_communities": (
        "from result",
        [("ada", 1, "ada", 2), ("bo", 1, "ada", 2)],
    ),
}


@pytest.mark.parametrize("folder", ["worked_dir"])
@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(query_result, name, folder):
    sql, expected = EXPECTED[name]
    with duckdb.connect() as connection:
        connection.register("result", query_result())
        actual = connection.sql(f"{sql} order by all").fetchall()
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def test_missing_and_duplicate_rows_fail_grain_assertions(spark, worked_dir):
    models = ModelCatalog(spark, worked_dir)
    fact_df, analysis_df = models.marts()
    results_df = run_assertions(
        models, fact_df.where("ticket_id != 5"), analysis_df.union(analysis_df)
    )
    assert as_dict(
        results_df.where("assertion like '%grain'"),
        "assertion",
        "observed",
        "expected",
        "passed",
    ) == {
        "fact_grain": (4, 5, False),
        "analysis_grain": (8, 4, False),
    }


def test_side_output_tables_can_be_read_back(spark, worked_dir, warehouse_dir):
    for job in (ticket_tags, knowledge_graph_edges, failing_ticket_rows):
        job(spark, worked_dir, warehouse_dir)
    get_table = Warehouse(spark, warehouse_dir).table
    assert as_dict(get_table("analytics", "tags").read(), "tag", "tag_category") == {
        "kyc": "compliance",
        "payment": "close_critical",
        "portal": "platform",
        "misc": "other",
    }
    assert sorted(
        node_id for _, node_id in as_tuples(get_table("graph", "nodes").read())
    ) == sorted("1 2 3 4 5 ada bo cy e1 e2 m1 p1 p2 c1 c2 c3 f1 f2".split())
    assert set(
        as_tuples(
            get_table("quality", "failing_tickets").read().select("ticket_id", "status")
        )
    ) == {(5, " Open")}
