"""Evaluate the ML models on held-out tickets."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from deskmart.learning.anomalies import learned_metric_anomalies
from deskmart.learning.requesters import learned_requester_match
from deskmart.learning.resolution_time import learned_resolution_time
from deskmart.learning.segments import learned_investor_segments
from deskmart.learning.topics import learned_ticket_topic
from deskmart.learning.volume import learned_volume_forecast
from tests.comparison import as_dict, as_tuples
from tests.made_up import at, make_source_table, write_sources

CUTOFF = at("04-01 00:00")
FORECAST_FROM = at("05-15 00:00")


@pytest.fixture
def with_changed_tickets(sample_dir, tmp_path):
    """Return a factory that copies the sample tables and applies a transform to every ticket."""

    def copy_sources(transform) -> str:
        output_dir = shutil.copytree(
            sample_dir,
            tmp_path / "changed",
            ignore=shutil.ignore_patterns("tickets.parquet"),
        )
        output_dir.chmod(0o755)
        tickets = [
            transform(ticket)
            for ticket in pq.read_table(f"{sample_dir}/tickets.parquet").to_pylist()
        ]
        pq.write_table(
            make_source_table("tickets", tickets), output_dir / "tickets.parquet"
        )
        return str(output_dir)

    return copy_sources


def is_created_since(ticket: dict, cutoff) -> bool:
    return ticket["created_at"] is not None and ticket["created_at"] >= cutoff


def test_models_fit_on_single_training_ticket(spark, tmp_path):
    ada = {
        "requester_email": "ada",
        "requester_name": "Ada Lorn",
        "partner_label": "oak",
    }
    source_dir = write_sources(
        tmp_path,
        investors=[{"investor_id": "ada", "email": "ada", "full_name": "Ada Lorn"}],
        partners=[{"partner_id": "p1", "partner_name": "Oak Row"}],
        tickets=[
            {
                "ticket_id": 1,
                "created_at": at("03-01 10:00"),
                "resolved_at": at("03-01 12:00"),
                "tags": "kyc",
                **ada,
            },
            {"ticket_id": 2, "created_at": at("06-01 10:00"), **ada},
            {"ticket_id": 3, **ada},
        ],
    )
    topics = as_dict(
        learned_ticket_topic(spark, source_dir),
        "ticket_id",
        "predicted_topic",
        "confidence",
    )
    assert topics == {2: ("kyc", 1.0), 3: ("kyc", 1.0)}
    assert as_tuples(learned_resolution_time(spark, source_dir)) == [
        (2, pytest.approx(2.0))
    ]
    assert as_tuples(learned_requester_match(spark, source_dir)) == [(2, "ada", 1.0)]
    assert as_tuples(learned_investor_segments(spark, source_dir)) == [
        ("ada", 3, 0, 0.0)
    ]
    assert (
        learned_volume_forecast(spark, source_dir)
        .where("predicted_tickets between 0 and 1")
        .count()
        == 28
    )


def test_requester_match_corrects_typo_that_matches_another_investor(spark, tmp_path):
    names = {
        f"{letter}{suffix}": f"{letter * 4} {letter * 4}{suffix}"
        for letter in "bcdfgh"
        for suffix in "xy"
    }
    tickets = [
        {
            "requester_email": key,
            "requester_name": names[key[0] + suffix],
            "partner_label": f"firm-{key[1]}",
        }
        for key in names
        for suffix in ("x", "y", key[1])
    ]
    dated_tickets = [
        ticket | {"created_at": at(ts)}
        for ts in ("03-01 10:00", "06-01 10:00")
        for ticket in tickets
    ]
    source_dir = write_sources(
        tmp_path,
        partners=[
            {"partner_id": suffix, "partner_name": f"firm-{suffix}"} for suffix in "xy"
        ],
        entities=[{"entity_id": suffix, "partner_id": suffix} for suffix in "xy"],
        investors=[
            {"investor_id": k, "email": k, "full_name": name, "entity_id": k[1]}
            for k, name in names.items()
        ],
        tickets=[
            ticket | {"ticket_id": ticket_id}
            for ticket_id, ticket in enumerate(dated_tickets)
        ],
    )
    predicted = as_dict(
        learned_requester_match(spark, source_dir), "ticket_id", "predicted_investor_id"
    )
    assert predicted == {
        ticket_id: ticket["requester_email"]
        for ticket_id, ticket in enumerate(tickets, len(tickets))
    }


def lowest_k_means_cost(points: np.ndarray, n_init: int = 10) -> float:
    def compute_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 4, replace=False
        )
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        return squared_distances.min(axis=1).sum()

    return min(map(compute_cost, range(n_init)))


def test_anomaly_detection_flags_injected_incidents_but_not_weekend_dips(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    spike_day = 30
    outage_day = 45
    low_match_day = 60
    delayed_day = 75
    tickets, updates = [], []
    for day in range(100):
        created_at = at("01-06 10:00") + timedelta(day)
        baseline_volume = 30 if created_at.weekday() >= 5 else 100
        for _ in range(
            rng.poisson(baseline_volume * {spike_day: 3, outage_day: 0}.get(day, 1))
        ):
            is_known = rng.random() < (0.5 if day == low_match_day else 0.95)
            tickets.append(
                {
                    "ticket_id": len(tickets),
                    "created_at": created_at,
                    "requester_email": "ada" * is_known,
                }
            )
            delay = timedelta(minutes=rng.exponential(90 if day == delayed_day else 2))
            updates.append(
                tickets[-1]
                | {"updated_at": created_at, "received_at": created_at + delay}
            )
    investors = [{"investor_id": "ada", "email": "ada"}]
    source_dir = write_sources(
        tmp_path, tickets=tickets, ticket_updates=updates, investors=investors
    )
    incidents_df = (
        learned_metric_anomalies(spark, source_dir)
        .where("is_incident")
        .select("metric", "metric_date")
    )
    assert {
        (metric, (day - date(2025, 1, 6)).days)
        for metric, day in as_tuples(incidents_df)
    } == {
        ("ticket_volume", spike_day),
        ("ticket_volume", outage_day),
        ("investor_match_rate", low_match_day),
        ("feed_delay_minutes", delayed_day),
    }
