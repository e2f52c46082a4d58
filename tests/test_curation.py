"""Tests for lookup data suggestions. The firms and most places are fictional, and misspellings are intentional."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from deskmart.operators.nearest_text import distances_to_all, distances_to_nearest
from deskmart.quality.curation import (
    suggest_country_aliases,
    suggest_partner_labels,
    timezone_plausibility,
)
from tests.comparison import as_dict, as_tuples
from tests.made_up import at, make_df, write_sources


def test_suggests_closest_name_for_unresolved_countries(spark, tmp_path):
    names = {
        "SUD": "Südmark",
        "NOR": "Norland",
        "NOL": "Nolland",
        "PER": "Peru",
        "ITA": "Italy",
    }
    spellings = [
        "Sudmark",
        "Sudmark",
        "NORLND",
        "Noland",
        "Republic of Norlant",
        "Sudmark Isles",
        "Norland",
        None,
    ]
    spellings += ["Perú", "Itly"]
    source_dir = write_sources(
        tmp_path,
        countries=[
            {"cca3": c, "common_name": n, "official_name": f"Republic of {n}"}
            for c, n in names.items()
        ],
        investors=[
            {"investor_id": str(i), "country": country}
            for i, country in enumerate(spellings)
        ],
    )
    suggestions_df = suggest_country_aliases(spark, source_dir)
    assert as_dict(
        suggestions_df,
        "source_country_name",
        "investors",
        "suggested_place_id",
        "distance",
        "equally_close",
    ) == {
        "Sudmark": (2, "SUD", 0, 1),
        "NORLND": (1, "NOR", 1, 1),
        "Noland": (1, "NOL", 1, 2),
        "Republic of Norlant": (1, "NOR", 1, 1),
        "Sudmark Isles": (1, "SUD", 6, 1),
        "Perú": (1, "PER", 0, 1),
        "Itly": (1, "ITA", 1, 1),
    }


def test_suggests_partners_only_for_unmatched_labels(spark, tmp_path):
    labels = [
        "Ashbby Wealth",
        "ASHBBY WEALTH",
        "Emile",
        "ashby",
        "direct",
        "Emle",
        "Eshbie Welth",
        None,
    ]
    source_dir = write_sources(
        tmp_path,
        partners=[
            {"partner_id": name[0], "partner_name": name}
            for name in ("Ashby Wealth", "Émile & Co")
        ],
        tickets=[
            {"ticket_id": i, "partner_label": label} for i, label in enumerate(labels)
        ],
    )
    assert as_dict(
        suggest_partner_labels(spark, source_dir),
        "label",
        "tickets",
        "suggested_partner_id",
    ) == {
        "ashbby wealth": (2, "A"),
        "emile": (1, "É"),
        "direct": (1, None),
        "emle": (1, "É"),
        "eshbie welth": (1, "A"),
    }


def test_trigram_search_matches_brute_force(spark):
    rng = random.Random(4)

    def make_random_names(column: str, count: int):
        return make_df(
            spark,
            column,
            [("".join(rng.choices("abcd", k=9)) + " wealth",) for _ in range(count)],
        )

    def get_nearest_matches(search_fn) -> list[tuple]:
        pairs = search_fn(texts, names).selectExpr(
            "*", "min(distance) over (partition by typed) as fewest"
        )
        return as_tuples(pairs.where("distance = fewest").distinct())

    texts = make_random_names("typed", 60)
    names = make_random_names("name", 80)
    assert get_nearest_matches(distances_to_nearest) == get_nearest_matches(
        distances_to_all
    )


def test_timezone_is_suspect_only_with_enough_tickets_far_from_business_hours(
    spark, tmp_path
):
    zones = {
        "FIT": ("UTC+01:00", 40),
        "OFF": ("UTC-10:00", 40),
        "FEW": ("UTC-10:00", 4),
        "GMT": ("GMT", 40),
    }
    utc_times = [at(f"03-03 {time}") for time in ("09:30", "11:00", "14:00", "15:30")]
    ticket_rows = [
        (code, utc_times[n % 4] + timedelta(n))
        for code, (_, count) in zones.items()
        for n in range(count)
    ]
    source_dir = write_sources(
        tmp_path,
        countries=[
            {"cca3": code, "common_name": code, "primary_timezone": zone}
            for code, (zone, _) in zones.items()
        ],
        investors=[
            {"investor_id": code, "email": code, "country": code} for code in zones
        ],
        tickets=[
            {"ticket_id": n, "requester_email": code, "created_at": t}
            for n, (code, t) in enumerate(ticket_rows)
        ],
    )
    assert as_dict(
        timezone_plausibility(spark, source_dir), "place_id", "hours_off", "is_suspect"
    ) == {
        "FIT": (pytest.approx(0, abs=1e-9), False),
        "OFF": (pytest.approx(-11), True),
        "FEW": (pytest.approx(-11), False),
    }
