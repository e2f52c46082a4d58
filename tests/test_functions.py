"""Tests for column expressions on boundary values."""

from __future__ import annotations

import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from deskmart.functions import clock, text, topics
from deskmart.functions.numbers import ratio, rounded_percentage
from tests.made_up import at, make_df


@pytest.fixture
def check(harsh_spark):
    """Return a helper that asserts a column function's output for each `(*inputs, expected)` case."""

    def assert_cases(column_fn, *cases):
        columns = [f"c{index}" for index in range(len(cases[0]) - 1)]
        df = make_df(harsh_spark, " ".join(columns), [case[:-1] for case in cases])
        assert [
            row[0] for row in df.select(column_fn(*map(F.col, columns))).collect()
        ] == [c[-1] for c in cases]

    return assert_cases


def test_strips_only_one_title_followed_by_whitespace(check):
    check(
        text.without_title,
        (" Mr. Ada Lorn", "Ada Lorn"),
        ("mrs\t Ada", "Ada"),
        ("Mr Dr Ada", "Dr Ada"),
        ("Mrs.Ada", "Mrs.Ada"),
        ("Missy Orr", "Missy Orr"),
        ("Dr ", "Dr"),
        (None, None),
    )


def test_case_folding_trims_spaces_but_preserves_other_whitespace(check):
    check(text.folded, (" ÄB ", "äb"), ("\tA ", "\ta "), (" ", ""))


def test_name_normalization_removes_diacritics_and_hyphens_but_keeps_non_ascii_letters(
    check,
):
    check(
        text.plain_name,
        ("Jean-Pierre \t MÜLLER-", "jean pierre muller"),
        ("Renée", "renee"),
        ("Йорн Øst", "иорн øst"),
        ("한", "한"),
        (None, None),
    )


def test_accent_removal_matches_nfd_without_combining_marks(check):
    composed = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if not unicodedata.is_normalized("NFD", char)
    ]
    samples = ["".join(composed[start::200]) for start in range(200)]
    decomposed = (unicodedata.normalize("NFD", sample) for sample in samples)
    expected = (
        "".join(char for char in nfd_text if unicodedata.category(char)[0] != "M")
        for nfd_text in decomposed
    )
    check(text.without_accents, *zip(samples, expected))


def test_email_domain_is_text_after_last_at_sign(check):
    check(text.email_domain, ("a@b@c.example", "c.example"), ("a@", ""), ("a", None))


def test_topic_and_category_rank_tags_differently(check):
    check(
        lambda tags: F.array(topics.primary_topic(tags), topics.topic_category(tags)),
        ("onboarding,payment", ["payment", "compliance"]),
        ("commitment,kyc", ["kyc", "compliance"]),
        ("accessibility", ["access", "platform"]),
        ("KYC", ["other", "other"]),
        (None, ["other", "other"]),
    )


def test_tag_list_normalizes_and_deduplicates_preserving_order(check):
    check(topics.tag_list, (" B , a,, ,b,c d", ["b", "a", "c d"]), (",", []))


def test_utc_offsets(check):
    check(
        clock.utc_offset_hours,
        ("UTC", 0.0),
        ("UTC+11:30", 11.5),
        ("UTC-03:30", -3.5),
        ("UTC+26:00", 26.0),
        ("UTC+3", None),
        ("utc", None),
        ("UTC+01:00\n", None),
        (None, None),
    )


def test_local_hour_rounds_halves_away_from_zero(check):
    check(
        clock.local_hour,
        (at("03-09 02:30"), 5.5, 8),
        (at("03-09 02:30"), -3.5, 22),
        (at("03-09 23:00"), None, None),
    )


def test_hours_between_ignores_dst_in_session_timezone(check):
    check(
        clock.hours_between,
        (at("03-09 01:30"), at("03-09 03:00"), 1.5),
        (at("03-09 02:30"), at("03-09 02:00"), -0.5),
    )


def test_business_hours_skip_nights_and_weekends(check):
    check(
        clock.business_hours_between,
        (at("06-13 17:00"), at("06-16 10:30"), 2.5),
        (at("06-14 10:00"), at("06-15 17:00"), 0.0),
        (at("06-16 00:00"), at("06-30 00:00"), 90.0),
        (at("06-16 18:00"), at("06-17 09:00"), 0.0),
    )


def test_percentages_round_half_up_exactly(check):
    check(
        rounded_percentage,
        (1799, 2000, 90.0),
        (17989, 20000, 89.9),
        (1, 3, 33.3),
        (0, 0, None),
    )


def test_ratio_is_null_for_zero_denominator(check):
    check(ratio, (1, 4, 0.25), (1, 0, None))
