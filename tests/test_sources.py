"""Tests for source readers: schema validation, CSV round trips, export parsing and built-in country aliases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskmart.models.views import resolve_countries
from deskmart.sources.country_aliases import COUNTRY_ALIASES
from deskmart.sources.csv_tables import (
    CSV_SOURCES,
    load_csv_sources,
    read_csv,
    write_csv,
)
from deskmart.sources.tables import SchemaError, Sources
from deskmart.sources.ticket_export import load_ticket_export
from deskmart.storage.warehouse import Warehouse
from tests.comparison import as_dict, as_tuples, assert_same_rows
from tests.made_up import at, write_sources

# Synthetic strings that CSV readers tend to alter.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    "null",
    '"',
    '""',
    '"a"',
    ",",
    "a,b",
    "\\",
    "a\\",
    '\\"',
    "\\n",
    "\n",
    "a\r\nb",
    "a\rb",
    "\r",
    "\t",
    "#a",
    " ",
    "﻿a",
    "a\x00b",
    "Юна 🙂",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    tickets = [
        {
            "ticket_id": 2**40 + index,
            "subject": text,
            "partner_label": text,
            "created_at": at("03-09 02:30:00.000001"),
        }
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    partners = [{"partner_id": text} for text in EDGE_CASE_STRINGS]
    sources = Sources(
        spark, write_sources(tmp_path, tickets=tickets, partners=partners)
    )
    for name in ("tickets", "partners"):
        write_csv(sources[name], str(tmp_path / name))
        assert_same_rows(read_csv(spark, name, str(tmp_path / name)), sources[name])


def test_csv_load_output_is_valid_source_directory(
    spark, awkward_dir, tmp_path, warehouse_dir
):
    sources = Sources(spark, awkward_dir)
    for name in CSV_SOURCES:
        write_csv(sources[name], str(tmp_path / f"{name}.csv"))
    load_csv_sources(spark, str(tmp_path), warehouse_dir)
    loaded_sources = Sources(spark, f"{warehouse_dir}/raw")
    loaded_sources.verify([*CSV_SOURCES, "country_aliases"])
    for name in CSV_SOURCES:
        assert_same_rows(loaded_sources[name], sources[name])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_overwrites_and_profiles_table(
    spark, tmp_path, warehouse_dir, line_end
):
    def load_and_profile(*lines: str) -> dict:
        csv_text = line_end.join(["partner_id,partner_name,partner_type", *lines, ""])
        (tmp_path / "partners.csv").write_bytes(csv_text.encode())
        profile_df = load_csv_sources(spark, str(tmp_path), warehouse_dir, ["partners"])
        return as_dict(
            profile_df,
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "total_chars",
        )

    assert load_and_profile('p1,"",', "p2,NA,", "p3,na,") == {
        "partner_id": (3, 0, 3, 6),
        "partner_name": (3, 0, 3, 4),
        "partner_type": (3, 3, 0, 0),
    }
    assert load_and_profile()["partner_id"] == (0, 0, 0, 0)


@pytest.mark.parametrize(
    "header, record",
    [
        (
            "commitment_id,investor_id,close_id,amount,committed_at",
            "1,i,c,many,2025-01-01 00:00:00",
        ),
        (
            "commitment_id,investor_id,close_id,amount,committed_at",
            "1,i,c,5,2025-02-30 00:00:00",
        ),
        ("commitment_id,investor_id,close_id,amount,committed_at", "1,i,c"),
        (
            "commitment_id,close_id,investor_id,amount,committed_at",
            "1,c,i,5,2025-01-01 00:00:00",
        ),
    ],
)
def test_csv_load_fails_on_schema_mismatch(
    spark, tmp_path, warehouse_dir, header, record
):
    (tmp_path / "commitments.csv").write_text(f"{header}\n{record}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv_sources(spark, str(tmp_path), warehouse_dir, ["commitments"])
    assert not Warehouse(spark, warehouse_dir).table("raw", "commitments").exists()


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"partner_id": [1], "partner_name": ["Ash"]}),
        tmp_path / "partners.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="partner_id is bigint, not string; partners.partner_type is missing",
    ):
        Sources(spark, str(tmp_path)).verify(["partners"])
    with pytest.raises(FileNotFoundError, match="tickets.parquet"):
        Sources(spark, str(tmp_path)).verify(["tickets"])


def test_export_lines_are_parsed_or_quarantined_with_reject_reason(
    spark, tmp_path, warehouse_dir
):
    # Synthetic records; all but the first are deliberately corrupted.
    lines = [
        '7,,"Lorn, ""A""",x\\,NA,"",2024-02-29 10:00:00,,,',
        '7,a"b,,,,,,,,',
        "x,,,,,,bad,,,",
        "7,,,,,,2025-02-29 10:00:00,,,",
    ]
    rows = [
        {"line_id": line_id, "file_name": "f.csv", "line_text": line}
        for line_id, line in enumerate([*lines, ""])
    ]
    loaded_df = load_ticket_export(
        spark, write_sources(tmp_path / "in", ticket_export_lines=rows), warehouse_dir
    )
    assert as_dict(
        loaded_df,
        "line_id",
        "reject_reason",
        "requester_name",
        "subject",
        "status",
        "priority",
    ) == {
        0: (None, 'Lorn, "A"', "x\\", "NA", None),
        1: ("shape", None, None, None, None),
        2: ("ticket_id", None, None, None, None),
        3: ("timestamp", None, None, None, None),
    }
    rejected_df = (
        Warehouse(spark, warehouse_dir).table("quarantine", "export_lines").read()
    )
    assert as_tuples(rejected_df)[0] == (1, "f.csv", lines[1], "shape")


def test_country_resolution_falls_back_to_built_in_aliases(spark, tmp_path):
    templates = {"equals": "{}", "prefix": "{} (the)", "contains": "sar of {}, china"}
    expected = {
        templates[kind].format(alias).title(): (code, "fallback")
        for kind, alias, code in COUNTRY_ALIASES
    }
    expected |= {
        "Kyrgyz Republic": ("KGZ", "official_name"),
        "Koreas": (None, "unresolved"),
    }
    source_dir = write_sources(
        tmp_path,
        investors=[{"investor_id": name, "country": name} for name in expected],
        countries=[
            {
                "cca3": "KGZ",
                "common_name": "Kyrgyzstan",
                "official_name": "Kyrgyz Republic",
            }
        ],
        country_aliases=None,
    )
    assert (
        as_dict(
            resolve_countries(spark, source_dir),
            "source_country_name",
            "place_id",
            "match_method",
        )
        == expected
    )
