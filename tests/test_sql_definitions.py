"""Smoke tests for queries without an SQL definition, run on edge-case and empty tables."""

from __future__ import annotations

import math

import pytest

from deskmart.jobs import all_jobs
from deskmart.sql_definitions import defined_queries

JOBS_WITH_SQL = [name for name in all_jobs() if name in defined_queries()]
JOBS_WITHOUT_SQL = [
    name for name in all_jobs() if name not in {*JOBS_WITH_SQL, "load_csv_sources"}
]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_queries_without_sql_return_finite_values_on_edge_case_and_empty_tables(
    query_result, name, folder
):
    rows = query_result().to_pylist()
    # A build with no tickets fails its coverage assertion, which triggers an alert.
    assert bool(rows) == (folder == "awkward_dir" or name == "build_failure_alerts")
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
