"""Test the physical plans of the core jobs when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from deskmart.jobs import all_jobs
from deskmart.models.views import resolve_requesters
from deskmart.operators.joins import tiled_join
from tests.comparison import get_executed_plan
from tests.made_up import write_sources


@pytest.mark.parametrize(
    "name",
    [
        "match_partner_labels",
        "ticket_geography",
        "nearest_fund_close",
        "close_support_load",
        "co_investor_pairs",
    ]
    + ["similar_name_candidates", "entity_address_pairs"],
)
def test_every_step_uses_only_equi_joins_and_forces_no_broadcast(
    skew_spark, awkward_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args) -> None:
        if writer._df.sparkSession is skew_spark:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(get_executed_plan(all_jobs()[name](skew_spark, awkward_dir)))
    assert "Join" in "".join(plans) and not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", "".join(plans)
    )


@pytest.mark.parametrize(
    "left_rows, right_rows", [(20, 100_000), (100_000, 20), (4000, 4000)]
)
def test_tiled_join_spreads_hot_key_output_across_tasks(
    skew_spark, left_rows, right_rows
):
    left_df, right_df = (
        skew_spark.range(count).selectExpr("string(id < 0) as key", f"id as {name}")
        for name, count in (("one", left_rows), ("other", right_rows))
    )
    joined_df = tiled_join(left_df, right_df, ["key"]).selectExpr(
        "spark_partition_id() as task"
    )
    rows_per_task = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert (
        sum(rows_per_task) == left_rows * right_rows
        and max(rows_per_task) < sum(rows_per_task) / 5
    )


def test_resolve_requesters_uses_skew_join_for_shared_mailbox_and_prunes_columns(
    skew_spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        tickets=None,
        investors=[
            {"investor_id": f"{n}", "email": f"{n}", "relationship_manager_id": "m"}
            for n in range(3000)
        ],
        relationship_managers=[{"rm_id": "m", "email": "desk"}],
    )
    skew_spark.range(45_000, numPartitions=8).selectExpr(
        "id as ticket_id",
        "if(id % 3 = 0, 'desk', string(id % 3000)) as requester_email",
        "string(id) as requester_name",
    ).write.parquet(f"{source_dir}/tickets.parquet")
    plan = get_executed_plan(
        resolve_requesters(skew_spark, source_dir)
        .groupBy("resolved_investor_id")
        .max("ticket_id")
    )
    assert "skew=true" in plan
    assert (
        "struct<ticket_id:bigint,requester_email:string,requester_name:string>" in plan
    )
