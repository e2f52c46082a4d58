"""Tests for the data that jobs shuffle when no table is small enough to broadcast."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from deskmart.jobs import all_jobs
from deskmart.models.catalog import ModelCatalog
from deskmart.operators.edit_distance import find_similar_strings
from deskmart.storage.scratch import materialize
from deskmart.storage.shards import SHARD, DateShards
from deskmart.storage.table import StoredTable
from tests.comparison import as_dict, as_tuples
from tests.made_up import make_df


def parse_exchanges(plan) -> Iterator[dict[str, str]]:
    """Yield a mapping of column names to types for each shuffle exchange in a physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from parse_exchanges(plan.executedPlan())
    if node_name == "Exchange":
        yield dict(re.findall(r"(\w+):(\w+)", plan.schema().catalogString()))
    children = plan.children()
    for index in range(children.size()):
        yield from parse_exchanges(children.apply(index))


@pytest.fixture
def shuffles(skew_spark, monkeypatch) -> list[dict[str, str]]:
    """Record the shuffle schemas of every DataFrame that the session writes."""
    shuffle_schemas = []

    def record_shuffles(write_method):
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            if writer._df.sparkSession is skew_spark:
                plan = writer._df._jdf.queryExecution().executedPlan()
                assert not re.search("Cartesian|NestedLoop|Broadcast", plan.toString())
                shuffle_schemas.extend(parse_exchanges(plan))
            write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            record_shuffles(getattr(DataFrameWriter, method_name)),
        )
    return shuffle_schemas


def test_upsert_shuffles_retained_rows_once(skew_spark, warehouse_dir, shuffles):
    df = skew_spark.range(9).selectExpr(
        "id", "date_from_unix_date(int(id % 2)) as day", "string(id) as value"
    )
    table = StoredTable(skew_spark, f"{warehouse_dir}/things", "day")
    table.replace(df)
    shuffles.clear()
    table.upsert(df.where("id = 3"), ["id"])
    assert [SHARD in columns for columns in shuffles if "value" in columns] == [
        False,
        True,
    ]


@pytest.mark.parametrize("reopened", [False, True])
def test_skewed_partition_is_sharded_and_upsert_preserves_rows(
    harsh_spark, warehouse_dir, reopened
):
    day_expr = "case when id < 90 then date'2025-06-16' when id < 95 then date'1970-01-01' end as day"
    df = harsh_spark.range(100).selectExpr("id", day_expr, "'old' as value")
    shards = DateShards.of(df, "day", ["id"])
    assert (
        max(row["count"] for row in shards.rows.groupBy(SHARD).count().collect()) <= 24
    )
    table = StoredTable(harsh_spark, f"{warehouse_dir}/some things", "day")
    table.replace(shards, expected_rows=100)
    if reopened:
        table = StoredTable(harsh_spark, table.path, "day")
    batch_df = df.where("id in (3, 99)").selectExpr(
        "id", "date'2025-06-17' as day", "'new' as value"
    )
    table.upsert(batch_df, ["id"])
    expected = as_dict(df, "id", "day", "value") | as_dict(
        batch_df, "id", "day", "value"
    )
    assert (
        as_dict(table.read(), "id", "day", "value") == expected
        and table.read().count() == 100
    )


def test_reading_current_tickets_does_not_rescan_change_feed(spark, worked_dir):
    files = ModelCatalog(spark, worked_dir).current_raw_tickets.inputFiles()
    assert files and not any("ticket_updates" in file for file in files)


def test_directory_is_filtered_to_entries_matching_batch(spark, worked_dir):
    models = ModelCatalog(spark, worked_dir)
    filtered_directory = models.directory.asked_by(
        models.tickets.where("ticket_id in (1, 4)")
    )
    assert sorted(
        row.investor_id for row in filtered_directory.investor_ids().collect()
    ) == ["ada", "bo"]


def test_find_similar_strings_does_not_shuffle_blocking_keys(skew_spark, shuffles):
    left = make_df(skew_spark, "one", [("windmill",)])
    right = make_df(skew_spark, "other", [("windsills",), ("wind",)])
    assert as_tuples(
        materialize(find_similar_strings(left, "one", right, "other"))
    ) == [("windmill", "windsills", 2)]
    assert shuffles and not any("remainder" in columns for columns in shuffles)


def test_strings_with_skewed_prefix_are_shuffled_by_key_and_all_matched(
    skew_spark, shuffles, monkeypatch
):
    monkeypatch.setattr("deskmart.operators.edit_distance._TEXTS_PER_TASK", 500)
    strings_df = skew_spark.range(400).selectExpr(
        "concat(repeat('a', 20), md5(string(id))) as other"
    )
    matches_df = find_similar_strings(
        strings_df.selectExpr("concat(other, 'xy') as one"), "one", strings_df, "other"
    )
    assert as_tuples(matches_df) == sorted(
        ((f"{text}xy", text, 2) for (text,) in as_tuples(strings_df)), key=repr
    )
    assert any("remainder" in columns for columns in shuffles)


def test_crosswalk_does_not_shuffle_unused_ticket_columns(
    skew_spark, worked_dir, shuffles
):
    assert all_jobs()["build_ticket_crosswalk"](skew_spark, worked_dir).count() == 5
    assert shuffles and not any(
        {"tags", "status", "resolved_at"} & columns.keys() for columns in shuffles
    )


def test_label_propagation_shuffles_numeric_labels(skew_spark, worked_dir, shuffles):
    communities_df = all_jobs()["support_pattern_communities"](skew_spark, worked_dir)
    assert as_dict(communities_df, "investor_id", "community_id") == {
        "ada": "ada",
        "bo": "ada",
    }
    assert {columns["heard"] for columns in shuffles if "heard" in columns} == {
        "bigint"
    }
