"""Tests for atomic table writes that rewrite only affected partitions, and for scratch data in the shared folder."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from deskmart.operators.joins import last_per_key
from deskmart.session import defaulted
from deskmart.storage.scratch import (
    LoopState,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)
from deskmart.storage.table import Manifest, RowCountError, StoredTable
from tests.comparison import as_dict
from tests.made_up import make_df

MON, TUE, WED = (date(2025, 6, day) for day in (16, 17, 18))
INITIAL_ROWS = {1: (MON, "a"), 2: (TUE, "b"), 3: (WED, "c"), 4: (None, "d")}


def rows(spark, rows_by_id: dict):
    df = make_df(
        spark, "id day value", [(key, *values) for key, values in rows_by_id.items()]
    )
    return df.withColumn("day", F.col("day").cast("date"))


def content(table: StoredTable) -> dict:
    reopened_table = StoredTable(table.spark, table.path, table.date_column)
    return as_dict(reopened_table.read(), "id", "day", "value")


@pytest.fixture
def table(spark, warehouse_dir) -> StoredTable:
    stored_table = StoredTable(spark, f"{warehouse_dir}/things", "day")
    stored_table.replace(rows(spark, INITIAL_ROWS))
    return stored_table


def test_upsert_moves_keys_between_partitions_and_skips_unaffected_partitions(
    spark, table
):
    initial_folders = set(table.manifest().folders)
    batch = {1: (TUE, "moved"), 4: (TUE, "dated"), 5: (TUE, "new")}
    table.upsert(rows(spark, batch), ["id"])
    assert content(table) == INITIAL_ROWS | batch
    assert [
        folder.partition("/")[2]
        for folder in initial_folders & set(table.manifest().folders)
    ] == [f"day={WED}"]
    assert table.dates() == [TUE, WED]


def test_upsert_supports_custom_conflict_resolution_and_deletes(spark, table):
    batch_df = rows(spark, {1: (WED, "A"), 2: (MON, "z")})
    table.upsert(
        batch_df,
        ["id"],
        choose=lambda combined_df: last_per_key(combined_df, ["id"], ["value"]),
    )
    table.upsert(
        rows(spark, {3: (WED, "gone"), 6: (WED, "f")}),
        ["id"],
        keep=F.col("value") != "gone",
    )
    assert content(table) == {
        1: (MON, "a"),
        2: (MON, "z"),
        4: (None, "d"),
        6: (WED, "f"),
    }


def test_empty_upsert_does_not_publish_new_version(spark, table):
    table.upsert(rows(spark, INITIAL_ROWS).limit(0), ["id"])
    assert table.manifest().version == 1


def test_append_new_skips_existing_keys(spark, table):
    for _ in range(2):
        table.append_new(rows(spark, {1: (MON, "again"), 7: (MON, "g")}), ["id"])
    assert content(table) == INITIAL_ROWS | {7: (MON, "g")}


def test_partition_fragmented_by_appends_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("deskmart.storage.table._MAX_FOLDERS_PER_DATE", 3)
    new_rows = {key: (MON, "more") for key in (7, 8, 9)}
    for key, values in new_rows.items():
        table.append(rows(spark, {key: values}))
    assert content(table) == INITIAL_ROWS | new_rows
    assert set(table.manifest().folders_per_date().values()) == {1}


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, table, stop_before_publishing
):
    stop_before_publishing("things")
    batch = {1: (TUE, "moved")}
    with pytest.raises(InterruptedError):
        table.upsert(rows(spark, batch), ["id"])
    assert content(table) == INITIAL_ROWS
    table.upsert(rows(spark, batch), ["id"])
    assert content(table) == INITIAL_ROWS | batch


def test_readers_keep_snapshot_after_replace(spark, table):
    snapshot_df = table.read()
    table.replace(rows(spark, {9: (MON, "only")}))
    assert as_dict(snapshot_df, "id", "day", "value") == INITIAL_ROWS
    assert content(table) == {9: (MON, "only")}


def test_superseded_folders_include_replaced_partitions_but_not_unpublished_writes(
    spark, table
):
    table.upsert(rows(spark, {1: (MON, "new")}), ["id"])
    table._write(rows(spark, {2: (TUE, "unpublished")}))
    (superseded,) = table.superseded_folders().collect()
    assert (
        Path(superseded.folder).name == f"day={MON}"
        and spark.read.parquet(superseded.folder).first().value == "a"
    )


def test_read_matching_uses_separate_range_filter_for_outlier_key(spark, table):
    matched_df = table.read_matching(
        make_df(spark, "id", [(1,), (1000,), (1001,), (1002,)]), ["id"]
    )
    assert as_dict(matched_df, "id", "value") == {1: "a"}
    assert "<= 1)" in matched_df._jdf.queryExecution().optimizedPlan().toString()


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState()
    first_df = state.advance(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert (
        state.advance(first_df.union(first_df)).count() == 6 and not first_file.exists()
    )


def test_row_count_mismatch_prevents_publish(spark, table):
    with pytest.raises(RowCountError):
        table.replace(rows(spark, {9: (MON, "only")}), expected_rows=2)
    assert content(table) == INITIAL_ROWS


def test_schema_change_requires_full_refresh(spark, table):
    with pytest.raises(ValueError, match="full refresh"):
        table.append(rows(spark, INITIAL_ROWS).withColumn("extra", F.lit(1)))


def test_concurrent_writer_cannot_overwrite_published_version(spark, table):
    stale_manifest = table.manifest()
    table.append(rows(spark, {8: (MON, "h")}))
    with pytest.raises(FileExistsError):
        table._publish(Manifest(stale_manifest.version + 1))


def test_empty_table_preserves_schema(spark, table):
    assert (
        table.replace(rows(spark, INITIAL_ROWS).limit(0)).dtypes
        == rows(spark, INITIAL_ROWS).dtypes
    )
    assert content(table) == {}


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = materialize_all(spark.range(3))
        scoped_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_config_defaults_respect_session_settings_and_are_unset_on_exit(spark):
    with defaulted(
        spark,
        {
            "spark.sql.shuffle.partitions": "77",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_config_default_stays_set_until_last_overlapping_context_exits(spark):
    config_key = "spark.deskmart.example"
    first_context, second_context = (
        defaulted(spark, {config_key: "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "on"
    assert spark.conf.get(config_key, None) is None
