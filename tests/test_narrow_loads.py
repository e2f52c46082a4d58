"""Test that builds and loads shuffle only the rows and columns they need, without changing the results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from deskmart.functions.records import pack_columns, unpack_columns
from deskmart.jobs import all_jobs
from deskmart.models.catalog import ModelCatalog
from deskmart.models.labels import match_labels_to_partners
from deskmart.operators.key_filter import filter_by_keys
from deskmart.plans.incremental import tickets_to_load
from tests import test_shuffles
from tests.comparison import as_dict, as_tuples
from tests.made_up import write_sources

shuffles = test_shuffles.shuffles


def test_pack_and_unpack_columns_round_trip(spark):
    # Synthetic values covering control characters and invalid UTF-8.
    texts = [None, "", " ", "é", "\x1e", "\x1f", "\x1e0", "\x1e1", "\x1f\x1e\x1f"]
    rows = [
        (left, flag, right)
        for left in texts
        for right in texts
        for flag in (None, True, False)
    ]
    df = spark.createDataFrame(rows, "one string, flag boolean, other string")
    df = df.union(df.selectExpr("concat(one, string(x'ff'))", "flag", "other"))
    restored_df = unpack_columns(
        df.select(pack_columns(df.columns).alias("record")), "record", df.dtypes
    )
    byte_exact_exprs = ("hex(one)", "flag", "hex(other)")
    assert as_tuples(restored_df.selectExpr(*byte_exact_exprs)) == as_tuples(
        df.selectExpr(*byte_exact_exprs)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        name, children = plan.nodeName(), plan.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_batch_lookup_prunes_directory_before_shuffle(skew_spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        tickets=[{"ticket_id": n, "requester_email": f"{n}"} for n in range(20)],
        investors=[{"investor_id": f"{n}", "email": f"{n}"} for n in range(3000)],
    )
    models = ModelCatalog(skew_spark, source_dir)
    models.pin_lookups()
    addresses_df = models.directory.asked_by(models.tickets).addresses
    assert 20 <= count_shuffled_rows(addresses_df) < 300 and addresses_df.count() == 20


@pytest.mark.parametrize("key_count", [0, 500])
def test_filter_by_keys_is_exact_with_no_keys_or_saturated_filter(
    spark, monkeypatch, key_count
):
    monkeypatch.setattr("deskmart.operators.key_filter._MOST_WORDS", 4)
    keys_df = spark.range(key_count).selectExpr("int(id * 3) as id")
    assert sorted(
        row.id for row in filter_by_keys(spark.range(2000), keys_df).collect()
    ) == list(range(0, key_count * 3, 3))


def test_build_and_checks_deduplicate_addresses_and_names_once(
    skew_spark, worked_dir, shuffles
):
    summary_df = all_jobs()["build_warehouse"](skew_spark, worked_dir)
    assert as_dict(summary_df, "model", "row_count")["resolve_requesters"] == 5
    assert (
        sum({"key_value", "created_at"} <= columns.keys() for columns in shuffles) == 2
    )


def test_label_matching_shuffles_few_substrings(skew_spark):
    partners_df = skew_spark.range(100).selectExpr(
        "id as partner_id", "left(md5(string(id)), 12 + id % 20) partner_name"
    )
    matches_df = match_labels_to_partners(
        partners_df.selectExpr(
            "concat('the ', partner_name, ' desk') as partner_label"
        ),
        partners_df,
    )
    assert 100 <= count_shuffled_rows(matches_df) < 10_000
    assert sorted(row.label_partner_id for row in matches_df.collect()) == list(
        range(100)
    )


@pytest.fixture
def changed_dir(tmp_path) -> str:
    """Write two tickets with unknown requesters, plus an update that gives the second an investor's email."""
    ts = datetime(2025, 6, 15)
    timestamps = {"created_at": ts, "updated_at": ts, "received_at": ts}
    return write_sources(
        tmp_path,
        tickets=[{"ticket_id": n, "created_at": ts} for n in (1, 2)],
        ticket_updates=[{"ticket_id": 2, "requester_email": "ada", **timestamps}],
        investors=[{"investor_id": "a", "email": "ada"}],
    )


def test_merge_shuffles_text_only_to_seed_deduplicate_repartition_and_write(
    skew_spark, changed_dir, shuffles
):
    fact_df = all_jobs()["merge_ticket_fact"](skew_spark, changed_dir)
    assert as_dict(fact_df, "ticket_id", "investor_id") == {1: None, 2: "a"}
    assert sum("subject" in columns for columns in shuffles) == 4


def test_stale_dates_are_found_without_shuffling_text(
    skew_spark, worked_dir, warehouse_dir
):
    stale_df = all_jobs()["stale_fact_dates"](skew_spark, worked_dir, warehouse_dir)
    exchanges = list(
        test_shuffles.parse_exchanges(stale_df._jdf.queryExecution().executedPlan())
    )
    assert exchanges and not any("subject" in columns for columns in exchanges)


def test_catch_up_does_not_shuffle_text_in_lookup_joins(
    skew_spark, changed_dir, shuffles
):
    fact_df = all_jobs()["catch_up_daily_loads"](skew_spark, changed_dir)
    assert as_dict(fact_df, "ticket_id", "investor_id") == {1: None, 2: "a"}
    assert shuffles and not any(
        {"subject", "_our_key_value"} <= columns.keys() for columns in shuffles
    )


def test_daily_load_prunes_feed_but_detects_changed_creation_dates(spark, tmp_path):
    run_day = datetime(2025, 6, 15)
    next_day = datetime(2025, 6, 16)
    versions = [
        (1, next_day, run_day),
        (2, run_day, run_day),
        (2, next_day, next_day),
        (3, run_day, next_day),
    ]
    versions += [(n, next_day, next_day) for n in range(10, 1000)]
    source_dir = write_sources(
        tmp_path,
        tickets=[
            {"ticket_id": n, "created_at": created}
            for n, created in {1: run_day, 3: next_day, 4: run_day}.items()
        ],
        ticket_updates=[
            {"ticket_id": n, "created_at": created, "updated_at": updated}
            for n, created, updated in versions
        ],
    )
    models = ModelCatalog(spark, source_dir)
    assert tickets_to_load(models, run_day.date()).count() == 994
    models.warehouse.fact.replace(
        spark.sql("select 1L as ticket_id, date'2025-06-15' as created_date_key")
    )
    tickets_df = tickets_to_load(models, run_day.date())
    assert sorted(row.ticket_id for row in tickets_df.collect()) == [3, 4]
    assert (
        spark.read.parquet(
            *(file for file in tickets_df.inputFiles() if source_dir not in file)
        ).count()
        < 100
    )


def test_coverage_gate_reuses_countries_resolved_by_build(
    skew_spark, worked_dir, shuffles
):
    all_jobs()["country_coverage_gate"](skew_spark, worked_dir)
    assert (
        sum({"source_country_name", "by_0"} <= columns.keys() for columns in shuffles)
        == 1
    )
