"""Tests that streaming results match batch results regardless of micro-batch boundaries, event order or restarts."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from deskmart.models.catalog import ModelCatalog
from deskmart.storage.warehouse import Warehouse
from deskmart.streaming.feeds import BATCH_BYTES_SETTING, read_feed, run_stream
from deskmart.streaming.statuses import stream_sla_alerts
from deskmart.streaming.tickets import stream_coverage_alerts, stream_topic_activity
from tests.comparison import as_dict, as_tuples
from tests.made_up import at, make_source_table, write_sources

FEEDS = ("ticket_updates", "ticket_status_history")

# For each job, a table that it writes late in a micro-batch, after other tables have been published.
FAILURE_POINTS = {
    "stream_ticket_fact": "live/ticket_fact",
    "stream_status_ingest": "quarantine/status_changes",
    "stream_ticket_state": "live/ticket_state",
    "stream_topic_activity": "live/topic_activity",
    "stream_sla_alerts": "state/awaiting_first_response",
    "stream_coverage_alerts": "live/requester_coverage",
    "stream_update_attribution": "live/attributed_updates",
}


def write_feed_file(source_dir: str, feed: str, rows: list[dict]) -> None:
    feed_dir = Path(source_dir) / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(make_source_table(feed, rows), feed_dir / f"{uuid4().hex}.parquet")


def test_update_twelve_days_late_is_counted_without_state_store(
    spark, tmp_path, warehouse_dir
):
    source_dir = write_sources(tmp_path / "sources", **dict.fromkeys(FEEDS))
    for event_time in ("06-28 10:00", "06-15 23:50", "06-16 00:10", "06-28 10:00"):
        write_feed_file(
            source_dir,
            "ticket_updates",
            [{"ticket_id": 1, "updated_at": at(event_time)}],
        )
        counts = as_dict(
            stream_topic_activity(spark, source_dir, warehouse_dir),
            "span_start",
            "updates",
        )
    assert sum(counts.values()) == 12 and counts[at("06-15 23:15")] == 2
    assert not list(Path(warehouse_dir).glob("checkpoints/*/state"))


def test_micro_batch_size_is_limited_by_bytes_setting(spark, tmp_path, warehouse_dir):
    source_dir = write_sources(tmp_path / "sources", **dict.fromkeys(FEEDS))
    for ticket_id in range(9):
        write_feed_file(source_dir, "ticket_updates", [{"ticket_id": ticket_id}])
    session, batch_sizes = spark.newSession(), []
    session.conf.set(BATCH_BYTES_SETTING, "100")
    models = ModelCatalog(session, source_dir, warehouse_dir)
    run_stream(
        models,
        "sizes",
        read_feed(models, "ticket_updates"),
        lambda df: batch_sizes.append(df.count()),
    )
    assert batch_sizes == [1] * 9


def test_unanswered_ticket_alert_is_retracted_by_late_arriving_response_within_sla(
    spark, tmp_path, warehouse_dir
):
    source_dir = write_sources(tmp_path / "sources", **dict.fromkeys(FEEDS))

    def ingest_and_get_alerts(
        change_id: int, ticket_id: int, status: str, event_time: str
    ) -> dict:
        change = {
            "change_id": change_id,
            "ticket_id": ticket_id,
            "status": status,
            "changed_at": at(event_time),
        }
        write_feed_file(source_dir, "ticket_status_history", [change])
        stream_sla_alerts(spark, source_dir, warehouse_dir)
        return as_dict(
            Warehouse(spark, warehouse_dir).table("alerts", "first_response").read(),
            "ticket_id",
            "tier",
        )

    assert ingest_and_get_alerts(1, 1, "open", "06-15 22:00") == {}
    assert ingest_and_get_alerts(2, 2, "open", "06-16 02:01") == {1: "P1"}
    assert ingest_and_get_alerts(3, 1, "pending", "06-16 02:00") == {}


def test_late_arriving_first_version_reattributes_ticket_and_clears_alert(
    spark, tmp_path, warehouse_dir
):
    investors = [{"investor_id": "ada", "email": "ada@x.example"}]
    source_dir = write_sources(
        tmp_path / "sources", investors=investors, **dict.fromkeys(FEEDS)
    )

    def ingest_and_get_alerts(email: str, event_time: str) -> list[tuple]:
        update = {
            "ticket_id": 1,
            "requester_email": email,
            "updated_at": at(event_time),
        }
        write_feed_file(source_dir, "ticket_updates", [update, update])
        stream_coverage_alerts(spark, source_dir, warehouse_dir)
        alerts_df = (
            Warehouse(spark, warehouse_dir).table("alerts", "live_coverage").read()
        )
        return as_tuples(alerts_df.select("tickets", "tier"))

    assert ingest_and_get_alerts("stranger@x.example", "06-16 10:00") == [(1, "P2")]
    assert ingest_and_get_alerts("ada@x.example", "06-15 10:00") == []
