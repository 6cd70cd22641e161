"""Merges and streams: idempotent batches, any arrival order, restart from a checkpoint."""

from __future__ import annotations


import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import events as E
from fleetlens.sources import ingest
from fleetlens.sources.catalog import Catalog
from fleetlens.streaming import queries as S
from fleetlens.sources.schemas import AGENT_EVENTS
from fleetlens.streaming.keyed import IncrementalCounts, KeyedTable, earliest
from tests.compare import assert_same


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrival_files(spark, folder: str, pieces: int = 4) -> str:
    """Writes the event table as several files in a shuffled order of arrival."""
    src = spark.read.parquet(f"{folder}/agent_events.parquet")
    out = _scratch() + "/incoming"
    parts = src.withColumn("_p", F.pmod(F.xxhash64("event_id", "date_created"), F.lit(pieces)))
    for p in range(pieces):
        parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{out}/{p}")
    return out + "/*"


def test_merge_is_idempotent_and_order_free(spark, sf001):
    t = Catalog(spark, sf001)
    ev = t.events
    early = ev.filter(F.col("date_created") < F.lit("2024-01-24").cast("timestamp_ntz"))
    late = ev.filter(F.col("date_created") >= F.lit("2024-01-24").cast("timestamp_ntz"))
    root = _scratch() + "/events"
    once = ingest.event_log_merge(spark, [late, early], root)
    again = ingest.event_log_merge(spark, [early], root, first_batch_id=2)
    expected = earliest(ev).collect()
    assert_same([tuple(r) for r in once.collect()], [tuple(r) for r in expected], "merge")
    assert_same([tuple(r) for r in again.collect()], [tuple(r) for r in expected], "re-merge")
    assert once.count() == ev.select("event_id").distinct().count()


def test_ingest_quarantines_invalid_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Catalog(spark, folder)
    out = _scratch()
    table, quarantine = ingest.event_log_ingest(spark, t.path("agent_events"), t.subtypes, out)
    total = t.events.count()
    valid = ingest.validity(t.events, t.subtypes).filter("_valid")
    assert quarantine.count() == total - valid.count()
    assert table.count() == valid.select("event_id").distinct().count()
    assert table.groupBy("event_id").count().filter("count > 1").count() == 0
    days = [d for d in os.listdir(out + "/events") if d.startswith("received_day=")]
    assert len(days) > 10


def test_enforcement_stream_survives_restart(spark, sf001):
    t = Catalog(spark, sf001)
    source = _arrival_files(spark, sf001)
    state = _scratch()
    first = S.enforcement_counts_stream(t, source, state, files_per_trigger=1)
    again = S.enforcement_counts_stream(t, source, state, files_per_trigger=1)
    ev = earliest(E.classify_enforcement(t.events.select("event_id", "time", "date_created", "host_id",
                                                            "subtype"), t)
                  .select("event_id", "time", "date_created", "host_id", "subtype"))
    expected = S.enforcement_counts(t, ev).collect()
    assert_same([tuple(r) for r in first.collect()], [tuple(r) for r in expected], "stream")
    assert_same([tuple(r) for r in again.collect()], [tuple(r) for r in expected], "restart")


def test_replayed_batch_changes_nothing(spark, sf001):
    t = Catalog(spark, sf001)
    root = _scratch() + "/t"
    table = ingest.event_table(spark, root)
    batch = t.events.filter(F.col("host_id") == 1)
    table.merge(batch, 0)
    before = sorted(tuple(r) for r in table.view().collect())
    table.merge(batch, 0)
    table.merge(batch, 1)
    assert sorted(tuple(r) for r in table.view().collect()) == before


def test_finished_batches_share_a_partition(spark, sf001):
    events = Catalog(spark, sf001).events.filter(F.col("host_id") < 20)
    root = _scratch() + "/t"
    table = KeyedTable(spark, root, AGENT_EVENTS, compact_after=2)
    piece = F.pmod(F.xxhash64("event_id", "date_created"), F.lit(6))
    for i in range(6):
        written = table.merge(events.filter(piece == i), i)
        assert written.count() == written.select("event_id").distinct().count() > 0
    assert len([d for d in os.listdir(root) if d.startswith("batch=")]) <= 4
    assert_same([tuple(r) for r in table.view().collect()], [tuple(r) for r in earliest(events).collect()], "view")


def test_stop_between_table_and_counts(spark, sf001, monkeypatch):
    t = Catalog(spark, sf001)
    source, state = _arrival_files(spark, sf001, pieces=6), _scratch()
    update = IncrementalCounts.update

    def stop(self, table, fresh, batch_id):
        if batch_id == 2:
            raise RuntimeError("stopped by the test")
        update(self, table, fresh, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(IncrementalCounts, "update", stop)
        with pytest.raises(Exception, match="stopped by the test"):
            S.agent_error_watch_stream(t, source, state, files_per_trigger=1)
    got = S.agent_error_watch_stream(t, source, state, files_per_trigger=1)
    ev = earliest(t.events.select("event_id", "time", "date_created", "host_id", "subtype"))
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in S.agent_error_counts(t, ev).collect()], "errors")
    # Each run leaves the last two versions that it wrote.
    assert {d for d in os.listdir(f"{state}/counts") if d.startswith("version=")} == {f"version={i}" for i in (0, 1, 4, 5)}


def test_host_activity_upsert_matches_batch(spark, sf001):
    t = Catalog(spark, sf001)
    source = _arrival_files(spark, sf001, pieces=3)
    got = S.host_activity_upsert(t, source, _scratch(), files_per_trigger=1)
    expected = (t.events.filter(F.col("host_id").isNotNull()).groupBy("host_id")
                .agg(F.max("time"), F.max("date_created"), F.countDistinct("event_id")).collect())
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in expected], "hosts")


def test_agent_error_stream_matches_batch(spark, sf001):
    t = Catalog(spark, sf001)
    got = S.agent_error_watch_stream(t, _arrival_files(spark, sf001, pieces=3), _scratch(),
                                     files_per_trigger=1)
    ev = earliest(t.events.select("event_id", "time", "date_created", "host_id", "subtype"))
    expected = S.agent_error_counts(t, ev).collect()
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in expected], "errors")
