"""Jobs that load and follow the event log: ingest, merge and the streams.

Each job keeps its outputs and stream state in its own folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.clock import ts
from fleetlens.session import work_dir
from fleetlens.sources import ingest
from fleetlens.sources.catalog import Catalog
from fleetlens.streaming import queries as S

# Events received before this instant form the first merge batch; the rest the second.
MERGE_SPLIT = dt.datetime(2024, 1, 24)


def _state(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def event_log_ingest_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    table, _ = ingest.event_log_ingest(spark, t.path("agent_events"), t.subtypes,
                                       _state(spark, "event_log_ingest"))
    return table


def event_log_merge_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    ev = t.events
    first = ev.filter(F.col("date_created") < ts(MERGE_SPLIT))
    rest = ev.filter(F.col("date_created") >= ts(MERGE_SPLIT))
    return ingest.event_log_merge(spark, [first, rest], _state(spark, "event_log_merge"))


def enforcement_counts_stream_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return S.enforcement_counts_stream(t, t.path("agent_events"), _state(spark, "enforcement_counts"))


def new_unapproved_files_stream_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return S.new_unapproved_files_stream(t, t.path("agent_events"), _state(spark, "new_unapproved"))


def rule_approvals_stream_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return S.rule_approvals_stream(t, t.path("agent_events"), _state(spark, "rule_approvals"))


def host_activity_upsert_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return S.host_activity_upsert(t, t.path("agent_events"), _state(spark, "host_activity"))


def agent_error_watch_stream_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    return S.agent_error_watch_stream(t, t.path("agent_events"), _state(spark, "agent_errors"))
