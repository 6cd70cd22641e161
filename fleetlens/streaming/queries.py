"""Streaming reports over agent events as they arrive.

Each stream reads event files with the declared schema and processes every
micro-batch with ``foreachBatch``: the batch is merged into a keyed table
(earliest delivery per event_id, idempotent per batch id) and the report is
updated from the batch's changes (counts) or read from that table (rows). With the stream's checkpoint, a restart re-runs
the interrupted batch under the same id, which overwrites only that batch's
own partition: nothing is lost or counted twice, whatever the arrival order,
and late events are never dropped (no watermark discards state).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from fleetlens.functions.text import fold
from fleetlens.operators import enrich
from fleetlens.plans import events as E
from fleetlens.sources.catalog import Catalog
from fleetlens.sources.schemas import AGENT_EVENTS
from fleetlens.streaming.keyed import IncrementalCounts, KeyedTable, Versions

HOST_ACTIVITY_SCHEMA = ("host_id bigint, last_event_time timestamp_ntz, last_received timestamp_ntz, "
                        "events bigint")


def event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Agent events as a stream of files. A single-file path is read through a glob."""
    src = path.rstrip("/")
    if src.endswith(".parquet") or src.endswith(".csv") or src.endswith(".json"):
        src = src[:-1] + "[" + src[-1] + "]"
    reader = spark.readStream.format(fmt).schema(AGENT_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(src)


def run_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               until_done: bool = True):
    """Starts ``stream`` with ``foreachBatch(on_batch)``; with ``until_done`` it
    processes everything available, then stops."""
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).start()
    if until_done:
        q.processAllAvailable()
        q.stop()
    return q


def _keyed(spark: SparkSession, root: str, columns: list[str], schema: StructType | None = None) -> KeyedTable:
    fields = [f for f in AGENT_EVENTS.fields if f.name in columns] if schema is None else schema.fields
    return KeyedTable(spark, root, StructType(fields))


def enforcement_counts(t: Catalog, events: DataFrame) -> DataFrame:
    ev = E.classify_enforcement(events.select("event_id", "time", "host_id", "subtype"), t)
    return (ev.groupBy(F.to_date("time").alias("day"), "host_id", "outcome", "category")
            .agg(F.count(F.lit(1)).alias("events")))


ENFORCEMENT_COUNTS_SCHEMA = "day date, host_id bigint, outcome string, category string, events bigint"


def enforcement_counts_stream(t: Catalog, source: str, state: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Counts of enforcement events per day, host, outcome and category.

    Maintained incrementally: each batch changes only the groups of the
    events it adds or replaces.
    """
    cols = ["event_id", "time", "date_created", "host_id", "subtype"]
    table = _keyed(t.spark, f"{state}/events", cols)
    counts = IncrementalCounts(t.spark, f"{state}/counts", lambda ev: enforcement_counts_groups(t, ev),
                               ENFORCEMENT_COUNTS_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        relevant = E.classify_enforcement(batch.select(*cols), t).select(*cols)
        fresh = table.merge(relevant, batch_id)
        counts.update(table, fresh, batch_id)

    run_stream(event_stream(t.spark, source, files_per_trigger), on_batch, f"{state}/checkpoint")
    return counts.current()


def enforcement_counts_groups(t: Catalog, events: DataFrame) -> DataFrame:
    ev = E.classify_enforcement(events.select("event_id", "time", "host_id", "subtype"), t)
    return ev.select(F.to_date("time").alias("day"), "host_id", "outcome", "category")


def rule_approvals_stream(t: Catalog, source: str, state: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Approvals per subtype, rule and day over all times, each event once."""
    cols = ["event_id", "time", "date_created", "subtype", "rule_id", "rule_type"]
    table = _keyed(t.spark, f"{state}/approvals", cols)
    text = F.col("subtype_text")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ev = enrich.events_with_subtypes(batch.select(*cols), t,
                                         fold(text).isin(*E.APPROVAL_SUBTYPES)).select(*cols)
        table.merge(ev, batch_id)

    run_stream(event_stream(t.spark, source, files_per_trigger), on_batch, f"{state}/checkpoint")
    daily = E.rule_approvals_daily(t.with_table("agent_events", table.view()), None)
    return daily.select("event", "rule", "day", "count")


def host_activity_upsert(t: Catalog, source: str, state: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Per host: last event time, last receipt and distinct events, upserted per batch.

    Distinct events come from a keyed (host, event) table; each batch's host
    table version is the previous version merged with the batch's per-host
    maxima and its (host, event) pairs that are new (one row per host).
    """
    spark = t.spark
    pairs = KeyedTable(spark, f"{state}/pairs", StructType([
        StructField("pair", StringType()), StructField("host_id", LongType()),
        StructField("event_id", LongType()), StructField("date_created", TimestampNTZType())]),
        key="pair", order="date_created")
    hosts = Versions(spark, f"{state}/hosts", HOST_ACTIVITY_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.filter(F.col("host_id").isNotNull())
        maxima = b.groupBy("host_id").agg(F.max("time").alias("t"), F.max("date_created").alias("r"))
        keyed = b.select(F.concat_ws(":", "host_id", "event_id").alias("pair"), "host_id",
                         "event_id", "date_created")
        fresh = pairs.merge(keyed, batch_id)
        new_pairs = fresh.filter("is_new").groupBy("host_id").agg(F.count(F.lit(1)).alias("n"))
        merged = (hosts.read(before=batch_id).join(maxima, "host_id", "full").join(new_pairs, "host_id", "left")
                  .select("host_id",
                          F.greatest("last_event_time", "t").alias("last_event_time"),
                          F.greatest("last_received", "r").alias("last_received"),
                          (F.coalesce("events", F.lit(0)) + F.coalesce("n", F.lit(0)))
                          .cast("long").alias("events")))
        hosts.write(merged, batch_id)

    run_stream(event_stream(spark, source, files_per_trigger), on_batch, f"{state}/checkpoint")
    return hosts.read()


def agent_error_counts(t: Catalog, events: DataFrame) -> DataFrame:
    ev = enrich.events_with_subtypes(
        events, t, F.col("subtype_text").isin(E.DATABASE_ERROR, "Agent restart"))
    return (ev.groupBy("host_id", F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"),
                       F.col("subtype_text").alias("subtype"))
            .agg(F.count(F.lit(1)).alias("events")))


AGENT_ERROR_SCHEMA = "host_id bigint, hour timestamp_ntz, subtype string, events bigint"


def agent_error_groups(t: Catalog, events: DataFrame) -> DataFrame:
    ev = enrich.events_with_subtypes(
        events.select("event_id", "time", "host_id", "subtype"), t,
        F.col("subtype_text").isin(E.DATABASE_ERROR, "Agent restart"))
    return ev.select("host_id", F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"),
                     F.col("subtype_text").alias("subtype"))


def agent_error_watch_stream(t: Catalog, source: str, state: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of agent database errors and restarts per host, maintained incrementally."""
    cols = ["event_id", "time", "date_created", "host_id", "subtype"]
    table = _keyed(t.spark, f"{state}/errors", cols)
    counts = IncrementalCounts(t.spark, f"{state}/counts", lambda ev: agent_error_groups(t, ev),
                               AGENT_ERROR_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ev = enrich.events_with_subtypes(
            batch.select(*cols), t, F.col("subtype_text").isin(E.DATABASE_ERROR, "Agent restart"))
        fresh = table.merge(ev.select(*cols), batch_id)
        counts.update(table, fresh, batch_id)

    run_stream(event_stream(t.spark, source, files_per_trigger), on_batch, f"{state}/checkpoint")
    return counts.current()


# Reference SQL (DuckDB): what each stream holds once every event has arrived.

EARLIEST_SQL = r"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_created) AS rn FROM ({rows}))
  WHERE rn = 1
"""

ENFORCEMENT_COUNTS_STREAM_SQL = r"""
WITH k AS (""" + E.ENFORCEMENT_SUBTYPES_SQL + r"""),
ev AS (""" + EARLIEST_SQL.replace("{rows}", "SELECT e.* FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype") + r""")
SELECT CAST(ev.time AS DATE) AS day, ev.host_id,
       CASE WHEN contains(k.l, 'allow') THEN 'Allowed'
            WHEN contains(k.l, 'prompt') AND contains(k.l, 'block') THEN 'Blocked (prompt)'
            WHEN contains(k.l, 'prompt') THEN 'Prompted' ELSE 'Blocked' END AS outcome,
       CASE WHEN starts_with(k.l, 'write') THEN 'Write'
            WHEN starts_with(k.l, 'process termination') THEN 'Termination' ELSE 'Execution' END AS category,
       count(*) AS events
FROM ev JOIN k ON k.event_subtype_id = ev.subtype
GROUP BY ALL
"""

RULE_APPROVALS_STREAM_SQL = r"""
WITH n AS (""" + E.RULE_NAMES_SQL + r"""),
s AS (SELECT event_subtype_id, loc_text FROM event_subtypes WHERE locale_id = 1033
      AND lower(rtrim(loc_text)) IN ('file approved (custom rule)', 'file approved (local approval)',
                                     'file approved (system update)', 'file approved (updater)')),
ev AS (""" + EARLIEST_SQL.replace("{rows}", "SELECT e.* FROM agent_events e JOIN s ON s.event_subtype_id = e.subtype") + r""")
SELECT s.loc_text AS event, n.rule_name AS rule, strftime(ev.time, '%m/%d/%Y') AS day, count(*) AS count
FROM ev JOIN s ON s.event_subtype_id = ev.subtype
LEFT JOIN n ON n.rule_id = ev.rule_id AND ev.rule_type IS NULL
GROUP BY ALL
"""

HOST_ACTIVITY_UPSERT_SQL = r"""
SELECT host_id, max(time) AS last_event_time, max(date_created) AS last_received,
       count(DISTINCT event_id) AS events
FROM agent_events WHERE host_id IS NOT NULL GROUP BY host_id
"""

AGENT_ERROR_WATCH_STREAM_SQL = r"""
WITH s AS (SELECT event_subtype_id, loc_text FROM event_subtypes WHERE locale_id = 1033
           AND loc_text IN ('Agent Database Error', 'Agent restart')),
ev AS (""" + EARLIEST_SQL.replace("{rows}", "SELECT e.* FROM agent_events e JOIN s ON s.event_subtype_id = e.subtype") + r""")
SELECT ev.host_id, date_trunc('hour', ev.time) AS hour, s.loc_text AS subtype, count(*) AS events
FROM ev JOIN s ON s.event_subtype_id = ev.subtype
GROUP BY ALL
"""
