"""Event log ingest: raw agent event files to a clean, deduplicated table.

Raw files are read with the declared 18-column schema. Rows missing an id,
a time or a host, or naming an unknown subtype, go to a quarantine output
unchanged. Valid rows are reduced to one row per event_id (the earliest
delivery) and written partitioned by the day the server received them.
Both outputs are written in overwrite mode, so a rerun or a restart after a
stop reproduces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.dimensions import bounded_rows
from fleetlens.sources.schemas import AGENT_EVENTS, EVENT_COLUMNS
from fleetlens.streaming.keyed import KeyedTable, earliest

RECEIVED_DAY = "received_day"


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(AGENT_EVENTS).load(path)


def validity(ev: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Adds ``_valid``: ids, times and host present and the subtype known."""
    known = subtypes.select(F.col("event_subtype_id").alias("subtype")).distinct()
    rows = bounded_rows(known)
    if rows is not None:
        ids = sorted(r.subtype for r in rows if r.subtype is not None)
        is_known = F.col("subtype").isin(ids) if ids else F.lit(False)
        x = ev.withColumn("_known", is_known)
    else:
        x = ev.join(known.withColumn("_known", F.lit(True)), "subtype", "left")
    complete = (F.col("event_id").isNotNull() & F.col("time").isNotNull()
                & F.col("date_created").isNotNull() & F.col("host_id").isNotNull())
    return x.withColumn("_valid", complete & F.coalesce("_known", F.lit(False))).drop("_known")


def event_log_ingest(spark: SparkSession, raw_path: str, subtypes: DataFrame, out_path: str,
                     fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Writes ``out_path/events`` (by received day) and ``out_path/quarantine``.

    Rows are rebalanced by day, so a small day is one file and a large one is
    written by several tasks. Returns (clean table, quarantined
    rows) as read back from the outputs.
    """
    raw = validity(read_raw_events(spark, raw_path, fmt), subtypes)
    raw.filter(~F.col("_valid")).select(*EVENT_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out_path}/quarantine")
    clean = earliest(raw.filter(F.col("_valid")).select(*EVENT_COLUMNS))
    (clean.withColumn(RECEIVED_DAY, F.to_date("date_created"))
     .hint("rebalance", RECEIVED_DAY)
     .write.mode("overwrite").partitionBy(RECEIVED_DAY).parquet(f"{out_path}/events"))
    table = spark.read.schema(AGENT_EVENTS).parquet(f"{out_path}/events").select(*EVENT_COLUMNS)
    quarantine = spark.read.schema(AGENT_EVENTS).parquet(f"{out_path}/quarantine")
    return table, quarantine


def event_table(spark: SparkSession, root: str) -> KeyedTable:
    """The event table keyed by event_id, keeping each event's earliest delivery."""
    return KeyedTable(spark, root, AGENT_EVENTS, key="event_id", order="date_created")


def event_log_merge(spark: SparkSession, batches: list[DataFrame], root: str,
                    first_batch_id: int = 0) -> DataFrame:
    """Merges ``batches`` in order into the keyed event table at ``root``; returns its view."""
    table = event_table(spark, root)
    for i, b in enumerate(batches):
        table.merge(b, first_batch_id + i)
    return table.view().select(*EVENT_COLUMNS)


# Reference SQL (DuckDB): the merged table keeps each event's earliest delivery.
EARLIEST_DELIVERY_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_created) AS rn FROM agent_events)
WHERE rn = 1
"""

# Valid rows only: ids, times and host present, subtype known.
INGESTED_EVENTS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY date_created) AS rn FROM agent_events e
  WHERE event_id IS NOT NULL AND time IS NOT NULL AND date_created IS NOT NULL AND host_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM event_subtypes s WHERE s.event_subtype_id = e.subtype))
WHERE rn = 1
"""
