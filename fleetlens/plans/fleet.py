"""Fleet load and server throughput reports.

Fleet figures are global aggregates over the host table, computed in one
pass each. Daily throughput aggregates each source by day first and joins
the small per-day results, so no large table is joined to another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.numbering import numbered
from fleetlens.plans.clock import reporting_time, ts
from fleetlens.sources.catalog import Catalog
from fleetlens.sources.settings import read_settings

FILE_PROCESSING_TASK = "processfileinstances"
AGENT_DISABLED = 80
MS_PER_HOUR = 3_600_000
LATENCY_SCHEMA_PREFIX = "7.2."


def fleet_sync(t: Catalog, as_of: dt.datetime) -> DataFrame:
    """Sync percentage over live hosts polled within 3 days, all and non-disabled."""
    h = t.hosts.filter((F.col("deleted") == 0)
                       & (F.col("last_poll_date") > ts(as_of - dt.timedelta(days=3))))
    ratio = F.try_divide(F.lit(100.0) * F.col("ab_queue_size"), F.lit(1) + F.col("ab_cache_size"))
    enabled = F.col("defcon_id").isNotNull() & (F.col("defcon_id") != AGENT_DISABLED)
    agg = h.agg(F.avg(ratio).alias("all"), F.avg(F.when(enabled, ratio)).alias("enabled"))

    def pct(c: str) -> Column:
        return (F.lit(100) - F.col(c) + F.lit(0.5)).cast("int")

    return agg.select(F.inline(F.array(
        F.struct(F.lit("overall (all non deleted)").alias("type"), pct("all").alias("sync_percent")),
        F.struct(F.lit("non-disabled (defcon <> 80)").alias("type"),
                 pct("enabled").alias("sync_percent")))))


def _int_avg(c: Column) -> Column:
    """Integer average: sum div count of non-NULL values."""
    return F.when(F.count(c) > 0, (F.sum(c) / F.count(c)).cast("long"))


def fleet_load(t: Catalog, as_of: dt.datetime) -> DataFrame:
    h = t.hosts
    polled = F.col("last_poll_date") > ts(as_of - dt.timedelta(days=1))
    ops = F.col("ab_queue_diff") + F.col("ab_operations_diff")
    return h.agg(
        F.count_if(F.col("deleted") == 0).alias("live_hosts"),
        F.count_if(polled).alias("polled_hosts"),
        _int_avg(F.when(polled, ops)).alias("avg_file_ops"),
        _int_avg(F.when(polled, F.col("events_diff"))).alias("avg_events"))


def fleet_backlog(t: Catalog, as_of: dt.datetime) -> DataFrame:
    h = t.hosts.filter((F.col("deleted") == 0)
                       & (F.col("last_poll_date") > ts(as_of - dt.timedelta(days=1))))
    return h.agg(F.sum("ab_queue_size").alias("file_queue"),
                 F.sum("event_queue_size").alias("event_queue"))


def hours(ms_sum: str) -> Column:
    """Milliseconds to hours, rounded half up to 2 decimals, exactly."""
    cents = F.expr(f"CASE WHEN {ms_sum} >= 0 THEN ({ms_sum} * 100 + 1800000) div 3600000 "
                   f"ELSE -((-{ms_sum} * 100 + 1800000) div 3600000) END")
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def daily_throughput(t: Catalog, as_of: dt.datetime, days: int = 21) -> DataFrame:
    """Daily files processed, events received, new files, instances, file rules and task time."""
    start = ts(as_of - dt.timedelta(days=days))
    tasks = t.tasks.filter(F.col("execution_time") >= start)
    fo = (tasks.filter(F.lower("task").startswith(FILE_PROCESSING_TASK))
          .groupBy(F.to_date("execution_time").alias("day"))
          .agg(F.sum(F.coalesce("output_size", F.lit(0))).alias("fo_processed"),
               F.sum("duration_ms").alias("_fo_ms")))
    all_tasks = (tasks.groupBy(F.to_date("execution_time").alias("day"))
                 .agg(F.sum("duration_ms").alias("_task_ms")))
    ev = (t.events.filter(F.col("date_created") >= start)
          .groupBy(F.to_date("date_created").alias("day"))
          .agg(F.count(F.lit(1)).alias("e_total"), F.countDistinct("host_id").alias("e_hosts")))

    def per_day(df: DataFrame, col: str, name: str) -> DataFrame:
        return (df.filter(F.col(col) >= start).groupBy(F.to_date(col).alias("day"))
                .agg(F.count(F.lit(1)).alias(name)))

    files = t.files.select("creation_date", "file_rule_created")
    out = (fo.join(per_day(files, "creation_date", "antibodies_created"), "day", "left")
           .join(per_day(t.instances.select("date_created"), "date_created", "instances_created"),
                 "day", "left")
           .join(per_day(files, "file_rule_created", "file_rules_created"), "day", "left")
           .join(ev, "day", "left")
           .join(all_tasks, "day", "left"))

    def per_host(c: str) -> Column:
        return F.when(F.col("e_hosts") > 0, (F.col(c) / F.col("e_hosts")).cast("long"))

    return out.select(
        "day", "fo_processed", "antibodies_created", "instances_created", "file_rules_created",
        hours("_fo_ms").alias("fo_hours"), per_host("fo_processed").alias("fo_per_host"),
        "e_total", "e_hosts", per_host("e_total").alias("e_per_host"),
        hours("_task_ms").alias("task_hours"),
    ).orderBy(F.col("day").desc())


def performance_history(t: Catalog, n: int = 21) -> DataFrame:
    """Latest ``n`` rows of the server's performance series; latency is NULL unless on schema 7.2."""
    schema = read_settings(t).get("db_schema_version") or ""
    latency = F.col("sql_latency_ms") if schema.startswith(LATENCY_SCHEMA_PREFIX) else F.lit(None).cast("double")
    return (t.table("performance_series").orderBy(F.col("date_created").desc()).limit(n)
            .select("date_created", "file_rate_m", "projected_file_rate_m", "backlog_rate_m",
                    "projected_backlog_rate_m", "ab_backlog_m", "ab_rows_m", latency.alias("sql_latency_ms")))


def fleet_status_report(t: Catalog, as_of: dt.datetime) -> dict[str, DataFrame]:
    return {
        "fleet_sync": fleet_sync(t, as_of),
        "fleet_load": fleet_load(t, as_of),
        "fleet_backlog": fleet_backlog(t, as_of),
        "daily_throughput": daily_throughput(t, as_of),
        "performance_history": performance_history(t),
    }


def as_rows(parts: dict[str, DataFrame]) -> DataFrame:
    """A multi-result report as one frame: (report, row_no, row as JSON), in order.

    Rows are numbered without a single-partition window, so a large part
    (e.g. a list of orphaned rows) stays distributed.
    """
    out = None
    for name, df in parts.items():
        one = (numbered(df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")), [],
                        "row_no", first=1).select(F.lit(name).alias("report"), "row_no", "row"))
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- jobs

def _cat(spark: SparkSession, source: str) -> tuple[Catalog, dt.datetime]:
    t = Catalog(spark, source)
    return t, reporting_time(spark)


def fleet_sync_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_sync(*_cat(spark, source))


def fleet_load_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_load(*_cat(spark, source))


def fleet_backlog_job(spark: SparkSession, source: str) -> DataFrame:
    return fleet_backlog(*_cat(spark, source))


def daily_throughput_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_throughput(*_cat(spark, source))


def performance_history_job(spark: SparkSession, source: str) -> DataFrame:
    return performance_history(Catalog(spark, source))


def fleet_status_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return as_rows(fleet_status_report(*_cat(spark, source)))


# Reference SQL (DuckDB) stating what each report returns; {as_of} is the reporting time.

FLEET_SYNC_SQL = r"""
WITH h AS (
  SELECT 100.0::DOUBLE * ab_queue_size / (1 + ab_cache_size) AS ratio, defcon_id FROM hostmain
  WHERE deleted = 0 AND last_poll_date > {as_of} - INTERVAL 3 DAY
)
SELECT 'overall (all non deleted)' AS type, CAST(trunc(100 - avg(ratio) + 0.5) AS INTEGER) AS sync_percent
FROM h
UNION ALL
SELECT 'non-disabled (defcon <> 80)', CAST(trunc(100 - avg(ratio) + 0.5) AS INTEGER)
FROM h WHERE defcon_id IS NOT NULL AND defcon_id <> 80
"""

FLEET_LOAD_SQL = r"""
SELECT count(*) FILTER (WHERE deleted = 0) AS live_hosts,
  count(*) FILTER (WHERE last_poll_date > {as_of} - INTERVAL 1 DAY) AS polled_hosts,
  CAST(trunc(sum(ab_queue_diff + ab_operations_diff) FILTER (WHERE last_poll_date > {as_of} - INTERVAL 1 DAY)
       / count(ab_queue_diff + ab_operations_diff) FILTER (WHERE last_poll_date > {as_of} - INTERVAL 1 DAY))
       AS BIGINT) AS avg_file_ops,
  CAST(trunc(sum(events_diff) FILTER (WHERE last_poll_date > {as_of} - INTERVAL 1 DAY)
       / count(events_diff) FILTER (WHERE last_poll_date > {as_of} - INTERVAL 1 DAY)) AS BIGINT) AS avg_events
FROM hostmain
"""

FLEET_BACKLOG_SQL = r"""
SELECT CAST(sum(ab_queue_size) AS BIGINT) AS file_queue, CAST(sum(event_queue_size) AS BIGINT) AS event_queue
FROM hostmain WHERE deleted = 0 AND last_poll_date > {as_of} - INTERVAL 1 DAY
"""

DAILY_THROUGHPUT_SQL = r"""
WITH t AS (SELECT * FROM task_executions WHERE execution_time >= {as_of} - INTERVAL 21 DAY),
fo AS (
  SELECT CAST(execution_time AS DATE) AS day, sum(coalesce(output_size, 0)) AS fo_processed,
         sum(duration_ms) AS fo_ms
  FROM t WHERE starts_with(lower(task), 'processfileinstances') GROUP BY 1
),
st AS (SELECT CAST(execution_time AS DATE) AS day, sum(duration_ms) AS ms FROM t GROUP BY 1),
ev AS (
  SELECT CAST(date_created AS DATE) AS day, count(*) AS e_total, count(DISTINCT host_id) AS e_hosts
  FROM agent_events WHERE date_created >= {as_of} - INTERVAL 21 DAY GROUP BY 1
),
ab AS (SELECT CAST(creation_date AS DATE) AS day, count(*) AS n FROM antibodies
       WHERE creation_date >= {as_of} - INTERVAL 21 DAY GROUP BY 1),
ai AS (SELECT CAST(date_created AS DATE) AS day, count(*) AS n FROM antibody_instances
       WHERE date_created >= {as_of} - INTERVAL 21 DAY GROUP BY 1),
fr AS (SELECT CAST(file_rule_created AS DATE) AS day, count(*) AS n FROM antibodies
       WHERE file_rule_created >= {as_of} - INTERVAL 21 DAY GROUP BY 1)
SELECT fo.day, CAST(fo.fo_processed AS BIGINT) AS fo_processed, ab.n AS antibodies_created,
  ai.n AS instances_created, fr.n AS file_rules_created,
  CAST(round(fo.fo_ms::DECIMAL(38, 0) / 3600000, 2) AS DECIMAL(18, 2)) AS fo_hours,
  CASE WHEN ev.e_hosts > 0 THEN CAST(fo.fo_processed // ev.e_hosts AS BIGINT) END AS fo_per_host,
  ev.e_total, ev.e_hosts,
  CASE WHEN ev.e_hosts > 0 THEN ev.e_total // ev.e_hosts END AS e_per_host,
  CAST(round(st.ms::DECIMAL(38, 0) / 3600000, 2) AS DECIMAL(18, 2)) AS task_hours
FROM fo LEFT JOIN ab ON ab.day = fo.day LEFT JOIN ai ON ai.day = fo.day LEFT JOIN fr ON fr.day = fo.day
LEFT JOIN ev ON ev.day = fo.day LEFT JOIN st ON st.day = fo.day
ORDER BY fo.day DESC
"""

PERFORMANCE_HISTORY_SQL = r"""
SELECT date_created, file_rate_m, projected_file_rate_m, backlog_rate_m, projected_backlog_rate_m, ab_backlog_m,
       ab_rows_m, CASE WHEN (SELECT max(value) FROM shepherd_configs WHERE name = 'DBSchemaVersion') LIKE '7.2.%'
                       THEN sql_latency_ms END AS sql_latency_ms
FROM performance_series ORDER BY date_created DESC LIMIT 21
"""
