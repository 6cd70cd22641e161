"""Report exports: CSV, fixed-width text, row-capped chunks and the full export.

The full export runs every report and writes each to its own output; a
report that fails is recorded and does not stop the others. Outputs are
written in overwrite mode, so rerunning after a stop replaces partial files.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import chunks
from fleetlens.plans import events as E
from fleetlens.plans import fleet as FL
from fleetlens.plans import hosts as H
from fleetlens.plans import orphans as O
from fleetlens.plans import retention as RT
from fleetlens.plans import unapproved as U
from fleetlens.plans.clock import reporting_time
from fleetlens.session import work_dir
from fleetlens.sinks.csv import export_csv, read_csv_text, write_chunked
from fleetlens.sinks.fixed_width import export_fixed_width
from fleetlens.sources.catalog import Catalog

# Display headers the report tool expects, per report (snake_case -> original).
HEADERS = {
    "host_approval_metrics": {
        "host_id": "Computer ID", "hostname": "Computer Name", "policy": "Policy",
        "files": "#Files", "global_approved": "#Global Approval", "global_trusted_directory": "#Global TD",
        "global_reputation": "#Global Rep", "global_other": "#Global Oth",
        "local_initialization": "#Local Approval: Initialization", "local_rule": "#Local Approval: Rule",
        "unapproved": "#Unapproved", "unapproved_events": "#Unapprove Events",
        "pct_whitelist": "%Whitelist", "pct_global": "%Global"},
    "host_approval_details": {
        "host_id": "Computer ID", "hostname": "Computer Name", "connected": "Connected", "version": "Agemt Version",  # spelt so in the report tool
        "last_polled": "Last Polled", "initialized": "Initialized", "platform": "Platform", "policy": "Policy",
        "sync": "%Sync", "config_status": "ConfigStatus", "global_approved": "#Global Approval",
        "global_trusted_directory": "#Global TD", "global_reputation": "#Global Rep", "global_other": "#Global Oth",
        "local_initialization": "#Local Approval: Initialization",
        "local_unvalidated": "#Local Approval: UnValidated", "local_policy": "#Local Approval: Policy",
        "local_rule": "#Local Approval: Rule", "unapproved": "#Unapproved", "files": "#Files",
        "unapproved_events": "#Unapprove Events", "pct_whitelist": "%Whitelist", "pct_global": "%Global"},
    "rule_approvals_daily": {"event": "Event", "rule": "Rule", "count": "Count", "day": "Day"},
    "custom_rule_approval_events": {
        "event_id": "EventId", "time": "TimeStamp", "computer": "ComputerName", "policy": "Policy",
        "username": "UserName", "subtype": "Subtype", "rule_name": "RuleName",
        "file_path": "FileNameFull", "executed": "Executed", "publisher": "Publisher",
        "company": "Company", "product": "Product", "file_hash": "FileHash",
        "command_line": "CommandLine"},
}


def csv_report(df: DataFrame, path: str, headers: dict[str, str] | None = None,
               single_file: bool = True) -> int:
    """Writes a report as CSV and returns the number of rows written.

    The rows are counted while they are written, so the report is computed once and kept nowhere.
    """
    written = Observation()
    export_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path, headers, single_file=single_file)
    return written.get["rows"]


def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as CSV and returns the records parsed back, all as text."""
    export_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)


def chunked_export(df: DataFrame, time_col: str, start: dt.datetime, end: dt.datetime,
                   windows: list[tuple], path: str) -> DataFrame:
    """One CSV output per non-empty window; returns rows written per window."""
    rows = chunks.assign_windows(df, time_col, start, end, windows)
    write_chunked(rows.drop("chunk_start", "chunk_end"), path)
    spark = df.sparkSession
    schema = ", ".join(f"`{c}` string" for c in rows.columns if c not in ("chunk_start", "chunk_end"))
    written = (spark.read.options(multiLine="true", header="true", escape='"').schema(schema).csv(path)
               .groupBy("chunk").count())
    plan = spark.createDataFrame(
        [(w[0], w[1], chunks.chunk_label(w[0], w[1])) for w in windows],
        "chunk_start timestamp_ntz, chunk_end timestamp_ntz, chunk string")
    return (plan.join(written, "chunk", "left")
            .select("chunk_start", "chunk_end", F.coalesce("count", F.lit(0)).cast("long").alias("rows"))
            .orderBy("chunk_start"))


def _reports(t: Catalog, as_of: dt.datetime, out: str) -> list[tuple[str, object]]:
    start, end = as_of - U.DEFAULT_PERIOD, as_of

    def table(fn, name, single=True):
        return lambda: csv_report(fn(), f"{out}/{name}", HEADERS.get(name), single)

    def unapproved():
        rows = U.unapproved_file_analysis(t, start, end, out_path=f"{out}/unapproved_file_analysis")
        return rows.count()

    def retention():
        parts = RT.retention_report(t, as_of)
        total = 0
        for name, df in parts.items():
            lines = export_fixed_width(df, f"{out}/retention_dry_run/{name}")
            total += lines.count() - 2  # the header takes two lines
        return total

    return [
        ("host_approval_metrics", table(lambda: H.host_approval_metrics(t, as_of), "host_approval_metrics")),
        ("rule_approvals_daily", table(lambda: E.rule_approvals_daily(t, as_of), "rule_approvals_daily")),
        ("custom_rule_approval_events",
         table(lambda: E.custom_rule_approval_events(t, as_of), "custom_rule_approval_events")),
        ("block_summary", table(lambda: E.block_summary(t, as_of), "block_summary", False)),
        ("database_error_context",
         table(lambda: E.database_error_context(t, as_of), "database_error_context")),
        ("unapproved_file_analysis", unapproved),
        ("fleet_sync", table(lambda: FL.fleet_sync(t, as_of), "fleet_sync")),
        ("fleet_load", table(lambda: FL.fleet_load(t, as_of), "fleet_load")),
        ("fleet_backlog", table(lambda: FL.fleet_backlog(t, as_of), "fleet_backlog")),
        ("daily_throughput", table(lambda: FL.daily_throughput(t, as_of), "daily_throughput")),
        ("file_purge_scope", table(lambda: RT.file_purge_scope(t, as_of), "file_purge_scope")),
        ("orphan_pathnames", table(lambda: O.orphan_pathnames(t), "orphan_pathnames", False)),
        ("orphan_filenames", table(lambda: O.orphan_filenames(t), "orphan_filenames", False)),
        ("retention_dry_run", retention),
    ]


def report_export(t: Catalog, as_of: dt.datetime, out: str,
                  only: list[str] | None = None) -> DataFrame:
    """Runs each report into ``out/<report>``; lists status and rows written,
    failed reports last."""
    results = []
    for name, run in _reports(t, as_of, out):
        if only is not None and name not in only:
            continue
        try:
            results.append((name, "ok", int(run())))
        except Exception as exc:  # a failed report must not stop the others
            results.append((name, "failed", None))
            logging.getLogger(__name__).warning("report %s failed: %s", name, exc)
    results.sort(key=lambda r: r[1] != "ok")
    return t.spark.createDataFrame(results, "report string, status string, row_count bigint")


# ---------------------------------------------------------------- jobs

def _out(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


EXPORTS_KEY = "spark.fleetlens.exports"


def written_reports(spark: SparkSession, reports: dict[str, DataFrame], single_file: bool = False) -> dict[str, DataFrame]:
    """Writes each report as CSV, with its display headers, and returns the rows written.

    Each gets its own folder, named for the report, under the folder of the session setting
    ``spark.fleetlens.exports``, or else under a new folder of the work directory. Reports are
    computed once and kept for the caller, who may ``unpersist`` them.
    """
    folder = spark.conf.get(EXPORTS_KEY, None) or work_dir(spark, f"export-{uuid.uuid4().hex}")
    kept = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in reports.items()}
    for name, df in kept.items():
        export_csv(df, f"{folder}/{name}", HEADERS.get(name), single_file=single_file)
    return kept


def host_approval_metrics_job(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as one CSV file and returns its rows."""
    df = H.host_approval_metrics(Catalog(spark, source), reporting_time(spark))
    return written_reports(spark, {"host_approval_metrics": df}, single_file=True)["host_approval_metrics"]


def host_approval_details_job(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as one CSV file and returns its rows."""
    df = H.host_approval_details(Catalog(spark, source), reporting_time(spark))
    return written_reports(spark, {"host_approval_details": df}, single_file=True)["host_approval_details"]


def block_summary_details_job(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as one CSV file and returns its rows."""
    df = E.block_summary_details(Catalog(spark, source), reporting_time(spark))
    return written_reports(spark, {"block_summary_details": df}, single_file=True)["block_summary_details"]


def custom_rule_approval_events_job(spark: SparkSession, source: str) -> DataFrame:
    """Writes the report as CSV and returns its rows."""
    df = E.custom_rule_approval_events(Catalog(spark, source), reporting_time(spark))
    return written_reports(spark, {"custom_rule_approval_events": df})["custom_rule_approval_events"]


def database_error_context_job(spark: SparkSession, source: str) -> DataFrame:
    """Writes the error list (``errors``) and the events around the errors (``context``) as CSV, and returns the latter."""
    return written_reports(spark, E.database_error_report(Catalog(spark, source), reporting_time(spark)))["context"]


def csv_export_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    report = E.agent_database_errors(t, reporting_time(spark))
    return csv_export(report, _out(spark, "csv_export"))


def fixed_width_export_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    hist = RT.daily_histogram(t)
    lines = export_fixed_width(hist, _out(spark, "fixed_width_export"),
                               order=[F.col("table").asc(), F.col("day").asc_nulls_first()])
    return lines


def row_cap_guard_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    end = reporting_time(spark)
    cand = U.unapproved_candidates(t, end - U.DEFAULT_PERIOD, end)
    return chunks.row_cap_guard(cand, U.DEFAULT_CAP).select("event_id", "time", "host_id", "param1")


def chunked_export_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    end = reporting_time(spark)
    start = end - U.DEFAULT_PERIOD
    cand = U.unapproved_candidates(t, start, end).select("event_id", "time", "host_id", "param1")
    windows = chunks.plan_windows(cand, "time", start, end, U.DEFAULT_CAP)
    return chunked_export(cand, "time", start, end, windows, _out(spark, "chunked_export"))


def report_export_job(spark: SparkSession, source: str) -> DataFrame:
    t = Catalog(spark, source)
    as_of = reporting_time(spark)
    out = report_export(t, as_of, _out(spark, "report_export"))
    return out.filter(F.col("report") != "retention_dry_run")


# Reference SQL (DuckDB) for the export checks; {as_of} is the reporting time.

CSV_EXPORT_SQL = r"""
SELECT CAST(event_id AS VARCHAR) AS event_id, strftime(time, '%Y-%m-%d %H:%M:%S.%g') AS time,
       CAST(host_id AS VARCHAR) AS host_id, nullif(computer, '') AS computer, nullif(param1, '') AS param1
FROM (""" + E.AGENT_DATABASE_ERRORS_SQL + r""")
"""

FIXED_WIDTH_EXPORT_SQL = r"""
WITH h AS (""" + RT.DAILY_HISTOGRAM_SQL + r"""),
c AS (
  SELECT coalesce(regexp_replace("table", '[\t\r\n]', ' ', 'g'), 'NULL') AS a,
         coalesce(regexp_replace(day, '[\t\r\n]', ' ', 'g'), 'NULL') AS b,
         CAST(rows AS VARCHAR) AS c,
         row_number() OVER (ORDER BY "table", day NULLS FIRST) AS n
  FROM h
),
w AS (SELECT CAST(greatest(5, max(length(a))) AS INTEGER) AS wa,
             CAST(greatest(3, max(length(b))) AS INTEGER) AS wb,
             CAST(greatest(4, max(length(c))) AS INTEGER) AS wc FROM c)
SELECT 1::BIGINT AS line_no, rpad('table', wa, ' ') || ' ' || rpad('day', wb, ' ') || ' ' || rpad('rows', wc, ' ')
  AS text FROM w
UNION ALL
SELECT 2, repeat('-', wa) || ' ' || repeat('-', wb) || ' ' || repeat('-', wc) FROM w
UNION ALL
SELECT n + 2, rpad(a, wa, ' ') || ' ' || rpad(b, wb, ' ') || ' ' || rpad(c, wc, ' ') FROM c, w
"""

CHUNKED_EXPORT_SQL = r"""
SELECT chunk_start, chunk_end, row_count AS rows FROM (""" + U.UNAPPROVED_TIME_CHUNKS_SQL + r""")
"""
