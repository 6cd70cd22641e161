"""The server's daily retention job: what each prune step would delete, and the pruned tables.

Each step labels rows KEEP or DELETE against a cutoff derived from the server
settings. The scopes count them; :func:`retention_prune` writes them apart and
leaves its input as it is. Settings are read once as literals, so every cutoff
is a constant that reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import bit_set
from fleetlens.plans.clock import reporting_time, ts
from fleetlens.plans.fleet import as_rows
from fleetlens.session import work_dir
from fleetlens.sources.catalog import Catalog
from fleetlens.sources.settings import read_settings, settings_frame, source_versions

UNINSTALLED_BIT = 8
SECONDS = {"seconds": 1, "hours": 3600, "days": 86400}


def _seconds(value, unit: str):
    return None if value is None else value * SECONDS[unit]


def retention_rules(settings: dict) -> list[tuple[str, int | None, bool]]:
    """(setting, effective period in seconds, configured) for each prune rule."""
    inst = settings["purge_file_instance_period"]
    log = settings["purge_event_log_period"]
    if inst is not None and inst >= 0:
        inst_period, inst_ok = inst, True
    elif log is not None and log >= 0:
        inst_period, inst_ok = log, True
    else:
        inst_period, inst_ok = -1, False
    grp = settings["purge_file_instance_group_period"]
    days = settings["purge_antibodies_period_days"]
    hd = settings["tracking_delete_retention_hours"]
    hx = settings["tracking_disabled_delete_retention_hours"]

    def ok(v) -> bool:
        return v is not None and v >= 0

    return [
        ("file_instance", inst_period, inst_ok),
        ("file_instance_group", -1 if grp is None else grp, ok(grp)),
        ("event_log", log, ok(log)),
        ("antibodies", _seconds(days, "days"), ok(days)),
        ("tracking_deleted", _seconds(hd, "hours"), ok(hd)),
        ("tracking_disabled", _seconds(hx, "hours"), ok(hx)),
    ]


def trunc_div(a: int, b: int) -> int:
    """Integer division truncating toward zero."""
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def cutoff(as_of: dt.datetime, period_seconds: int | None) -> dt.datetime | None:
    """The oldest time to keep; None without a period, or if it reaches back beyond the calendar."""
    try:
        return None if period_seconds is None else as_of - dt.timedelta(seconds=period_seconds)
    except OverflowError:
        return None


def retention_cutoffs(t: Catalog, as_of: dt.datetime) -> DataFrame:
    rows = [(name, period, cutoff(as_of, period), configured)
            for name, period, configured in retention_rules(read_settings(t))]
    return t.spark.createDataFrame(
        rows, "setting string, period_seconds bigint, cutoff timestamp_ntz, configured boolean")


def keep_delete(df: DataFrame, delete: Column) -> DataFrame:
    """Counts rows per action; a NULL test counts as KEEP."""
    action = F.when(delete, F.lit("DELETE")).otherwise(F.lit("KEEP"))
    return df.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("rows"))


def is_old_deleted_instance(t: Catalog, as_of: dt.datetime) -> Column:
    period = retention_rules(read_settings(t))[0][1]
    return F.col("date_deleted") < ts(cutoff(as_of, period))


def deleted_instance_scope(t: Catalog, as_of: dt.datetime) -> DataFrame:
    return keep_delete(t.table("antibody_instances_deleted"), is_old_deleted_instance(t, as_of))


def date_bounds_of(df: DataFrame, col: str, table: str) -> DataFrame:
    agg = df.agg(F.min(col).alias("min"), F.max(col).alias("max"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(table).alias("table"), F.lit("min").alias("bound"), F.col("min").alias("value")),
        F.struct(F.lit(table).alias("table"), F.lit("max").alias("bound"), F.col("max").alias("value")))))


def date_bounds(t: Catalog) -> DataFrame:
    return (date_bounds_of(t.groups, "date_created", "antibody_instance_groups")
            .unionByName(date_bounds_of(t.events, "date_created", "agent_events")))


def histogram_of(df: DataFrame, col: str, table: str) -> DataFrame:
    return (df.groupBy(F.date_format(col, "yyyy/MM/dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), "day", "rows"))


def daily_histogram(t: Catalog) -> DataFrame:
    return (histogram_of(t.groups, "date_created", "antibody_instance_groups")
            .unionByName(histogram_of(t.events, "date_created", "agent_events"))
            .orderBy(F.col("table").asc(), F.col("day").asc_nulls_first()))


def is_old_group(t: Catalog, as_of: dt.datetime) -> Column:
    period = read_settings(t)["purge_file_instance_group_period"]
    c = cutoff(as_of, -1 if period is None else period)
    return ((F.col("antibody_instance_group_id") != 0) & F.col("date_zero_file_count").isNotNull()
            & ((F.col("type") <= 1) | (F.col("date_zero_file_count") < ts(c))))


def instance_group_scope(t: Catalog, as_of: dt.datetime) -> DataFrame:
    return keep_delete(t.groups, is_old_group(t, as_of))


def _file_cutoff(t: Catalog, as_of: dt.datetime) -> dt.datetime | None:
    return cutoff(as_of, _seconds(read_settings(t)["purge_antibodies_period_days"], "days"))


def _referenced_files(t: Catalog) -> DataFrame:
    """Files held by a file rule or an install group (NULL ids never match)."""
    rules = t.files.filter(F.col("file_rule_created").isNotNull()).select("antibody_id")
    groups = t.groups.filter(F.col("antibody_id").isNotNull()).select("antibody_id")
    return rules.unionByName(groups).distinct()


def purgeable_files(t: Catalog, as_of: dt.datetime) -> DataFrame:
    c = _file_cutoff(t, as_of)
    aged = t.files.filter(F.col("date_zero_file_count").isNotNull()
                          & (F.col("date_zero_file_count") < ts(c)))
    return aged.join(_referenced_files(t), "antibody_id", "left_anti")


def file_purge_scope(t: Catalog, as_of: dt.datetime) -> DataFrame:
    a = t.files
    counts = a.agg(F.count(F.lit(1)).alias("all_files"),
                   F.count("date_zero_file_count").alias("zero_prevalence"))
    counts = counts.select(F.inline(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("files"))
          for m in ("all_files", "zero_prevalence")])))
    purge = purgeable_files(t, as_of).agg(F.count(F.lit(1)).alias("files")).select(
        F.lit("purgeable").alias("measure"), "files")
    return counts.unionByName(purge)


def file_purge_daily(t: Catalog, as_of: dt.datetime) -> DataFrame:
    """Per creation day: files created; aged zero-prevalence and purgeable files,
    and rows holding zero-prevalence files in each reference table, all keyed
    by the zero-prevalence day (a day with no creations shows none of them)."""
    c = _file_cutoff(t, as_of)
    def day(col: str) -> Column:
        return F.date_format(col, "yyyy/MM/dd")

    a = t.files
    created = a.groupBy(day("creation_date").alias("date")).agg(F.count(F.lit(1)).alias("files_created"))
    aged = (a.filter(F.col("date_zero_file_count").isNotNull() & (F.col("date_zero_file_count") < ts(c)))
            .groupBy(day("date_zero_file_count").alias("date")).agg(F.count(F.lit(1)).alias("zero_prevalence_aged")))
    purge = (purgeable_files(t, as_of).groupBy(day("date_zero_file_count").alias("date"))
             .agg(F.count(F.lit(1)).alias("purgeable")))
    zero = a.filter(F.col("date_zero_file_count").isNotNull()).select(
        "antibody_id", day("date_zero_file_count").alias("date"))
    rules = (zero.join(a.filter(F.col("file_rule_created").isNotNull()).select("antibody_id"), "antibody_id")
             .groupBy("date").agg(F.count(F.lit(1)).alias("file_rules")))
    # Install groups are counted per file first: host-initialisation groups all carry file id 0.
    per_file = t.groups.groupBy("antibody_id").agg(F.count(F.lit(1)).alias("_n"))
    groups = (zero.join(per_file, "antibody_id")
              .groupBy("date").agg(F.sum("_n").alias("instance_groups")))
    out = (created.join(aged, "date", "left").join(purge, "date", "left")
           .join(rules, "date", "left").join(groups, "date", "left"))
    z = F.lit(0).cast("long")
    return out.select(
        "date", "files_created",
        F.coalesce("zero_prevalence_aged", z).alias("zero_prevalence_aged"),
        F.coalesce("purgeable", z).alias("purgeable"),
        F.coalesce("file_rules", z).alias("file_rules"),
        z.alias("file_groups"),
        F.coalesce("instance_groups", z).alias("instance_groups"),
        z.alias("instance_snapshots"),
        z.alias("totals"),
    ).orderBy(F.col("date").asc_nulls_first())


def is_old_event(t: Catalog, as_of: dt.datetime) -> Column:
    period = read_settings(t)["purge_event_log_period"]
    return F.lit(False) if period is None else F.col("date_created") < ts(cutoff(as_of, period))


def event_age_scope(t: Catalog, as_of: dt.datetime) -> DataFrame:
    return keep_delete(t.events, is_old_event(t, as_of))


def is_surplus_event(t: Catalog, n: int, last_id: int | None) -> Column:
    """Whether an event is beyond the size the log is cut back to, of ``n`` rows up to ``last_id``."""
    s = read_settings(t)
    threshold, pct = s["purge_event_threshold"], s["purge_event_target"]
    if not threshold or pct is None or not 0 < pct <= 100 or n <= threshold:
        return F.lit(False)
    return F.col("event_id") < F.lit(last_id - trunc_div(threshold * (100 - pct), 100))


def event_log_size(t: Catalog) -> tuple[int, int | None, int | None]:
    """Rows, smallest and largest id of the event log."""
    return tuple(t.events.agg(F.count(F.lit(1)), F.min("event_id"), F.max("event_id")).first())


def event_size_scope(t: Catalog) -> DataFrame:
    n, lo, hi = event_log_size(t)
    return keep_delete(t.events.select("event_id"), is_surplus_event(t, n, hi)).select(
        "action", "rows", F.lit(n).cast("long").alias("total_rows"),
        F.lit(lo).cast("long").alias("min_event_id"), F.lit(hi).cast("long").alias("max_event_id"))


def is_old_dependent(t: Catalog, as_of: dt.datetime) -> Column:
    """Whether a row hangs on an event before the first one received after the event cutoff."""
    period = read_settings(t)["purge_event_log_period"]
    if period is None:
        return F.lit(False)
    first_kept = (t.events.filter(F.col("date_created") > ts(cutoff(as_of, period)))
                  .agg(F.min("event_id")).first()[0])
    return F.lit(False) if first_kept is None else F.col("event_id") < F.lit(first_kept)


def event_dependent_scope(t: Catalog, as_of: dt.datetime) -> DataFrame:
    """Keep/delete counts of the rows that hang on events, per table."""
    action = F.when(is_old_dependent(t, as_of), F.lit("DELETE")).otherwise(F.lit("KEEP"))
    return (t.table("event_dependents").groupBy("table_name", action.alias("action"))
            .agg(F.count(F.lit(1)).alias("rows")))


def stale_hosts(t: Catalog, as_of: dt.datetime) -> DataFrame:
    """Hosts whose tracking ended longer ago than retention allows."""
    s = read_settings(t)
    hd, hx = s["tracking_delete_retention_hours"], s["tracking_disabled_delete_retention_hours"]
    h = t.hosts.join(t.host_groups.select("host_group_id", "date_tracking_disabled"),
                     "host_group_id", "left")
    cond = F.lit(False)
    if hx is not None and hx >= 0:
        cond = cond | (F.col("date_tracking_disabled") < ts(cutoff(as_of, _seconds(hx, "hours"))))
    if hd is not None and hd >= 0:
        c = ts(cutoff(as_of, _seconds(hd, "hours")))
        cond = cond | ((F.col("deleted") == 1)
                       & (F.col("delete_date").isNull() | (F.col("delete_date") < c)))
        cond = cond | (bit_set("upgrade_state", UNINSTALLED_BIT)
                       & (F.col("uninstall_date").isNull() | (F.col("uninstall_date") < c)))
    return h.filter(cond).select("host_id")


def stale_tracked_hosts(t: Catalog, as_of: dt.datetime) -> DataFrame:
    holding = stale_hosts(t, as_of).join(t.instances.select("host_id"), "host_id", "left_semi")
    return holding.agg(F.count(F.lit(1)).alias("hosts"))


def retention_prune(t: Catalog, as_of: dt.datetime, out: str) -> DataFrame:
    """Applies all retention rules and returns the rows removed from and kept of each table.

    Each table is read and written once: its new version to ``out/<table>/action=KEEP``, what is removed to
    ``out/<table>/action=DELETE``, both with all columns. The input stays as it is, and every rule looks at it as it
    was before the run. A run into the same ``out`` replaces what a stopped one has left. Raises if a table's
    two outputs don't add up to the input.
    """
    n, _, last_id = event_log_size(t)
    rules = {
        "agent_events": is_old_event(t, as_of) | is_surplus_event(t, n, last_id),
        "event_dependents": is_old_dependent(t, as_of),
        "antibody_instances_deleted": is_old_deleted_instance(t, as_of),
        "antibody_instance_groups": is_old_group(t, as_of),
        "antibodies": ("antibody_id", purgeable_files(t, as_of)),
        "antibody_instances": ("host_id", stale_hosts(t, as_of)),
    }
    counts = []
    for name, rule in rules.items():
        rows = t.table(name)
        if isinstance(rule, tuple):
            key, listed = rule
            rows = rows.join(listed.select(key).distinct().select(key, F.lit(True).alias("_listed")), key, "left").select(rows["*"], "_listed")
            rule = F.col("_listed")
        action = F.when(rule, F.lit("DELETE")).otherwise(F.lit("KEEP"))
        (rows.withColumn("action", action).drop("_listed")
         .write.mode("overwrite").partitionBy("action").parquet(f"{out}/{name}"))
        before = t.table(name).count()
        written = {}
        if before:
            written = {r["action"]: r["count"] for r in
                       t.spark.read.parquet(f"{out}/{name}").groupBy("action").count().collect()}
        removed, kept = written.get("DELETE", 0), written.get("KEEP", 0)
        if removed + kept != before:
            raise RuntimeError(f"{name}: {removed} removed and {kept} kept rows of {before}")
        counts.append((name, before, removed, kept))
    return t.spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_removed bigint, rows_kept bigint")


def retention_report(t: Catalog, as_of: dt.datetime) -> dict[str, DataFrame]:
    return {
        "server_settings": settings_frame(t),
        "source_versions": source_versions(t),
        "retention_cutoffs": retention_cutoffs(t, as_of),
        "deleted_instance_scope": deleted_instance_scope(t, as_of),
        "date_bounds": date_bounds(t),
        "daily_histogram": daily_histogram(t),
        "instance_group_scope": instance_group_scope(t, as_of),
        "file_purge_scope": file_purge_scope(t, as_of),
        "file_purge_daily": file_purge_daily(t, as_of),
        "event_age_scope": event_age_scope(t, as_of),
        "event_size_scope": event_size_scope(t),
        "event_dependent_scope": event_dependent_scope(t, as_of),
        "stale_tracked_hosts": stale_tracked_hosts(t, as_of),
    }


# ---------------------------------------------------------------- jobs

def _cat(spark: SparkSession, source: str) -> tuple[Catalog, dt.datetime]:
    t = Catalog(spark, source)
    return t, reporting_time(spark)


def server_settings_job(spark: SparkSession, source: str) -> DataFrame:
    return settings_frame(Catalog(spark, source))


def source_versions_job(spark: SparkSession, source: str) -> DataFrame:
    return source_versions(Catalog(spark, source))


def retention_cutoffs_job(spark: SparkSession, source: str) -> DataFrame:
    return retention_cutoffs(*_cat(spark, source))


def deleted_instance_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return deleted_instance_scope(*_cat(spark, source))


def date_bounds_job(spark: SparkSession, source: str) -> DataFrame:
    return date_bounds(Catalog(spark, source))


def daily_histogram_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_histogram(Catalog(spark, source))


def instance_group_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return instance_group_scope(*_cat(spark, source))


def file_purge_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return file_purge_scope(*_cat(spark, source))


def file_purge_daily_job(spark: SparkSession, source: str) -> DataFrame:
    return file_purge_daily(*_cat(spark, source))


def event_age_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return event_age_scope(*_cat(spark, source))


def event_size_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return event_size_scope(Catalog(spark, source))


def event_dependent_scope_job(spark: SparkSession, source: str) -> DataFrame:
    return event_dependent_scope(*_cat(spark, source))


def stale_tracked_hosts_job(spark: SparkSession, source: str) -> DataFrame:
    return stale_tracked_hosts(*_cat(spark, source))


def retention_prune_job(spark: SparkSession, source: str) -> DataFrame:
    return retention_prune(*_cat(spark, source), work_dir(spark, f"retention-prune-{uuid.uuid4().hex}"))


def retention_dry_run_job(spark: SparkSession, source: str) -> DataFrame:
    return as_rows(retention_report(*_cat(spark, source)))


# Reference SQL (DuckDB) stating what each report returns; {as_of} is the reporting time.

SETTINGS_SQL = r"""
  SELECT
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeFileInstancePeriod' THEN value END)) AS BIGINT)
      AS purge_file_instance_period,
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeEventLogPeriod' THEN value END)) AS BIGINT)
      AS purge_event_log_period,
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeFileInstanceGroupPeriod' THEN value END)) AS BIGINT)
      AS purge_file_instance_group_period,
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeAntibodiesPeriodDays' THEN value END)) AS BIGINT)
      AS purge_antibodies_period_days,
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeEventThreshold' THEN value END)) AS BIGINT)
      AS purge_event_threshold,
    TRY_CAST(trim(max(CASE WHEN name = 'PurgeEventTarget' THEN value END)) AS BIGINT)
      AS purge_event_target,
    TRY_CAST(trim(max(CASE WHEN name = 'ConfigurationTrackingDeleteRetentionHours' THEN value END)) AS BIGINT)
      AS tracking_delete_retention_hours,
    TRY_CAST(trim(max(CASE WHEN name = 'ConfigurationTrackingDisabledDeleteRetentionHours' THEN value END))
      AS BIGINT) AS tracking_disabled_delete_retention_hours,
    max(CASE WHEN name = 'DBSchemaVersion' THEN value END) AS db_schema_version
  FROM shepherd_configs
"""

SERVER_SETTINGS_SQL = SETTINGS_SQL

SOURCE_VERSIONS_SQL = r"""
SELECT name, value FROM shepherd_configs WHERE name IN ('DBSchemaVersion', 'ServerVersion')
"""

DATE_BOUNDS_SQL = r"""
SELECT 'antibody_instance_groups' AS "table", 'min' AS bound, min(date_created) AS value FROM antibody_instance_groups
UNION ALL SELECT 'antibody_instance_groups', 'max', max(date_created) FROM antibody_instance_groups
UNION ALL SELECT 'agent_events', 'min', min(date_created) FROM agent_events
UNION ALL SELECT 'agent_events', 'max', max(date_created) FROM agent_events
"""

DAILY_HISTOGRAM_SQL = r"""
SELECT 'antibody_instance_groups' AS "table", strftime(date_created, '%Y/%m/%d') AS day, count(*) AS rows
FROM antibody_instance_groups GROUP BY 2
UNION ALL
SELECT 'agent_events', strftime(date_created, '%Y/%m/%d'), count(*) FROM agent_events GROUP BY 2
"""

INSTANCE_GROUP_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r""")
SELECT CASE WHEN g.antibody_instance_group_id <> 0 AND g.date_zero_file_count IS NOT NULL
              AND (g.type <= 1 OR g.date_zero_file_count
                   < {as_of} - to_seconds(coalesce(cfg.purge_file_instance_group_period, -1)))
            THEN 'DELETE' ELSE 'KEEP' END AS action, count(*) AS rows
FROM antibody_instance_groups g, cfg GROUP BY 1
"""

EVENT_AGE_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r""")
SELECT CASE WHEN e.date_created < {as_of} - to_seconds(cfg.purge_event_log_period) THEN 'DELETE' ELSE 'KEEP' END
         AS action, count(*) AS rows
FROM agent_events e, cfg GROUP BY 1
"""

EVENT_SIZE_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
st AS (SELECT count(*) AS n, min(event_id) AS lo, max(event_id) AS hi FROM agent_events),
p AS (
  SELECT st.*, CASE WHEN coalesce(cfg.purge_event_threshold, 0) <> 0 AND cfg.purge_event_target > 0
                     AND cfg.purge_event_target <= 100 AND st.n > cfg.purge_event_threshold
                    THEN trunc(cfg.purge_event_threshold * (100 - cfg.purge_event_target) / 100) END AS new_size
  FROM st, cfg
)
SELECT CASE WHEN p.new_size IS NOT NULL AND e.event_id < p.hi - p.new_size THEN 'DELETE' ELSE 'KEEP' END AS action,
       count(*) AS rows, any_value(p.n) AS total_rows, any_value(p.lo) AS min_event_id,
       any_value(p.hi) AS max_event_id
FROM agent_events e, p GROUP BY 1
"""

STALE_TRACKED_HOSTS_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r""")
SELECT count(*) AS hosts
FROM hostmain h LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id, cfg
WHERE EXISTS (SELECT 1 FROM antibody_instances i WHERE i.host_id = h.host_id)
  AND ((cfg.tracking_disabled_delete_retention_hours >= 0
        AND g.date_tracking_disabled < {as_of} - to_hours(cfg.tracking_disabled_delete_retention_hours))
    OR (cfg.tracking_delete_retention_hours >= 0 AND h.deleted = 1
        AND (h.delete_date IS NULL OR h.delete_date < {as_of} - to_hours(cfg.tracking_delete_retention_hours)))
    OR (cfg.tracking_delete_retention_hours >= 0 AND (h.upgrade_state & 8) <> 0
        AND (h.uninstall_date IS NULL
             OR h.uninstall_date < {as_of} - to_hours(cfg.tracking_delete_retention_hours))))
"""

FILE_PURGE_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r""")
SELECT 'all_files' AS measure, count(*) AS files FROM antibodies
UNION ALL
SELECT 'zero_prevalence', count(*) FROM antibodies WHERE date_zero_file_count IS NOT NULL
UNION ALL
SELECT 'purgeable', count(*) FROM antibodies a, cfg
WHERE a.date_zero_file_count IS NOT NULL
  AND a.date_zero_file_count < {as_of} - to_days(coalesce(cfg.purge_antibodies_period_days, 0))
  AND a.file_rule_created IS NULL
  AND NOT EXISTS (SELECT 1 FROM antibody_instance_groups g WHERE g.antibody_id = a.antibody_id)
"""

FILE_PURGE_DAILY_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
c AS (SELECT {as_of} - to_days(coalesce(purge_antibodies_period_days, 0)) AS cutoff FROM cfg),
created AS (SELECT strftime(creation_date, '%Y/%m/%d') AS date, count(*) AS files_created
            FROM antibodies GROUP BY 1),
aged AS (SELECT strftime(a.date_zero_file_count, '%Y/%m/%d') AS date, count(*) AS n
         FROM antibodies a, c WHERE a.date_zero_file_count < c.cutoff GROUP BY 1),
purge AS (SELECT strftime(a.date_zero_file_count, '%Y/%m/%d') AS date, count(*) AS n
          FROM antibodies a, c
          WHERE a.date_zero_file_count < c.cutoff AND a.file_rule_created IS NULL
            AND NOT EXISTS (SELECT 1 FROM antibody_instance_groups g WHERE g.antibody_id = a.antibody_id)
          GROUP BY 1),
rules AS (SELECT strftime(date_zero_file_count, '%Y/%m/%d') AS date, count(*) AS n FROM antibodies
          WHERE date_zero_file_count IS NOT NULL AND file_rule_created IS NOT NULL GROUP BY 1),
grp AS (SELECT strftime(a.date_zero_file_count, '%Y/%m/%d') AS date, count(*) AS n
        FROM antibodies a JOIN antibody_instance_groups g ON g.antibody_id = a.antibody_id
        WHERE a.date_zero_file_count IS NOT NULL GROUP BY 1)
SELECT created.date, created.files_created, coalesce(aged.n, 0) AS zero_prevalence_aged,
       coalesce(purge.n, 0) AS purgeable, coalesce(rules.n, 0) AS file_rules, 0::BIGINT AS file_groups,
       coalesce(grp.n, 0) AS instance_groups, 0::BIGINT AS instance_snapshots, 0::BIGINT AS totals
FROM created LEFT JOIN aged ON aged.date = created.date LEFT JOIN purge ON purge.date = created.date
LEFT JOIN rules ON rules.date = created.date LEFT JOIN grp ON grp.date = created.date
ORDER BY created.date NULLS FIRST
"""

RETENTION_CUTOFFS_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
r AS (
  SELECT 'file_instance' AS setting,
         CASE WHEN purge_file_instance_period >= 0 THEN purge_file_instance_period
              WHEN purge_event_log_period >= 0 THEN purge_event_log_period ELSE -1 END AS period_seconds,
         coalesce(purge_file_instance_period >= 0 OR purge_event_log_period >= 0, false) AS configured
  FROM cfg
  UNION ALL SELECT 'file_instance_group', coalesce(purge_file_instance_group_period, -1),
         coalesce(purge_file_instance_group_period >= 0, false) FROM cfg
  UNION ALL SELECT 'event_log', purge_event_log_period, coalesce(purge_event_log_period >= 0, false) FROM cfg
  UNION ALL SELECT 'antibodies', purge_antibodies_period_days * 86400,
         coalesce(purge_antibodies_period_days >= 0, false) FROM cfg
  UNION ALL SELECT 'tracking_deleted', tracking_delete_retention_hours * 3600,
         coalesce(tracking_delete_retention_hours >= 0, false) FROM cfg
  UNION ALL SELECT 'tracking_disabled', tracking_disabled_delete_retention_hours * 3600,
         coalesce(tracking_disabled_delete_retention_hours >= 0, false) FROM cfg
)
SELECT setting, period_seconds, {as_of} - to_seconds(period_seconds) AS cutoff, configured FROM r
"""

DELETED_INSTANCE_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
p AS (SELECT CASE WHEN purge_file_instance_period >= 0 THEN purge_file_instance_period
                  WHEN purge_event_log_period >= 0 THEN purge_event_log_period ELSE -1 END AS s FROM cfg)
SELECT CASE WHEN i.date_deleted < {as_of} - to_seconds(p.s) THEN 'DELETE' ELSE 'KEEP' END AS action,
       count(*) AS rows
FROM antibody_instances_deleted i, p GROUP BY 1
"""

EVENT_DEPENDENT_SCOPE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
f AS (SELECT min(e.event_id) AS first_kept FROM agent_events e, cfg
      WHERE e.date_created > {as_of} - to_seconds(cfg.purge_event_log_period))
SELECT d.table_name, CASE WHEN d.event_id < f.first_kept THEN 'DELETE' ELSE 'KEEP' END AS action, count(*) AS rows
FROM event_dependents d, f GROUP BY 1, 2
"""

RETENTION_PRUNE_SQL = r"""
WITH cfg AS (""" + SETTINGS_SQL + r"""),
events AS (
  SELECT count(*) FILTER (WHERE coalesce(date_created < {as_of} - to_seconds(cfg.purge_event_log_period), false)
    OR (coalesce(cfg.purge_event_threshold, 0) <> 0 AND cfg.purge_event_target > 0 AND cfg.purge_event_target <= 100
        AND (SELECT count(*) FROM agent_events) > cfg.purge_event_threshold
        AND event_id < (SELECT max(event_id) FROM agent_events)
                       - trunc(cfg.purge_event_threshold * (100 - cfg.purge_event_target) / 100))) AS n
  FROM agent_events, cfg
),
stale AS (
  SELECT h.host_id FROM hostmain h LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id, cfg
  WHERE (cfg.tracking_disabled_delete_retention_hours >= 0
         AND g.date_tracking_disabled < {as_of} - to_hours(cfg.tracking_disabled_delete_retention_hours))
     OR (cfg.tracking_delete_retention_hours >= 0 AND h.deleted = 1
         AND (h.delete_date IS NULL OR h.delete_date < {as_of} - to_hours(cfg.tracking_delete_retention_hours)))
     OR (cfg.tracking_delete_retention_hours >= 0 AND (h.upgrade_state & 8) <> 0
         AND (h.uninstall_date IS NULL
              OR h.uninstall_date < {as_of} - to_hours(cfg.tracking_delete_retention_hours)))
),
r AS (
  SELECT 'agent_events' AS table_name, (SELECT count(*) FROM agent_events) AS rows_before, n AS rows_removed FROM events
  UNION ALL SELECT 'event_dependents', (SELECT count(*) FROM event_dependents),
    (SELECT coalesce(sum(rows), 0) FROM (""" + EVENT_DEPENDENT_SCOPE_SQL + r""") WHERE action = 'DELETE')
  UNION ALL SELECT 'antibody_instances_deleted', (SELECT count(*) FROM antibody_instances_deleted),
    (SELECT coalesce(sum(rows), 0) FROM (""" + DELETED_INSTANCE_SCOPE_SQL + r""") WHERE action = 'DELETE')
  UNION ALL SELECT 'antibody_instance_groups', (SELECT count(*) FROM antibody_instance_groups),
    (SELECT coalesce(sum(rows), 0) FROM (""" + INSTANCE_GROUP_SCOPE_SQL + r""") WHERE action = 'DELETE')
  UNION ALL SELECT 'antibodies', (SELECT count(*) FROM antibodies),
    (SELECT files FROM (""" + FILE_PURGE_SCOPE_SQL + r""") WHERE measure = 'purgeable')
  UNION ALL SELECT 'antibody_instances', (SELECT count(*) FROM antibody_instances),
    (SELECT count(*) FROM antibody_instances WHERE host_id IN (SELECT host_id FROM stale))
)
SELECT table_name, rows_before, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(rows_before - rows_removed AS BIGINT) AS rows_kept
FROM r
"""
