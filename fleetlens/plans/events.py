"""Event reports: approvals, enforcement (blocks, prompts, terminations) and
agent database errors.

All windows are relative to an explicit ``as_of``; time filters compare the
raw ``time`` column so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.labels import LOCALLY_APPROVED_STATES, file_flags_code
from fleetlens.functions.text import fold, full_path, host_separator, is_logon_script_path, strip_controls
from fleetlens.operators import enrich
from fleetlens.operators.topk import time_levels, top_rows
from fleetlens.plans.clock import reporting_time, ts
from fleetlens.sources.catalog import Catalog

APPROVAL_SUBTYPES = (
    "file approved (custom rule)",
    "file approved (local approval)",
    "file approved (system update)",
    "file approved (updater)",
)
CUSTOM_RULE_APPROVAL = "file approved (custom rule)"
# Rule whose approvals the approval-event report leaves out (writes of trusted processes).
EXCLUDED_APPROVAL_RULE = "Approve writes from trusted processes"
ENFORCEMENT_PREFIXES = ("execution block", "execution prompt", "write block", "write prompt",
                        "process termination")
DATABASE_ERROR = "Agent Database Error"
ERROR_CONTEXT_SUBTYPES = ("Agent Database Error", "Agent restart", "Cache check start",
                          "Cache check complete")
ERROR_CONTEXT_PREFIX = "Execution block"
DEFAULT_ROW_LIMIT = 300_000


def days_before(as_of: dt.datetime, days: int) -> Column:
    return ts(as_of - dt.timedelta(days=days))


# ---------------------------------------------------------------- approvals

def rule_approvals_daily(t: Catalog, as_of: dt.datetime | None, weeks: int = 4) -> DataFrame:
    """File approvals counted by subtype text, rule name and MM/dd/yyyy day.

    ``as_of=None`` counts over all times.
    """
    ev = t.events.select("event_id", "time", "subtype", "rule_id", "rule_type")
    if as_of is not None:
        ev = ev.filter(F.col("time") > days_before(as_of, 7 * weeks))
    ev = enrich.events_with_subtypes(ev, t, fold("subtype_text").isin(*APPROVAL_SUBTYPES))
    ev = enrich.with_rule_name(ev, t)
    return (ev.groupBy(F.col("subtype_text").alias("event"), F.col("rule_name").alias("rule"),
                       F.date_format("time", "MM/dd/yyyy").alias("day"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("event", "rule", "count", "day"))


def custom_rule_approval_events(t: Catalog, as_of: dt.datetime, weeks: int = 2,
                                limit: int | None = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Newest custom-rule approvals with host, rule, file and instance context."""
    ev = t.events.select("event_id", "time", "host_id", "username", "subtype", "rule_id",
                         "rule_type", "antibody_id", "filename_id", "pathname_id", "param3")
    ev = ev.filter(F.col("time") > days_before(as_of, 7 * weeks))
    ev = enrich.events_with_subtypes(ev, t, fold("subtype_text") == CUSTOM_RULE_APPROVAL)
    ev = enrich.with_rule_name(ev, t)
    ev = ev.filter(F.coalesce("own_rule_name", F.lit("")) != EXCLUDED_APPROVAL_RULE)
    base = ev
    ev = enrich.with_instance(ev, t)
    ev = enrich.with_host(ev, t)
    ev = enrich.with_paths(ev, t, separator=F.lit("\\"), process=False)
    ev = enrich.with_file(ev, t)
    out = ev.select(
        "event_id", "time", "computer", "policy", "username",
        F.col("subtype_text").alias("subtype"), "rule_name",
        strip_controls("file_full").alias("file_path"),
        "file_hash", "publisher", "company", "product", "executed",
        F.col("param3").alias("command_line"))
    order = [F.col("time").desc(), F.col("event_id").asc()] + [
        F.col(c).asc() for c in out.columns if c not in ("time", "event_id")]
    return top_rows(out, order, limit, levels=time_levels("time"), descending=True,
                    count_on=base)


def custom_rule_approval_details(t: Catalog, as_of: dt.datetime, weeks: int = 2,
                                 limit: int | None = None) -> DataFrame:
    """The approval-event report with the full shared event block (36 columns)."""
    ev = t.events.select("event_id", "time", "host_id", "username", "subtype", "rule_id", "rule_type",
                         "antibody_id", "root_antibody_id", "process_antibody_id", "filename_id",
                         "pathname_id", "process_filename_id", "process_pathname_id", "param3")
    ev = ev.filter(F.col("time") > days_before(as_of, 7 * weeks))
    ev = enrich.events_with_subtypes(ev, t, fold("subtype_text") == CUSTOM_RULE_APPROVAL)
    ev = enrich.with_rule_name(ev, t)
    ev = ev.filter(F.coalesce("own_rule_name", F.lit("")) != EXCLUDED_APPROVAL_RULE)
    base = ev
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"), "host_group_id")
    policies = t.host_groups.select("host_group_id", F.col("name").alias("policy"))
    x = enrich.with_event_block(ev, t).join(hosts, "host_id", "left").join(policies, "host_group_id", "left")
    out = x.select("event_id", "time", F.to_date("time").alias("date"), "computer", "policy", "username",
                   F.col("subtype_text").alias("subtype"), "rule_name", *enrich.EVENT_BLOCK,
                   F.col("param3").alias("command_line"))
    order = [F.col("time").desc(), F.col("event_id").asc()] + [
        F.col(c).asc() for c in out.columns if c not in ("time", "event_id")]
    return top_rows(out, order, limit, levels=time_levels("time"), descending=True, count_on=base)


# ------------------------------------------------------------- enforcement

def enforcement_predicate(include_allowed: bool = False) -> Column:
    s = F.lower(F.col("subtype_text"))
    keep = F.lit(False)
    for p in ENFORCEMENT_PREFIXES:
        keep = keep | s.startswith(p)
    keep = keep | s.contains("(banned ")
    if not include_allowed:
        keep = keep & ~s.contains("allow")
    return keep


def enforcement_outcome(text: Column) -> Column:
    s = F.lower(text)
    return (F.when(s.contains("allow"), "Allowed")
            .when(s.contains("prompt") & s.contains("block"), "Blocked (prompt)")
            .when(s.contains("prompt"), "Prompted")
            .otherwise("Blocked"))


def enforcement_category(text: Column) -> Column:
    s = F.lower(text)
    return (F.when(s.startswith("write"), "Write")
            .when(s.startswith("process termination"), "Termination")
            .otherwise("Execution"))


def classify_enforcement(ev: DataFrame, t, include_allowed: bool = False) -> DataFrame:
    """Keeps enforcement events, adding subtype_text, outcome and category.

    Classification runs on the subtype dimension, not per event.
    """
    return enrich.events_with_subtypes(
        ev, t, enforcement_predicate(include_allowed),
        extra={"outcome": enforcement_outcome(F.col("subtype_text")),
               "category": enforcement_category(F.col("subtype_text"))})


def enforcement_events(t: Catalog, include_allowed: bool = False) -> DataFrame:
    ev = t.events.select("event_id", "time", "subtype")
    ev = classify_enforcement(ev, t, include_allowed)
    return ev.select("event_id", "time", F.col("subtype_text").alias("block_subtype"),
                     "outcome", "category")


def block_cause(file_folder: Column, process_folder: Column, state_source: Column,
                publisher_state_raw: Column, publisher_name: Column, otherwise: Column | str = "Unapproved") -> Column:
    """Likely reason for an enforcement event, first match wins."""
    f = F.lower(file_folder)
    p = F.coalesce(F.lower(process_folder), F.lit(""))
    f_unc = f.startswith("\\\\")
    p_unc = p.startswith("\\\\")
    return (F.when(is_logon_script_path(f), "Logon Script")
            .when(f_unc & p_unc, "Remote Application")
            .when(f_unc, "Remote Execution")
            .when(p_unc & f.isNotNull(), "Remote Writing Local")
            .when(state_source.isNotNull() & (state_source != ""),
                  F.concat(F.lit("Approved: "), state_source))
            .when(publisher_state_raw == "Approved",
                  F.concat(F.lit("Approved Publisher: "), publisher_name))
            .otherwise(otherwise))


def _with_cause(ev: DataFrame, t) -> DataFrame:
    files = t.files.select("antibody_id", F.col("state_source").alias("_state_source"),
                           F.col("publisher_state").alias("_publisher_state"),
                           F.col("publisher_name").alias("_publisher_name"), F.col("hash").alias("_hash"))
    ev = ev.join(files, "antibody_id", "left")
    return ev.withColumn("cause", block_cause(F.col("file_folder"), F.col("process_folder"),
                                              F.col("_state_source"), F.col("_publisher_state"),
                                              F.col("_publisher_name")))


def _folders(ev: DataFrame, t) -> DataFrame:
    fp = t.pathnames.select(F.col("pathname_id"), F.col("pathname").alias("file_folder"))
    pp = t.pathnames.select(F.col("pathname_id").alias("process_pathname_id"),
                            F.col("pathname").alias("process_folder"))
    return ev.join(fp, "pathname_id", "left").join(pp, "process_pathname_id", "left")


def block_causes(t: Catalog) -> DataFrame:
    ev = t.events.select("event_id", "subtype", "antibody_id", "pathname_id",
                         "process_pathname_id")
    ev = classify_enforcement(ev, t)
    return _with_cause(_folders(ev, t), t).select("event_id", "cause")


BLOCK_KEYS = ["day", "computer", "policy", "username", "block_subtype", "outcome", "category",
              "cause", "process_path", "file_path", "file_hash", "publisher"]


def block_summary(t: Catalog, as_of: dt.datetime, weeks: int = 2,
                  include_allowed: bool = False) -> DataFrame:
    """Daily enforcement counts over ``[as_of - weeks, as_of)`` by 12 attributes."""
    ev = t.events.select("event_id", "time", "host_id", "username", "subtype", "antibody_id",
                         "pathname_id", "filename_id", "process_pathname_id",
                         "process_filename_id")
    ev = ev.filter((F.col("time") >= days_before(as_of, 7 * weeks)) & (F.col("time") < ts(as_of)))
    ev = classify_enforcement(ev, t, include_allowed)
    ev = enrich.with_host(ev, t)
    ev = enrich.with_paths(ev, t, separator=host_separator("platform_id"))
    ev = _with_cause(ev, t)
    ev = ev.select(
        F.to_date("time").alias("day"), "computer", "policy", "username",
        F.col("subtype_text").alias("block_subtype"), "outcome", "category", "cause",
        F.col("process_full").alias("process_path"), F.col("file_full").alias("file_path"),
        F.col("_hash").alias("file_hash"), F.col("_publisher_name").alias("publisher"))
    return ev.groupBy(*BLOCK_KEYS).agg(F.count(F.lit(1)).alias("event_count"))


BLOCK_DETAIL_KEYS = ["day", "computer", "policy", "username", "block_subtype", "outcome", "category", "process_path",
                     "cause", "file_folder", "file_name", "file_hash", "file_state", "file_trust", "file_flags",
                     "publisher", "publisher_state", "publisher_trust"]


def approved_installers(t: Catalog) -> DataFrame:
    """(antibody_id, publisher_name) of installers whose publisher is approved."""
    files = t.files.filter(F.col("publisher_state") == "Approved")
    return (enrich.with_code_label(files, t, "file_flags", file_flags_code(), "_kind")
            .filter(F.col("_kind").startswith("Installer")).select("antibody_id", "publisher_name"))


def block_summary_details(t: Catalog, as_of: dt.datetime, weeks: int = 2, include_allowed: bool = False) -> DataFrame:
    """Daily enforcement counts over ``[as_of - weeks, as_of)`` with the file's state, trust, flags and publisher.

    A block of an unapproved file also names the publisher of its root file or else of the process, if that is an
    approved publisher's installer.
    """
    ev = t.events.select("time", "host_id", "username", "subtype", "antibody_id", "root_antibody_id",
                         "process_antibody_id", "pathname_id", "filename_id", "process_pathname_id", "process_filename_id")
    ev = ev.filter((F.col("time") >= days_before(as_of, 7 * weeks)) & (F.col("time") < ts(as_of)))
    ev = enrich.with_paths(enrich.with_host(classify_enforcement(ev, t, include_allowed), t), t)
    ev = enrich.with_file(ev, t)
    ev = enrich.with_code_label(ev, t, "file_flags", file_flags_code("file_flags", "file_gen_flags"), "flags_label")
    for role in ("root", "process"):
        named = F.struct(F.concat(F.lit("Approved Publisher: "), F.col("publisher_name")).alias("cause"))
        ev = ev.join(approved_installers(t).select(F.col("antibody_id").alias(f"{role}_antibody_id"), named.alias(f"_{role}")),
                     f"{role}_antibody_id", "left")
    by_installer = (F.when(F.col("_root").isNotNull(), F.col("_root.cause"))
                    .when(F.col("_process").isNotNull(), F.col("_process.cause")).otherwise("Unapproved"))
    # Where the file has no publisher (id 0) the shown state is '', so the stored one decides on the cause.
    ev = ev.withColumn("cause", block_cause(F.col("file_folder"), F.col("process_folder"), F.col("state_reason"),
                                            F.col("publisher_state_raw"), F.col("publisher"), by_installer))
    shown = {c: F.coalesce(c, F.lit("")) for c in ("file_folder", "file_name", "file_hash", "file_state", "publisher")}
    ev = ev.withColumns({"day": F.to_date("time"), "block_subtype": F.col("subtype_text"),
                         "process_path": F.col("process_full"), "file_flags": F.coalesce("flags_label", F.lit("")), **shown})
    return ev.groupBy(*BLOCK_DETAIL_KEYS).agg(F.count(F.lit(1)).alias("event_count"))


def publisher_approval_gains(t: Catalog, as_of: dt.datetime, weeks: int = 2) -> DataFrame:
    """Per publisher that is not decided on: open files, hosts that hold them unapproved, and their recent blocks."""
    def undecided(c: str) -> Column:
        return F.coalesce(~F.col(c).isin("Approved", "Banned"), F.lit(True))

    files = t.files.filter((F.col("publisher_id") != 0) & undecided("publisher_state") & undecided("simple_state"))
    owner = files.select("antibody_id", "publisher_id")
    held = t.instances.filter((F.col("local_state") != 0) & ~F.col("local_state").isin(*LOCALLY_APPROVED_STATES))
    hosts = (held.join(owner, "antibody_id").select("publisher_id", "host_id").distinct()
             .groupBy("publisher_id").agg(F.count("host_id").alias("hosts")))
    ev = t.events.select("event_id", "time", "subtype", "antibody_id").filter(
        (F.col("time") >= days_before(as_of, 7 * weeks)) & (F.col("time") < ts(as_of)))
    blocks = (classify_enforcement(ev, t).join(owner, "antibody_id").select("publisher_id", "event_id").distinct()
              .groupBy("publisher_id").agg(F.count("event_id").alias("blocks")))
    return (files.groupBy("publisher_id").agg(F.min("publisher_name").alias("publisher_name"), F.count(F.lit(1)).alias("files"))
            .join(hosts, "publisher_id", "left").join(blocks, "publisher_id", "left")
            .select("publisher_id", "publisher_name", "files", F.coalesce("hosts", F.lit(0)).alias("hosts"),
                    F.coalesce("blocks", F.lit(0)).alias("blocks"))
            .orderBy(F.col("blocks").desc(), "publisher_id"))


def policy_enforcement_summary(t: Catalog, as_of: dt.datetime, weeks: int = 2) -> DataFrame:
    """Two-week enforcement counts per policy, outcome and category, with hosts affected."""
    ev = t.events.select("event_id", "time", "host_id", "subtype")
    ev = ev.filter((F.col("time") >= days_before(as_of, 7 * weeks)) & (F.col("time") < ts(as_of)))
    ev = classify_enforcement(ev, t)
    ev = enrich.with_host(ev, t)
    return (ev.groupBy("policy", "outcome", "category")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("host_id").alias("hosts")))


# ----------------------------------------------------------- agent errors

def agent_database_errors(t: Catalog, as_of: dt.datetime, days: int = 7) -> DataFrame:
    ev = t.events.select("event_id", "time", "host_id", "subtype", "param1")
    ev = ev.filter(F.col("time") > days_before(as_of, days))
    ev = enrich.events_with_subtypes(ev, t, F.col("subtype_text") == DATABASE_ERROR)
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"))
    return ev.join(hosts, "host_id", "left").select("event_id", "time", "host_id", "computer",
                                                    "param1")


def _day_number(c: Column) -> Column:
    return F.unix_date(F.to_date(c))


def events_near_errors(t: Catalog, as_of: dt.datetime, columns: list[str], days: int = 7,
                       radius_days: int = 1) -> DataFrame:
    """Error, restart, cache-check and execution-block events strictly within
    ``radius_days`` of an agent database error on the same host.

    Errors are summed up by host and day: an event is near every error of its
    own day, and of days less than ``radius_days`` away. On the day that is exactly as far
    back only the last error can be near, on the one as far ahead only the first. So
    events need one equality join with one row per host and day, however many errors there are.
    """
    oldest = days_before(as_of, days)
    errors = t.events.select("host_id", "time", "subtype").filter(F.col("time") > oldest)
    errors = enrich.events_with_subtypes(errors, t, F.col("subtype_text") == DATABASE_ERROR)
    daily = (errors.groupBy("host_id", _day_number(F.col("time")).alias("_error_day"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last")))
    away = F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days)))
    near = (daily.withColumn("_away", away).withColumn("_day", F.col("_error_day") + F.col("_away"))
            .groupBy("host_id", "_day").agg(
                F.bool_or(F.abs("_away") < radius_days).alias("_surely"),
                F.max(F.when(F.col("_away") == radius_days, F.col("last"))).alias("_before"),
                F.min(F.when(F.col("_away") == -radius_days, F.col("first"))).alias("_after")))
    radius = F.expr(f"INTERVAL {int(radius_days)} DAYS")
    ev = t.events.select(*columns).filter(F.col("time") > oldest - radius)
    text = F.col("subtype_text")
    ev = enrich.events_with_subtypes(
        ev, t, text.isin(*ERROR_CONTEXT_SUBTYPES) | text.startswith(ERROR_CONTEXT_PREFIX))
    is_near = (F.col("_surely") | (F.col("time") < F.col("_before") + radius) | (F.col("time") > F.col("_after") - radius))
    return (ev.withColumn("_day", _day_number(F.col("time"))).join(near, ["host_id", "_day"]).filter(is_near)
            .drop("_day", "_surely", "_before", "_after"))


def database_error_context(t: Catalog, as_of: dt.datetime, days: int = 7, radius_days: int = 1,
                           limit: int | None = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Errors, restarts, cache checks and execution blocks near an agent database error,
    first by computer, then time."""
    near = events_near_errors(t, as_of, ["event_id", "time", "host_id", "subtype", "param1", "param2",
                                         "pathname_id", "filename_id"], days, radius_days)
    near = enrich.with_paths(near, t, separator=F.lit("\\"), process=False)
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"))
    out = near.join(hosts, "host_id", "left").select(
        "event_id", "time", "computer", F.col("subtype_text").alias("subtype"), "param1",
        "param2",
        strip_controls(full_path("file_folder", "file_name", "\\",
                                 empty_name_is_missing=False)).alias("file_path"))
    order = [F.col("computer").asc(), F.col("time").asc(), F.col("event_id").asc()] + [
        F.col(c).asc() for c in ("subtype", "param1", "param2", "file_path")]
    return top_rows(out, order, limit, levels=[F.col("computer"), *time_levels("time")])


def database_error_details(t: Catalog, as_of: dt.datetime, days: int = 7, radius_days: int = 1,
                           limit: int | None = None) -> DataFrame:
    """The error-context report with the full shared event block (35 columns).

    As in the detailed export, missing text values print as ''.
    """
    near = events_near_errors(t, as_of, [
        "event_id", "time", "host_id", "username", "subtype", "antibody_id", "root_antibody_id",
        "process_antibody_id", "filename_id", "pathname_id", "process_filename_id",
        "process_pathname_id", "param1", "param2", "param3"], days, radius_days)
    hosts = t.hosts.select("host_id", F.col("hostname").alias("computer"))
    x = enrich.with_event_block(near, t).join(hosts, "host_id", "left")
    cols = ["event_id", "time", "date", "computer", "subtype", "param1", "param2", *enrich.EVENT_BLOCK,
            "command_line"]
    x = x.select("event_id", "time", F.to_date("time").alias("date"), "computer",
                 F.col("subtype_text").alias("subtype"), "param1", "param2", *enrich.EVENT_BLOCK,
                 F.col("param3").alias("command_line"))
    strings = {f.name for f in x.schema.fields if f.dataType.simpleString() == "string"}
    x = x.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in strings else F.col(c) for c in cols])
    order = [F.col("computer").asc(), F.col("time").asc(), F.col("event_id").asc()] + [
        F.col(c).asc() for c in cols if c not in ("computer", "time", "event_id")]
    return top_rows(x, order, limit, levels=[F.col("computer"), *time_levels("time")])


def database_error_report(t: Catalog, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The error list and the events around the errors, as one two-part report."""
    return {"errors": agent_database_errors(t, as_of),
            "context": database_error_context(t, as_of)}


# ---------------------------------------------------------------- jobs

def _cat(spark: SparkSession, source: str) -> tuple[Catalog, dt.datetime]:
    t = Catalog(spark, source)
    return t, reporting_time(spark)


def rule_approvals_daily_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return rule_approvals_daily(t, as_of)


def custom_rule_approval_details_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return custom_rule_approval_details(t, as_of)


def database_error_details_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return database_error_details(t, as_of)


def enforcement_events_job(spark: SparkSession, source: str) -> DataFrame:
    return enforcement_events(Catalog(spark, source))


def block_causes_job(spark: SparkSession, source: str) -> DataFrame:
    return block_causes(Catalog(spark, source))


def block_summary_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return block_summary(t, as_of)


def publisher_approval_gains_job(spark: SparkSession, source: str) -> DataFrame:
    return publisher_approval_gains(Catalog(spark, source), reporting_time(spark))


def policy_enforcement_summary_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return policy_enforcement_summary(t, as_of)


def agent_database_errors_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return agent_database_errors(t, as_of)


# Reference SQL (DuckDB) stating what each report returns; {as_of} is the reporting time.

ENFORCEMENT_SUBTYPES_SQL = r"""
  SELECT event_subtype_id, loc_text, lower(loc_text) AS l
  FROM event_subtypes
  WHERE locale_id = 1033
    AND (starts_with(lower(loc_text), 'execution block') OR starts_with(lower(loc_text), 'execution prompt')
         OR starts_with(lower(loc_text), 'write block') OR starts_with(lower(loc_text), 'write prompt')
         OR starts_with(lower(loc_text), 'process termination') OR contains(lower(loc_text), '(banned '))
    AND NOT contains(lower(loc_text), 'allow')
"""

ENFORCEMENT_EVENTS_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r""")
SELECT e.event_id, e.time, k.loc_text AS block_subtype,
       CASE WHEN contains(k.l, 'allow') THEN 'Allowed'
            WHEN contains(k.l, 'prompt') AND contains(k.l, 'block') THEN 'Blocked (prompt)'
            WHEN contains(k.l, 'prompt') THEN 'Prompted' ELSE 'Blocked' END AS outcome,
       CASE WHEN starts_with(k.l, 'write') THEN 'Write'
            WHEN starts_with(k.l, 'process termination') THEN 'Termination' ELSE 'Execution' END AS category
FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
"""

BLOCK_CAUSE_SQL = r"""
CASE WHEN contains(lower(fp.pathname), '\netlogon') OR contains(lower(fp.pathname), '\sysvol\') THEN 'Logon Script'
     WHEN starts_with(lower(fp.pathname), '\\') AND starts_with(coalesce(lower(pp.pathname), ''), '\\')
       THEN 'Remote Application'
     WHEN starts_with(lower(fp.pathname), '\\') THEN 'Remote Execution'
     WHEN starts_with(coalesce(lower(pp.pathname), ''), '\\') AND fp.pathname IS NOT NULL
       THEN 'Remote Writing Local'
     WHEN a.state_source IS NOT NULL AND a.state_source <> '' THEN 'Approved: ' || a.state_source
     WHEN a.publisher_state = 'Approved' THEN 'Approved Publisher: ' || a.publisher_name
     ELSE 'Unapproved' END
"""

BLOCK_CAUSES_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r""")
SELECT e.event_id, """ + BLOCK_CAUSE_SQL + r""" AS cause
FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
LEFT JOIN pathnames fp ON fp.pathname_id = e.pathname_id
LEFT JOIN pathnames pp ON pp.pathname_id = e.process_pathname_id
LEFT JOIN antibodies a ON a.antibody_id = e.antibody_id
"""

AGENT_DATABASE_ERRORS_SQL = r"""
SELECT e.event_id, e.time, e.host_id, h.hostname AS computer, e.param1
FROM agent_events e
JOIN event_subtypes s ON s.event_subtype_id = e.subtype AND s.locale_id = 1033
  AND s.loc_text = 'Agent Database Error'
LEFT JOIN hostmain h ON h.host_id = e.host_id
WHERE e.time > {as_of} - INTERVAL 7 DAY
"""

RULE_NAMES_SQL = r"""
  SELECT r.rule_id, coalesce(m.name, r.name) AS rule_name, r.name AS own_name
  FROM custom_rules r LEFT JOIN custom_rules m ON m.rule_id = r.master_rule_id
"""

RULE_APPROVALS_DAILY_SQL = r"""
WITH n AS (""" + RULE_NAMES_SQL + r""")
SELECT s.loc_text AS event, n.rule_name AS rule, count(*) AS count, strftime(e.time, '%m/%d/%Y') AS day
FROM agent_events e
JOIN event_subtypes s ON s.event_subtype_id = e.subtype AND s.locale_id = 1033
LEFT JOIN n ON n.rule_id = e.rule_id AND e.rule_type IS NULL
WHERE e.time > {as_of} - INTERVAL 28 DAY
  AND lower(rtrim(s.loc_text)) IN ('file approved (custom rule)', 'file approved (local approval)',
                                  'file approved (system update)', 'file approved (updater)')
GROUP BY s.loc_text, n.rule_name, strftime(e.time, '%m/%d/%Y')
"""

CUSTOM_RULE_APPROVAL_EVENTS_SQL = r"""
WITH n AS (""" + RULE_NAMES_SQL + r"""),
ev AS (
  SELECT e.*, s.loc_text AS subtype_text, n.rule_name, n.own_name
  FROM agent_events e
  JOIN event_subtypes s ON s.event_subtype_id = e.subtype AND s.locale_id = 1033
  LEFT JOIN n ON n.rule_id = e.rule_id AND e.rule_type IS NULL
  WHERE e.time > {as_of} - INTERVAL 14 DAY AND lower(rtrim(s.loc_text)) = 'file approved (custom rule)'
    AND coalesce(n.own_name, '') <> 'Approve writes from trusted processes'
)
SELECT ev.event_id, ev.time, h.hostname AS computer, g.name AS policy, ev.username,
       ev.subtype_text AS subtype, ev.rule_name,
       regexp_replace(CASE WHEN fp.pathname IS NULL OR fn.filename IS NULL OR fn.filename = '' THEN ''
                           ELSE fp.pathname || '\' || fn.filename END, '[\t\r\n]', '', 'g') AS file_path,
       a.hash AS file_hash, a.publisher_name AS publisher, a.company, a.product_name AS product,
       CASE WHEN i.local_flags IS NULL OR i.local_flags = 0 THEN ''
            WHEN (i.local_flags & 16384) <> 0 THEN 'Yes' ELSE 'No' END AS executed,
       ev.param3 AS command_line
FROM ev
LEFT JOIN antibody_instances i ON i.antibody_id = ev.antibody_id AND i.host_id = ev.host_id
  AND i.filename_id = ev.filename_id AND i.pathname_id = ev.pathname_id
LEFT JOIN hostmain h ON h.host_id = ev.host_id
LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id
LEFT JOIN pathnames fp ON fp.pathname_id = ev.pathname_id
LEFT JOIN filenames fn ON fn.filename_id = ev.filename_id
LEFT JOIN antibodies a ON a.antibody_id = ev.antibody_id
ORDER BY ev.time DESC, ev.event_id
LIMIT 300000
"""

BLOCK_SUMMARY_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r"""),
x AS (
  SELECT CAST(e.time AS DATE) AS day, h.hostname AS computer, g.name AS policy, e.username,
         k.loc_text AS block_subtype,
         CASE WHEN contains(k.l, 'allow') THEN 'Allowed'
              WHEN contains(k.l, 'prompt') AND contains(k.l, 'block') THEN 'Blocked (prompt)'
              WHEN contains(k.l, 'prompt') THEN 'Prompted' ELSE 'Blocked' END AS outcome,
         CASE WHEN starts_with(k.l, 'write') THEN 'Write'
              WHEN starts_with(k.l, 'process termination') THEN 'Termination' ELSE 'Execution' END
           AS category,
         """ + BLOCK_CAUSE_SQL + r""" AS cause,
         CASE WHEN pp.pathname IS NULL OR pn.filename IS NULL OR pn.filename = '' THEN ''
              ELSE pp.pathname || CASE WHEN h.platform_id IS NULL OR h.platform_id = 1 THEN '\' ELSE '/' END
                   || pn.filename END AS process_path,
         CASE WHEN fp.pathname IS NULL OR fn.filename IS NULL OR fn.filename = '' THEN ''
              ELSE fp.pathname || CASE WHEN h.platform_id IS NULL OR h.platform_id = 1 THEN '\' ELSE '/' END
                   || fn.filename END AS file_path,
         a.hash AS file_hash, a.publisher_name AS publisher
  FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
  LEFT JOIN hostmain h ON h.host_id = e.host_id
  LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id
  LEFT JOIN pathnames fp ON fp.pathname_id = e.pathname_id
  LEFT JOIN filenames fn ON fn.filename_id = e.filename_id
  LEFT JOIN pathnames pp ON pp.pathname_id = e.process_pathname_id
  LEFT JOIN filenames pn ON pn.filename_id = e.process_filename_id
  LEFT JOIN antibodies a ON a.antibody_id = e.antibody_id
  WHERE e.time >= {as_of} - INTERVAL 14 DAY AND e.time < {as_of}
)
SELECT day, computer, policy, username, block_subtype, outcome, category, cause, process_path,
       file_path, file_hash, publisher, count(*) AS event_count
FROM x
GROUP BY ALL
"""

POLICY_ENFORCEMENT_SUMMARY_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r"""),
x AS (
  SELECT g.name AS policy, e.host_id,
         CASE WHEN contains(k.l, 'allow') THEN 'Allowed'
              WHEN contains(k.l, 'prompt') AND contains(k.l, 'block') THEN 'Blocked (prompt)'
              WHEN contains(k.l, 'prompt') THEN 'Prompted' ELSE 'Blocked' END AS outcome,
         CASE WHEN starts_with(k.l, 'write') THEN 'Write'
              WHEN starts_with(k.l, 'process termination') THEN 'Termination' ELSE 'Execution' END
           AS category
  FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
  LEFT JOIN hostmain h ON h.host_id = e.host_id
  LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id
  WHERE e.time >= {as_of} - INTERVAL 14 DAY AND e.time < {as_of}
)
SELECT policy, outcome, category, count(*) AS events, count(DISTINCT host_id) AS hosts
FROM x GROUP BY ALL
"""

DATABASE_ERROR_CONTEXT_SQL = r"""
WITH s AS (SELECT event_subtype_id, loc_text FROM event_subtypes WHERE locale_id = 1033),
err AS (
  SELECT e.host_id, e.time FROM agent_events e JOIN s ON s.event_subtype_id = e.subtype
  WHERE s.loc_text = 'Agent Database Error' AND e.time > {as_of} - INTERVAL 7 DAY
),
ctx AS (
  SELECT e.*, s.loc_text AS subtype_text FROM agent_events e JOIN s ON s.event_subtype_id = e.subtype
  WHERE s.loc_text IN ('Agent Database Error', 'Agent restart', 'Cache check start', 'Cache check complete')
     OR starts_with(s.loc_text, 'Execution block')
)
SELECT c.event_id, c.time, h.hostname AS computer, c.subtype_text AS subtype, c.param1, c.param2,
       regexp_replace(CASE WHEN fp.pathname IS NULL OR fn.filename IS NULL THEN ''
                           ELSE fp.pathname || '\' || fn.filename END, '[\t\r\n]', '', 'g') AS file_path
FROM ctx c
LEFT JOIN hostmain h ON h.host_id = c.host_id
LEFT JOIN pathnames fp ON fp.pathname_id = c.pathname_id
LEFT JOIN filenames fn ON fn.filename_id = c.filename_id
WHERE EXISTS (SELECT 1 FROM err WHERE err.host_id = c.host_id
              AND c.time > err.time - INTERVAL 1 DAY AND c.time < err.time + INTERVAL 1 DAY)
ORDER BY computer, c.time, c.event_id
LIMIT 300000
"""

BLOCK_SUMMARY_DETAILS_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r"""),
f AS (SELECT a.*, l.label FROM antibodies a
      LEFT JOIN code_labels l ON l.kind = 'file_flags' AND l.code = CAST(a.flags | a.gen_flags AS VARCHAR)),
x AS (
  SELECT CAST(e.time AS DATE) AS day, h.hostname AS computer, g.name AS policy, e.username, k.loc_text AS block_subtype,
    CASE WHEN contains(k.l, 'allow') THEN 'Allowed' WHEN contains(k.l, 'prompt') AND contains(k.l, 'block')
         THEN 'Blocked (prompt)' WHEN contains(k.l, 'prompt') THEN 'Prompted' ELSE 'Blocked' END AS outcome,
    CASE WHEN starts_with(k.l, 'write') THEN 'Write' WHEN starts_with(k.l, 'process termination') THEN 'Termination'
         ELSE 'Execution' END AS category,
    CASE WHEN pp.pathname IS NULL OR pn.filename IS NULL OR pn.filename = '' THEN ''
         ELSE pp.pathname || CASE WHEN h.platform_id IS NULL OR h.platform_id = 1 THEN '\' ELSE '/' END || pn.filename
         END AS process_path,
    """ + BLOCK_CAUSE_SQL.replace("ELSE 'Unapproved' END", """
      WHEN r.publisher_state = 'Approved' AND starts_with(r.label, 'Installer') THEN 'Approved Publisher: ' || r.publisher_name
      WHEN p.publisher_state = 'Approved' AND starts_with(p.label, 'Installer') THEN 'Approved Publisher: ' || p.publisher_name
      ELSE 'Unapproved' END""") + r""" AS cause,
    coalesce(fp.pathname, '') AS file_folder, coalesce(fn.filename, '') AS file_name, coalesce(a.hash, '') AS file_hash,
    coalesce(a.simple_state, '') AS file_state, coalesce(a.trust_value, -1) AS file_trust,
    coalesce(a.label, '') AS file_flags, coalesce(a.publisher_name, '') AS publisher,
    CASE WHEN a.publisher_id = 0 THEN '' ELSE coalesce(a.publisher_state, 'Unapproved') END AS publisher_state,
    coalesce(a.trusted_publisher_state, '') AS publisher_trust
  FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
  LEFT JOIN hostmain h ON h.host_id = e.host_id LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id
  LEFT JOIN pathnames fp ON fp.pathname_id = e.pathname_id LEFT JOIN filenames fn ON fn.filename_id = e.filename_id
  LEFT JOIN pathnames pp ON pp.pathname_id = e.process_pathname_id
  LEFT JOIN filenames pn ON pn.filename_id = e.process_filename_id
  LEFT JOIN f a ON a.antibody_id = e.antibody_id LEFT JOIN f r ON r.antibody_id = e.root_antibody_id
  LEFT JOIN f p ON p.antibody_id = e.process_antibody_id
  WHERE e.time >= {as_of} - INTERVAL 14 DAY AND e.time < {as_of}
)
SELECT *, count(*) AS event_count FROM x GROUP BY ALL
"""

PUBLISHER_APPROVAL_GAINS_SQL = r"""
WITH k AS (""" + ENFORCEMENT_SUBTYPES_SQL + r"""),
f AS (SELECT * FROM antibodies WHERE publisher_id IS NOT NULL AND publisher_id <> 0
        AND coalesce(publisher_state, '') NOT IN ('Approved', 'Banned')
        AND coalesce(simple_state, '') NOT IN ('Approved', 'Banned'))
SELECT f.publisher_id, min(f.publisher_name) AS publisher_name, count(DISTINCT f.antibody_id) AS files,
       count(DISTINCT i.host_id) AS hosts, any_value(coalesce(b.n, 0)) AS blocks
FROM f LEFT JOIN antibody_instances i ON i.antibody_id = f.antibody_id AND i.local_state NOT IN (0, 1, 4, 7, 8, 11, 12)
LEFT JOIN (SELECT f.publisher_id, count(DISTINCT e.event_id) AS n FROM agent_events e
           JOIN k ON k.event_subtype_id = e.subtype JOIN f ON f.antibody_id = e.antibody_id
           WHERE e.time >= {as_of} - INTERVAL 14 DAY AND e.time < {as_of} GROUP BY 1) b ON b.publisher_id = f.publisher_id
GROUP BY f.publisher_id
"""
