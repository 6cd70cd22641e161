"""Host reports: initialisation, inventory approval coverage, agent status.

Inventory counters are computed in one pass over the file instances with
conditional counts (``count_if``), after joining each instance to its install
group type and its file's global state. File spread is aggregated in two
stages (file x host, then file) so distinct counts need no row expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import bit_set, idiv
from fleetlens.functions.labels import LOCALLY_APPROVED_STATES, policy_status_code
from fleetlens.operators.enrich import EXECUTED_BIT, with_code_label
from fleetlens.plans import events as E
from fleetlens.plans.clock import reporting_time, ts
from fleetlens.sources.catalog import Catalog

HOST_INITIALISATION_GROUP = 0
UNAPPROVED_FILE_SUBTYPE = 1003
# Discovery methods (first 25 characters of param1) that count as unapproved-file activity.
COUNTED_DISCOVERY = ("DiscoveredBy[Kernel:Creat", "DiscoveredBy[Kernel:MmapW",
                     "DiscoveredBy[Kernel:Renam", "DiscoveredBy[Kernel:Write",
                     "DiscoveredBy[MSICallback]")
PLATFORMS = {1: "Windows", 2: "Mac", 3: "Linux"}
SYNC_FLAG_BIT = 1


def host_initialization(t: Catalog) -> DataFrame:
    g = t.groups.filter((F.col("antibody_id") == 0)
                        & (F.col("type").isNull() | (F.col("type") == HOST_INITIALISATION_GROUP))
                        & F.col("host_id").isNotNull())
    return g.groupBy("host_id").agg(F.min("date_created").alias("initialized"))


INVENTORY_COUNTERS = ["files", "global_approved", "global_trusted_directory", "global_reputation",
                      "local_initialization", "local_rule", "unapproved"]


def inventory(t: Catalog) -> DataFrame:
    """All counters of file instances per host."""
    inst = t.instances.select("host_id", "antibody_id", "antibody_instance_group_id", "local_state")
    groups = t.groups.select("antibody_instance_group_id", F.col("type").alias("_g"))
    files = t.files.select("antibody_id", F.col("simple_state").alias("_s"),
                           F.col("state_source").alias("_src"),
                           (F.coalesce(F.col("trusted_publisher_state") == "Approved", F.lit(False))
                            | F.coalesce(F.col("threat") == 0, F.lit(False))
                            | F.coalesce((F.col("pc_trust") > 0.5) & ~F.isnan("pc_trust"), F.lit(False))).alias("_covered"))
    x = inst.join(groups, "antibody_instance_group_id", "left").join(files, "antibody_id", "left")
    s, src, g = F.col("_s"), F.col("_src"), F.col("_g")
    local = F.col("local_state").isin(*LOCALLY_APPROVED_STATES)
    approved = s == "Approved"
    local_only = local & s.isNotNull() & (s != "Approved")
    return x.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(approved).alias("global_approved"),
        F.count_if(approved & (src == "Trusted Directory")).alias("global_trusted_directory"),
        F.count_if(approved & (src == "Reputation")).alias("global_reputation"),
        F.count_if(local_only & (g == HOST_INITIALISATION_GROUP)).alias("local_initialization"),
        F.count_if(local_only & (g == HOST_INITIALISATION_GROUP) & F.col("_covered")).alias("local_policy"),
        F.count_if(local_only & (g.isNull() | (g != HOST_INITIALISATION_GROUP))).alias("local_rule"),
        F.count_if(F.col("local_state").isNull() | ~local).alias("unapproved"))


def host_inventory_counts(t: Catalog) -> DataFrame:
    return inventory(t).select("host_id", *INVENTORY_COUNTERS)


def host_unapproved_events(t: Catalog, as_of: dt.datetime, weeks: int = 4) -> DataFrame:
    """Distinct recent unapproved-file events per host for files that ran
    without reputation or approved-publisher cover, on local paths."""
    ev = t.events.select("event_id", "time", "host_id", "subtype", "antibody_id", "pathname_id",
                         "param1")
    ev = ev.filter((F.col("subtype") == UNAPPROVED_FILE_SUBTYPE)
                   & (F.col("time") >= ts(as_of - dt.timedelta(weeks=weeks)))
                   & F.substring("param1", 1, 25).isin(*COUNTED_DISCOVERY))
    ran_here = (t.instances.filter(bit_set("local_flags", EXECUTED_BIT))
                .select("antibody_id", "host_id").distinct().withColumn("_ran", F.lit(True)))
    files = t.files.select("antibody_id", "first_execution_date", "state_source", "publisher_state")
    paths = t.pathnames.select("pathname_id", "pathname")
    x = (ev.join(paths, "pathname_id", "inner")
         .filter(F.col("pathname").isNotNull() & ~F.col("pathname").startswith("\\\\"))
         .join(files, "antibody_id", "left")
         .filter(F.coalesce(F.col("state_source") != "Reputation", F.lit(True))
                 & F.coalesce(F.col("publisher_state") != "Approved", F.lit(True)))
         .join(ran_here, ["antibody_id", "host_id"], "left")
         .filter(F.col("_ran").isNotNull() | F.col("first_execution_date").isNotNull()))
    return x.groupBy("host_id").agg(F.countDistinct("event_id").alias("unapproved_events"))


def cache_sync(synch_flags: Column, refresh_flags: Column, queue: Column, cache: Column) -> Column:
    """Agent cache synchronisation percentage (integer arithmetic)."""
    flagged = bit_set(synch_flags, SYNC_FLAG_BIT) | bit_set(refresh_flags, SYNC_FLAG_BIT)
    pct = F.lit(100) - idiv(F.lit(100) * queue + idiv(cache, F.lit(2)), cache)
    return (F.when(flagged, F.lit(0))
            .when(queue.isNull() | cache.isNull(), F.lit(None))
            .when((cache < queue) | (cache <= 0), F.lit(0))
            .when(queue <= 0, F.lit(100))
            .otherwise(pct)).cast("int")


def host_agent_status(t: Catalog) -> DataFrame:
    h = t.hosts
    version = F.concat(h.version_major.cast("string"), F.lit("."), h.version_minor.cast("string"),
                       F.lit("."), h.version_point.cast("string"), F.lit("."),
                       h.version_build.cast("string"),
                       F.when(h.version_debug == 1, F.lit(" DEBUG")).otherwise(F.lit("")))
    platform = F.when(h.platform_id.isNull() | (h.platform_id == 1), "Windows")
    for pid, name in PLATFORMS.items():
        if pid != 1:
            platform = platform.when(h.platform_id == pid, name)
    platform = platform.otherwise("Unknown")
    return h.select("host_id", version.alias("version"), platform.alias("platform"),
                    "last_poll_date", "connected",
                    cache_sync(h.synch_flags, h.refresh_flags, h.ab_queue_size,
                               h.ab_cache_size).alias("sync"))


def host_agent_versions(t: Catalog) -> DataFrame:
    """Live hosts per agent version and platform, how many are in sync, and their mean sync percentage."""
    live = t.hosts.filter(F.col("deleted") == 0).select("host_id")
    return (host_agent_status(t).join(live, "host_id", "left_semi").groupBy("version", "platform")
            .agg(F.count(F.lit(1)).alias("hosts"), F.count_if(F.col("sync") == 100).alias("synced_hosts"),
                 F.avg("sync").alias("avg_sync")))


def host_coverage(t: Catalog, as_of: dt.datetime, weeks: int) -> DataFrame:
    """Per live host: all inventory counters, recent unapproved events and approval fractions."""
    hosts = t.hosts.filter(F.col("deleted") == 0).select("host_id", "hostname", "host_group_id")
    policies = t.host_groups.select("host_group_id", F.col("name").alias("policy"))
    inv = inventory(t)
    ue = host_unapproved_events(t, as_of, weeks)
    x = (hosts.join(inv, "host_id", "inner").join(policies, "host_group_id", "left")
         .join(ue, "host_id", "left"))
    files = F.col("files").cast("double")
    return x.select(
        "host_id", "hostname", "policy", "files", "global_approved", "global_trusted_directory",
        "global_reputation",
        (F.col("global_approved") - F.col("global_trusted_directory")
         - F.col("global_reputation")).alias("global_other"),
        "local_initialization", "local_policy", "local_rule", "unapproved",
        F.coalesce("unapproved_events", F.lit(0)).cast("long").alias("unapproved_events"),
        ((F.col("global_approved") + F.col("local_initialization") + F.col("local_rule"))
         / files).alias("pct_whitelist"),
        (F.col("global_approved") / files).alias("pct_global"),
    )


def host_approval_metrics(t: Catalog, as_of: dt.datetime, weeks: int = 4) -> DataFrame:
    """Per live host: inventory counters, recent unapproved events and approval fractions."""
    return host_coverage(t, as_of, weeks).drop("local_policy").orderBy("pct_global", "host_id")


def host_approval_details(t: Catalog, as_of: dt.datetime, weeks: int = 4) -> DataFrame:
    """The approval metrics with agent state, policy status and the files that a policy would cover."""
    status = host_agent_status(t).withColumnRenamed("last_poll_date", "last_polled")
    config = with_code_label(t.hosts, t, "policy_status", policy_status_code(), "config_status").select("host_id", "config_status")
    return (host_coverage(t, as_of, weeks).join(status, "host_id", "left").join(config, "host_id", "left")
            .join(host_initialization(t), "host_id", "left")
            .select("host_id", "hostname", "connected", "version", "last_polled", "initialized", "platform", "policy",
                    "sync", "config_status", "global_approved", "global_trusted_directory", "global_reputation",
                    "global_other", "local_initialization",
                    (F.col("local_initialization") - F.col("local_policy")).alias("local_unvalidated"), "local_policy",
                    "local_rule", "unapproved", "files", "unapproved_events", "pct_whitelist", "pct_global")
            .orderBy("pct_global", "host_id"))


def host_risk_overview(t: Catalog, as_of: dt.datetime, weeks: int = 2) -> DataFrame:
    """Approval coverage of each live host next to its enforcement and unapproved activity."""
    m = host_approval_metrics(t, as_of).select("host_id", "pct_global", "unapproved_events")
    ev = t.events.select("host_id", "time", "subtype").filter(
        (F.col("time") >= ts(as_of - dt.timedelta(weeks=weeks))) & (F.col("time") < ts(as_of)))
    blocks = E.classify_enforcement(ev, t).groupBy("host_id").agg(F.count(F.lit(1)).alias("blocks"))
    status = host_agent_status(t).select("host_id", "sync")
    return (m.join(blocks, "host_id", "left").join(status, "host_id", "left")
            .select("host_id", "pct_global", F.coalesce("blocks", F.lit(0)).alias("blocks"),
                    "unapproved_events", "sync"))


def file_prevalence(t: Catalog) -> DataFrame:
    per_host = t.instances.groupBy("antibody_id", "host_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(bit_set("local_flags", EXECUTED_BIT)).alias("_ran"))
    per_file = per_host.groupBy("antibody_id").agg(
        F.count("host_id").alias("hosts"), F.count_if(F.col("_ran") & F.col("host_id").isNotNull())
        .alias("executed_hosts"), F.sum("_n").alias("instances"))
    files = t.files.select("antibody_id", F.col("hash").alias("file_hash"))
    return per_file.join(files, "antibody_id", "left").select(
        "antibody_id", "file_hash", "hosts", "executed_hosts", "instances")


SKETCH_LG_K = 12


def file_prevalence_approx(t: Catalog) -> DataFrame:
    """Approximate distinct hosts per file from mergeable HLL sketches.

    The sketch keeps exact coupons for small counts, so files on few hosts are
    counted exactly; relative error is about 1.6% beyond that.
    """
    return t.instances.groupBy("antibody_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host_id", SKETCH_LG_K)).alias("hosts_approx"),
        F.count(F.lit(1)).alias("instances"))


# ---------------------------------------------------------------- jobs

def _cat(spark: SparkSession, source: str) -> tuple[Catalog, dt.datetime]:
    t = Catalog(spark, source)
    return t, reporting_time(spark)


def host_initialization_job(spark: SparkSession, source: str) -> DataFrame:
    return host_initialization(Catalog(spark, source))


def host_inventory_counts_job(spark: SparkSession, source: str) -> DataFrame:
    return host_inventory_counts(Catalog(spark, source))


def host_unapproved_events_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return host_unapproved_events(t, as_of)


def host_agent_status_job(spark: SparkSession, source: str) -> DataFrame:
    return host_agent_status(Catalog(spark, source))


def host_agent_versions_job(spark: SparkSession, source: str) -> DataFrame:
    return host_agent_versions(Catalog(spark, source))


def host_risk_overview_job(spark: SparkSession, source: str) -> DataFrame:
    t, as_of = _cat(spark, source)
    return host_risk_overview(t, as_of)


def file_prevalence_job(spark: SparkSession, source: str) -> DataFrame:
    return file_prevalence(Catalog(spark, source))


def file_prevalence_approx_job(spark: SparkSession, source: str) -> DataFrame:
    return file_prevalence_approx(Catalog(spark, source))


# Reference SQL (DuckDB) stating what each report returns; {as_of} is the reporting time.

HOST_INITIALIZATION_SQL = r"""
SELECT host_id, min(date_created) AS initialized
FROM antibody_instance_groups
WHERE antibody_id = 0 AND (type = 0 OR type IS NULL) AND host_id IS NOT NULL
GROUP BY host_id
"""

HOST_INVENTORY_COUNTS_SQL = r"""
SELECT i.host_id, count(*) AS files,
  count(*) FILTER (WHERE a.simple_state = 'Approved') AS global_approved,
  count(*) FILTER (WHERE a.simple_state = 'Approved' AND a.state_source = 'Trusted Directory')
    AS global_trusted_directory,
  count(*) FILTER (WHERE a.simple_state = 'Approved' AND a.state_source = 'Reputation') AS global_reputation,
  count(*) FILTER (WHERE i.local_state IN (1, 4, 7, 8, 11, 12) AND a.simple_state <> 'Approved'
                   AND g.type = 0) AS local_initialization,
  count(*) FILTER (WHERE i.local_state IN (1, 4, 7, 8, 11, 12) AND a.simple_state <> 'Approved'
                   AND (g.type IS NULL OR g.type <> 0)) AS local_rule,
  count(*) FILTER (WHERE i.local_state IS NULL OR i.local_state NOT IN (1, 4, 7, 8, 11, 12)) AS unapproved
FROM antibody_instances i
LEFT JOIN antibody_instance_groups g ON g.antibody_instance_group_id = i.antibody_instance_group_id
LEFT JOIN antibodies a ON a.antibody_id = i.antibody_id
GROUP BY i.host_id
"""

HOST_UNAPPROVED_EVENTS_SQL = r"""
SELECT e.host_id, count(DISTINCT e.event_id) AS unapproved_events
FROM agent_events e
JOIN pathnames p ON p.pathname_id = e.pathname_id
LEFT JOIN antibodies a ON a.antibody_id = e.antibody_id
WHERE e.subtype = 1003 AND e.time >= {as_of} - INTERVAL 28 DAY
  AND substr(e.param1, 1, 25) IN ('DiscoveredBy[Kernel:Creat', 'DiscoveredBy[Kernel:MmapW',
      'DiscoveredBy[Kernel:Renam', 'DiscoveredBy[Kernel:Write', 'DiscoveredBy[MSICallback]')
  AND p.pathname IS NOT NULL AND NOT starts_with(p.pathname, '\\')
  AND (a.state_source IS NULL OR a.state_source <> 'Reputation')
  AND (a.publisher_state IS NULL OR a.publisher_state <> 'Approved')
  AND (a.first_execution_date IS NOT NULL OR EXISTS (
        SELECT 1 FROM antibody_instances i WHERE i.antibody_id = e.antibody_id
        AND i.host_id = e.host_id AND (i.local_flags & 16384) <> 0))
GROUP BY e.host_id
"""

HOST_AGENT_STATUS_SQL = r"""
SELECT host_id,
  CAST(version_major AS VARCHAR) || '.' || CAST(version_minor AS VARCHAR) || '.'
    || CAST(version_point AS VARCHAR) || '.' || CAST(version_build AS VARCHAR)
    || CASE WHEN version_debug = 1 THEN ' DEBUG' ELSE '' END AS version,
  CASE WHEN platform_id IS NULL OR platform_id = 1 THEN 'Windows' WHEN platform_id = 2 THEN 'Mac'
       WHEN platform_id = 3 THEN 'Linux' ELSE 'Unknown' END AS platform,
  last_poll_date, connected,
  CAST(CASE WHEN (synch_flags & 1) <> 0 OR (refresh_flags & 1) <> 0 THEN 0
            WHEN ab_queue_size IS NULL OR ab_cache_size IS NULL THEN NULL
            WHEN ab_cache_size < ab_queue_size OR ab_cache_size <= 0 THEN 0
            WHEN ab_queue_size <= 0 THEN 100
            ELSE 100 - (100 * ab_queue_size + ab_cache_size // 2) // ab_cache_size END AS INTEGER) AS sync
FROM hostmain
"""

HOST_APPROVAL_METRICS_SQL = r"""
WITH inv AS (""" + HOST_INVENTORY_COUNTS_SQL + r"""),
ue AS (""" + HOST_UNAPPROVED_EVENTS_SQL + r""")
SELECT h.host_id, h.hostname, g.name AS policy, inv.files, inv.global_approved,
  inv.global_trusted_directory, inv.global_reputation,
  inv.global_approved - inv.global_trusted_directory - inv.global_reputation AS global_other,
  inv.local_initialization, inv.local_rule, inv.unapproved,
  coalesce(ue.unapproved_events, 0) AS unapproved_events,
  (inv.global_approved + inv.local_initialization + inv.local_rule) / inv.files::DOUBLE AS pct_whitelist,
  inv.global_approved / inv.files::DOUBLE AS pct_global
FROM hostmain h
JOIN inv ON inv.host_id = h.host_id
LEFT JOIN host_groups g ON g.host_group_id = h.host_group_id
LEFT JOIN ue ON ue.host_id = h.host_id
WHERE h.deleted = 0
ORDER BY pct_global, h.host_id
"""

FILE_PREVALENCE_SQL = r"""
SELECT i.antibody_id, a.hash AS file_hash, count(DISTINCT i.host_id) AS hosts,
  count(DISTINCT i.host_id) FILTER (WHERE (i.local_flags & 16384) <> 0) AS executed_hosts,
  count(*) AS instances
FROM antibody_instances i LEFT JOIN antibodies a ON a.antibody_id = i.antibody_id
GROUP BY i.antibody_id, a.hash
"""

HOST_RISK_OVERVIEW_SQL = r"""
WITH m AS (""" + HOST_APPROVAL_METRICS_SQL.replace("ORDER BY pct_global, h.host_id", "") + r"""),
k AS (
  SELECT event_subtype_id FROM event_subtypes
  WHERE locale_id = 1033
    AND (starts_with(lower(loc_text), 'execution block') OR starts_with(lower(loc_text), 'execution prompt')
         OR starts_with(lower(loc_text), 'write block') OR starts_with(lower(loc_text), 'write prompt')
         OR starts_with(lower(loc_text), 'process termination') OR contains(lower(loc_text), '(banned '))
    AND NOT contains(lower(loc_text), 'allow')
),
b AS (
  SELECT e.host_id, count(*) AS blocks FROM agent_events e JOIN k ON k.event_subtype_id = e.subtype
  WHERE e.time >= {as_of} - INTERVAL 14 DAY AND e.time < {as_of} GROUP BY e.host_id
),
s AS (""" + HOST_AGENT_STATUS_SQL + r""")
SELECT m.host_id, m.pct_global, coalesce(b.blocks, 0) AS blocks, m.unapproved_events, s.sync
FROM m LEFT JOIN b ON b.host_id = m.host_id LEFT JOIN s ON s.host_id = m.host_id
"""

HOST_AGENT_VERSIONS_SQL = r"""
SELECT s.version, s.platform, count(*) AS hosts, count(*) FILTER (WHERE s.sync = 100) AS synced_hosts,
       avg(s.sync) AS avg_sync
FROM (""" + HOST_AGENT_STATUS_SQL + r""") s JOIN hostmain h ON h.host_id = s.host_id AND h.deleted = 0
GROUP BY s.version, s.platform
"""

HOST_APPROVAL_DETAILS_SQL = r"""
WITH m AS (""" + HOST_APPROVAL_METRICS_SQL.replace("ORDER BY pct_global, h.host_id", "") + r"""),
p AS (
  SELECT i.host_id, count(*) AS n FROM antibody_instances i
  JOIN antibody_instance_groups g ON g.antibody_instance_group_id = i.antibody_instance_group_id AND g.type = 0
  JOIN antibodies a ON a.antibody_id = i.antibody_id AND a.simple_state <> 'Approved'
  WHERE i.local_state IN (1, 4, 7, 8, 11, 12)
    AND (a.trusted_publisher_state = 'Approved' OR a.threat = 0 OR (a.pc_trust > 0.5 AND NOT isnan(a.pc_trust)))
  GROUP BY i.host_id
)
SELECT m.host_id, m.hostname, s.connected, s.version, s.last_poll_date AS last_polled, i.initialized, s.platform,
       m.policy, s.sync, l.label AS config_status, m.global_approved, m.global_trusted_directory, m.global_reputation,
       m.global_other, m.local_initialization, m.local_initialization - coalesce(p.n, 0) AS local_unvalidated,
       coalesce(p.n, 0) AS local_policy, m.local_rule, m.unapproved, m.files, m.unapproved_events, m.pct_whitelist,
       m.pct_global
FROM m JOIN (""" + HOST_AGENT_STATUS_SQL + r""") s ON s.host_id = m.host_id
JOIN hostmain h ON h.host_id = m.host_id
LEFT JOIN code_labels l ON l.kind = 'policy_status'
  AND l.code = CAST(h.synch_flags AS VARCHAR) || ':' || CAST(h.debug_flags AS VARCHAR) || ':'
               || CAST(h.host_group_id AS VARCHAR)
LEFT JOIN (""" + HOST_INITIALIZATION_SQL + r""") i ON i.host_id = m.host_id
LEFT JOIN p ON p.host_id = m.host_id
"""
